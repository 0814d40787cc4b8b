"""Column expressions for DNA sequences and for classifying FASTA and FASTQ lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    substring,
    translate,
    upper,
    when,
)

from strandwork.functions.arithmetic import ColumnOrName, column

# The four bases in alphabetical order, and their complements.
BASES = "ACGT"
COMPLEMENTS = "TGCA"

# The chromosomes that make up the genome; other reference files are excluded from it.
CHROMOSOMES = (*(f"chr{number}" for number in range(1, 23)), "chrX", "chrY")

# Prefixes that mark a line of a read file as a name, separator, comment or quality line.
LINE_MARKERS = ("@", "+", ";", "!", "~")

# Maximum line length of a short read, in characters.
SHORT_READ_LENGTH = 150


def reverse_complement(bases: ColumnOrName) -> Column:
    """Return the reverse complement, preserving case and non-ACGT characters."""
    complement = translate(
        bases, BASES + BASES.lower(), COMPLEMENTS + COMPLEMENTS.lower()
    )
    return reverse(complement)


def orient_by_strand(bases: ColumnOrName) -> Column:
    """Reverse-complement the bases where ``strand`` is ``-``; otherwise leave them unchanged."""
    return when(col("strand") == "-", reverse_complement(bases)).otherwise(
        column(bases)
    )


def known_bases(bases: ColumnOrName) -> Column:
    """Uppercase A, C, G and T, and replace every other character with N."""
    return upper(regexp_replace(bases, f"[^{BASES}{BASES.lower()}]", "N"))


def has_valid_kmer(bases: ColumnOrName, k: int) -> Column:
    """Check whether an uppercase sequence contains ``k`` consecutive ACGT bases."""
    return column(bases).rlike(f"(?<![{BASES}])[{BASES}]{{{k}}}")


def is_header(line: ColumnOrName = "line_text") -> Column:
    """Check whether a line starts with ``>``, ignoring leading spaces and control characters."""
    return column(line).contains(">") & column(line).rlike(r"\A[\x00-\x20]*>")


def starts_with_marker(line: ColumnOrName = "line_text") -> Column:
    """Check whether the first character of the untrimmed line is in ``LINE_MARKERS``."""
    return substring(line, 1, 1).isin(*LINE_MARKERS)


def is_read(line: ColumnOrName = "line_text") -> Column:
    """Check whether a line is a sequence line: not empty, not a marker line and not a header.

    Lines are checked independently, so most FASTQ quality lines also pass.
    """
    return (column(line) != "") & ~starts_with_marker(line) & ~is_header(line)


def extract_name_after(marker: str, line: ColumnOrName = "line_text") -> Column:
    """Extract the text after the first ``marker`` character, up to a space, tab or end of line."""
    return regexp_extract(line, rf"[{marker}]([^ \t]*)", 1)


def format_fasta_record(name: ColumnOrName, bases: ColumnOrName = "bases") -> Column:
    """Format a FASTA record as a header line followed by one sequence line."""
    return concat(lit(">"), name, lit("\n"), bases)
