"""Column expressions for parsing local paths and object-store URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, regexp_replace, substring_index

from strandwork.functions.arithmetic import ColumnOrName

FASTA_SUFFIX = ".fa"


def file_name(path: str = "file_path") -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def fasta_stem(path: str = "file_path") -> Column:
    """Return the file name without its ``.fa`` suffix: a sample (reads) or chromosome (genome)."""
    name = f"substring_index({path}, '/', -1)"
    stem = f"left({name}, length({name}) - {len(FASTA_SUFFIX)})"
    return expr(f"if(endswith({path}, '{FASTA_SUFFIX}'), {stem}, {name})")


def url_file_name(url: ColumnOrName = "file_path") -> Column:
    """Return the last non-empty path segment without its query string, or the input if none."""
    return regexp_replace(url, r"(?s)\A.*/([^/?]+).*\z", "$1")


def with_suffix(name: ColumnOrName, suffix: str) -> Column:
    """Build a file name by appending a literal suffix to a column."""
    return concat(name, lit(suffix))
