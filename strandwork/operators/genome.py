"""Represent the reference genome as lines with coordinates and as fixed-width tiles.

No step holds a whole chromosome in memory or depends on the line width of the input files.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    shiftright,
    substring,
    try_divide,
)

from strandwork.functions.dna import CHROMOSOMES
from strandwork.functions.paths import FASTA_SUFFIX, fasta_stem
from strandwork.functions.text import (
    split_into_chunks,
    concat_in_order,
    count_characters,
)
from strandwork.plans.ordering import with_running_totals
from strandwork.plans.partitions import full_width
from strandwork.plans.projection import with_columns_once

CHROMOSOME_FILES = tuple(chrom + FASTA_SUFFIX for chrom in CHROMOSOMES)

# Lines longer than this are processed in chunks.
PIECE_BASES = 256
# Lines whose ids differ only in this many low-order bits are concatenated into one block.
STRETCH_BITS = 12


class Genome:
    """A reference genome. Chromosome names come from file names, not FASTA headers."""

    def __init__(self, lines: DataFrame):
        """Wrap sequence lines with ``chrom``, ``bases`` and a ``line_id`` sort key."""
        self._lines = lines

    @classmethod
    def from_lines(cls, reference_lines: DataFrame) -> "Genome":
        """Build a genome from a FASTA line table. Lines containing ``>`` are treated as headers."""
        lines = reference_lines.filter(
            is_chromosome_file() & ~col("line_text").contains(">")
        )
        bases = col("line_text").alias("bases")
        return cls(lines.select(fasta_stem().alias("chrom"), "line_id", bases))

    @classmethod
    def from_rows(cls, rows: DataFrame) -> "Genome":
        """Build a genome from previously stored ``rows``, reusing their positions."""
        rows = rows.filter(col("chrom").isin(*CHROMOSOMES))
        genome = cls(rows.withColumnRenamed("row_no", "line_id"))
        genome.rows = genome.stretches = rows
        return genome

    @cached_property
    def rows(self) -> DataFrame:
        """Each line's ``chrom``, ``row_no`` (0-based), ``start_pos`` (1-based) and ``bases``."""
        totals = {"row_no": (F.sum, lit(1)), "before": (F.sum, length("bases"))}
        with_offsets = with_running_totals(
            self._lines, ["chrom"], ["line_id"], **totals
        )
        return with_offsets.selectExpr(
            "chrom", "row_no", "before + 1 AS start_pos", "bases"
        )

    @cached_property
    def stretches(self) -> DataFrame:
        """``chrom``, ``start_pos`` and ``bases`` per block of lines; cheaper than ``rows``."""
        block_id = shiftright("line_id", STRETCH_BITS).alias("stretch_no")
        by_block = self._lines.groupBy(block_id, "chrom")
        sizes = by_block.agg(expr("sum(length(bases)) AS size"))
        size_sum = (F.sum, col("size"))
        offsets = with_running_totals(
            sizes, ["chrom"], ["stretch_no"], are_blocks=True, before=size_sum
        )
        return (
            by_block.agg(concat_in_order("line_id", "bases").alias("bases"))
            .join(offsets, ["stretch_no", "chrom"], "left")
            .selectExpr("chrom", "before + 1 AS start_pos", "bases")
        )

    def lengths(self) -> DataFrame:
        """Return ``chrom`` and ``chrom_length`` for each non-empty chromosome (at most 24 rows)."""
        totals = self._lines.groupBy("chrom").agg(
            expr("sum(length(bases)) AS chrom_length")
        )
        return totals.filter("chrom_length > 0")

    def size(self) -> int:
        """Return the total number of bases across all chromosomes."""
        return self.lengths().agg(F.sum("chrom_length")).first()[0] or 0

    def with_length(self, df: DataFrame) -> DataFrame:
        """Add the ``chrom_length`` of each row's ``chrom``, or null for unknown chromosomes."""
        return df.join(broadcast(self.lengths()), "chrom", "left")

    def tiles(self, width: int, overhang: int = 0) -> DataFrame:
        """Return ``chrom``, ``tile_start`` and ``bases`` per tile; see ``split_into_tiles``."""
        return split_into_tiles(self.stretches, ["chrom"], width, overhang)

    def kmer_tiles(self, k: int, width: int = 1000) -> DataFrame:
        """Return tiles that cover each k-mer occurrence in the genome exactly once."""
        return self.tiles(width, overhang=k - 1)


def is_chromosome_file() -> Column:
    """Return whether ``file_path`` ends in the name of a chromosome's FASTA file."""
    return expr(f"substring_index(file_path, '/', -1) IN {CHROMOSOME_FILES}")


def compute_window_composition(genome: Genome, width: int) -> DataFrame:
    """Compute base counts and the GC fraction for each window.

    A CpG is counted in the window containing its C. Lowercase bases mark repeats and count as
    masked.
    """
    window_bases = substring("bases", 1, width)
    counts = with_columns_once(
        genome.tiles(width, overhang=1),
        base_count=length(window_bases),
        unknown_count=length(regexp_replace(window_bases, "[ACGTacgt]+", "")),
        masked_count=count_characters(window_bases, "a-z"),
        cpg_count=regexp_count("bases", lit("[Cc][Gg]")),
        gc_count=count_characters(window_bases, "CGcg"),
    )
    gc_fraction = try_divide("gc_count", col("base_count") - col("unknown_count"))
    return counts.select(
        "chrom",
        col("tile_start").alias("window_start"),
        "base_count",
        "unknown_count",
        "masked_count",
        "cpg_count",
        gc_fraction.alias("gc_share"),
    )


def split_long_lines(lines: DataFrame, width: int = PIECE_BASES) -> DataFrame:
    """Split long lines into multiple rows, each with its own ``start_pos`` and ``bases``."""
    chunks = posexplode(split_into_chunks("bases", width)).alias("_piece_no", "bases")
    passthrough_columns = [
        name for name in lines.columns if name not in ("start_pos", "bases")
    ]
    start_pos = f"start_pos + _piece_no * {width}L AS start_pos"
    return lines.select(*passthrough_columns, "start_pos", chunks).selectExpr(
        *passthrough_columns, start_pos, "bases"
    )


def split_into_tiles(
    lines: DataFrame, keys: Sequence[str], width: int, overhang: int
) -> DataFrame:
    """Regroup lines by position into tiles that start at 1, ``width + 1``, and so on.

    Each tile also includes the next ``overhang`` bases of its sequence as overlap. With an overlap
    of ``k - 1``, every k-mer is contained in exactly one tile: the one in which it starts.
    """
    first_tile = f"greatest(start_pos - 1 - {overhang}, 0) div {width} * {width} + 1"
    tile_starts = f"sequence({first_tile}, start_pos + length(bases) - 1, {width})"
    slice_start = "greatest(start_pos, tile_start)"
    max_length = f"tile_start + {width + overhang} - {slice_start}"
    return (
        split_long_lines(lines, max(width, PIECE_BASES))
        .filter("bases != ''")
        .selectExpr(
            *keys, "start_pos", "bases", f"explode({tile_starts}) AS tile_start"
        )
        .withColumn(
            "bases",
            expr(f"substring(bases, {slice_start} - start_pos + 1, {max_length})"),
        )
        .repartition(full_width(lines), *keys, "tile_start")
        .groupBy(*keys, "tile_start")
        .agg(concat_in_order("start_pos", "bases").alias("bases"))
    )
