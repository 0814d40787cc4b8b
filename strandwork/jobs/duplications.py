"""Genome self-comparison: find maximal exact matches on both strands.

Two occurrences of a k-mer mark a match boundary if and only if their preceding bases differ. Only
those pairs are generated, two per match, so the cost scales with the output size: long matches and
frequent k-mers produce no pairs for interior positions. Boundaries are then paired by diagonal.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    lead,
    length,
    lit,
    posexplode,
    regexp_replace,
)

from strandwork.functions.dna import BASES, reverse_complement
from strandwork.functions.kmer_codes import MAX_K, INVALID_CODE
from strandwork.functions.kmer_runs import split_into_runs
from strandwork.operators.genome import Genome
from strandwork.operators.kmer_runs import SHARD_COLUMN, repartition_by_shard
from strandwork.plans.partitions import estimate_num_partitions
from strandwork.plans.projection import with_columns_once
from strandwork.plans.scratch import materialize
from strandwork.study import Study, StudySource

TILE_BASES = 1000
# Target stored size of the k-mer runs processed by each task.
RUN_BYTES_PER_TASK = 512 << 10


def find_duplicated_segments(
    spark: SparkSession, study: StudySource, *, min_length: int = 50
) -> DataFrame:
    """Find pairs of identical or reverse-complementary segments outside masked repeats.

    Matches are maximal and contain only uppercase A, C, G and T. Each is reported once, with the
    earlier segment as ``a`` (chromosomes are compared lexicographically). Each start is the
    segment's lowest coordinate, regardless of strand.
    """
    if not 2 <= min_length <= 2 * MAX_K:
        raise ValueError(f"min_length must lie between 2 and {2 * MAX_K}")
    occurrences = _find_kmer_occurrences(
        materialize(_extract_unmasked_runs(Study.of(spark, study).genome, min_length)),
        min_length,
    )
    min_prev_base = F.min(F.ascii("before"))
    max_prev_base = F.max(F.ascii("before"))
    branching_kmers = (
        occurrences.groupBy(SHARD_COLUMN, "kmer")
        .agg(
            (
                (count("*") > 1)
                & ((min_prev_base != max_prev_base) | (min_prev_base == ord("N")))
            ).alias("forks")
        )
        .filter("forks")
    )
    candidates = occurrences.join(
        branching_kmers.hint("shuffle_hash"), [SHARD_COLUMN, "kmer"], "left_semi"
    )
    boundaries = _find_match_boundaries(materialize(candidates.drop(SHARD_COLUMN)))

    diagonal = expr("if(strand = '+', start_b - start_a, start_b + start_a)")
    diagonal_window = Window.partitionBy("chrom_a", "chrom_b", "strand", diagonal)
    next_boundary = lead("start_a").over(diagonal_window.orderBy("start_a", "is_end"))
    # A segment that is its own reverse complement has no second boundary and is not reported.
    matches = boundaries.withColumn("extra", next_boundary - col("start_a"))
    return matches.filter("NOT is_end AND extra IS NOT NULL").selectExpr(
        "chrom_a",
        "start_a",
        "chrom_b",
        "if(strand = '+', start_b, start_b - extra) AS start_b",
        "strand",
        f"extra + {min_length} AS match_length",
    )


def _extract_unmasked_runs(genome: Genome, k: int) -> DataFrame:
    """Return runs of unmasked k-mers, with one flanking base on each side included in ``bases``.

    Each tile emits the k-mers that start after its first base, so both flanks are available.
    """
    tiles = genome.tiles(TILE_BASES, overhang=k + 1)
    tiles = tiles.withColumn("bases", regexp_replace("bases", f"[^{BASES}]", "N"))
    padded_bases = concat(lit("N"), "bases", lit("N")).cast("binary")
    return (
        with_columns_once(tiles, letters=padded_bases, runs=split_into_runs("bases", k))
        .select("chrom", "tile_start", "letters", inline("runs"))
        .withColumn("first", expr("greatest(offset, int(tile_start > 1))"))
        .withColumn("last", expr(f"least(offset + size - 1, {TILE_BASES})"))
        .filter(f"minimizer != {INVALID_CODE} AND first <= last")
        .selectExpr(
            "minimizer",
            "chrom",
            "tile_start + first AS run_start",
            f"string(substring(letters, first + 1, last - first + {k + 2})) AS bases",
        )
    )


def _find_kmer_occurrences(runs: DataFrame, k: int) -> DataFrame:
    """Return each ``kmer`` occurrence on both strands, with its preceding base in ``before``.

    Only the runs are shuffled, which co-locates all occurrences of a k-mer by ``SHARD_COLUMN``.
    """
    strands = array("bases", reverse_complement("bases")).cast("array<binary>")
    return (
        repartition_by_shard(
            runs, estimate_num_partitions(runs, RUN_BYTES_PER_TASK), col("minimizer")
        )
        .select(
            SHARD_COLUMN,
            "chrom",
            "run_start",
            posexplode(strands).alias("is_flipped", "letters"),
        )
        .withColumn("last", length("letters") - k - 2)
        .withColumn("at", expr("explode(sequence(0, last))"))
        .selectExpr(
            SHARD_COLUMN,
            f"string(substring(letters, at + 2, {k})) AS kmer",
            "string(substring(letters, at + 1, 1)) AS before",
            "struct(chrom, run_start + if(is_flipped = 1, last - at, at) AS start) AS place",
            "is_flipped",
        )
    )


def _find_match_boundaries(occurrences: DataFrame) -> DataFrame:
    """Return left-maximal occurrence pairs, setting ``is_end`` if ``a`` is on the reverse strand."""
    mismatch_bases = array_append(array_remove(lit(list(BASES)), col("before")), "N")
    left = occurrences.withColumn("before", explode(mismatch_bases)).alias("a")
    right = occurrences.alias("b")
    return (
        left.join(right.hint("merge"), ["kmer", "before"])
        .filter("a.place < b.place")
        .selectExpr(
            "a.place.chrom AS chrom_a",
            "a.place.start AS start_a",
            "b.place.chrom AS chrom_b",
            "b.place.start AS start_b",
            "if(a.is_flipped = b.is_flipped, '+', '-') AS strand",
            "a.is_flipped = 1 AS is_end",
        )
    )
