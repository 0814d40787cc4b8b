"""Nearest-feature lookup using a join that returns exactly one row per interval.

Feature boundaries split each chromosome into segments. A covered segment stores the smallest
``line_id`` covering it as ``owner``, and a gap stores its flanking features. Each segment also has
two limits and only matches intervals strictly between them. A gap's limits are its adjacent
positions. A covered segment's limits are the nearest positions with a smaller owner (smaller or
equal on the left). All of this is computed from the features alone, so the query intervals never
need to be regrouped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from strandwork.functions.intervals import MAX_POSITION, interval_length
from strandwork.operators.bed import REGION_COLUMNS
from strandwork.operators.intervals import find_gaps
from strandwork.operators.overlaps import IntervalIndex
from strandwork.plans.joins import materialize_lookup
from strandwork.plans.ordering import with_running_totals
from strandwork.plans.scratch import keeping_last_table, materialize, store

# Sentinel for chromosomes without features. Tab is the BED delimiter, so no real name can match it.
_BARE_CHROM = "\t"
_SIGN_BIT = 63
_NO_BIT = -1


def find_nearest_features(intervals: DataFrame, features: DataFrame) -> DataFrame:
    """Return each interval's ``line_id`` with its nearest feature's ``distance`` and ``feature_id``.

    Both inputs need ``line_id``, ``chrom`` and ``1 <= start_pos <= end_pos``. The distance is 0 for
    overlapping intervals and 1 for adjacent ones. Ties are broken by the smallest ID. Intervals on
    a chromosome without features get nulls.
    """
    chroms = materialize_lookup(
        features.selectExpr("chrom", "chrom AS annotated").distinct()
    )
    probes = (
        intervals.select("line_id", *REGION_COLUMNS)
        .join(chroms, "chrom", "left")
        .withColumn("chrom", coalesce("annotated", lit(_BARE_CHROM)))
    )

    def build_candidate(id_column: str, distance: Column) -> Column:
        fields = distance.cast("bigint").alias("distance"), col(id_column).alias(
            "feature_id"
        )
        return when(col(id_column).isNotNull(), struct(*fields))

    nearest = least(
        build_candidate("owner", lit(0)),
        build_candidate("before_id", interval_length("other_start", "start_pos")),
        build_candidate("after_id", interval_length("end_pos", "other_end")),
    )
    return (
        _build_segment_index(features)
        .pairs(probes)
        .filter("left_limit < start_pos AND end_pos < right_limit")
        .select("line_id", nearest.alias("nearest"))
        .select("line_id", "nearest.*")
    )


@keeping_last_table()
def _build_segment_index(features: DataFrame) -> IntervalIndex:
    deduplicated = store(
        features.groupBy(*REGION_COLUMNS).agg(F.min("line_id").alias("line_id")),
        varying=expr("zeroifnull(bit_or(line_id) ^ bit_and(line_id))"),
    )
    varying_bits = [
        bit
        for bit in range(_SIGN_BIT + 1)
        if deduplicated.metrics["varying"] >> bit & 1
    ]
    covered = _with_limits(_covered_segments(deduplicated.rows), varying_bits)
    sentinel_chrom = features.sparkSession.range(1).withColumn(
        "chrom", lit(_BARE_CHROM)
    )
    gaps = find_gaps(deduplicated.rows, sentinel_chrom).selectExpr(
        "*", "start_pos - 1 AS left_limit", "end_pos + 1 AS right_limit"
    )
    return IntervalIndex(covered.unionByName(gaps, allowMissingColumns=True))


def _covered_segments(features: DataFrame) -> DataFrame:
    """Return the covered segments between consecutive feature boundaries, with their ``owner``."""
    ends = features.selectExpr(
        "chrom", "stack(2, start_pos - 1, end_pos) AS end_pos"
    ).distinct()
    with_previous = with_running_totals(
        ends, ["chrom"], ["end_pos"], previous=(F.max, col("end_pos"))
    )
    segments = with_previous.filter("previous IS NOT NULL").withColumn(
        "start_pos", col("previous") + 1
    )
    pairs = IntervalIndex(features).pairs(segments)
    return materialize(
        pairs.groupBy(*REGION_COLUMNS).agg(F.min("line_id").alias("owner"))
    )


def _with_limits(segments: DataFrame, varying_bits: list[int]) -> DataFrame:
    """Add ``left_limit`` and ``right_limit``, given the bit positions where ``owner`` IDs differ.

    A smaller ID shares the prefix above some bit and is lower at that bit. For each bit, a running
    maximum over IDs with the same prefix therefore finds the nearest smaller one. The right limit
    uses the same logic on negated positions, and equal IDs are grouped under ``_NO_BIT``.
    """
    is_tie = col("bit") == _NO_BIT
    side = col("side")
    exploded = (
        segments.withColumn("side", explode(lit([1, -1])))
        .withColumn("bit", explode(lit([_NO_BIT, *varying_bits])))
        .withColumn(
            "prefix", expr(f"if(bit = {_NO_BIT}, owner, (owner >>> bit) >>> 1)")
        )
        .withColumn("edge", greatest(side * col("start_pos"), side * col("end_pos")))
    )
    is_lower = when(~is_tie, expr(f"getbit(owner, bit) = int(bit = {_SIGN_BIT})"))
    candidate_limit = when(coalesce(is_lower, side == 1), col("edge"))
    keys = ["chrom", "side", "bit", "prefix"]
    return (
        with_running_totals(exploded, keys, ["edge"], closest=(F.max, candidate_limit))
        .filter(~is_lower.eqNullSafe(True))
        .groupBy(*REGION_COLUMNS, "owner")
        .agg(
            expr("zeroifnull(max(if(side = 1, closest, NULL))) AS left_limit"),
            expr(
                f"nvl(-max(if(side = -1, closest, NULL)), {MAX_POSITION + 1}) AS right_limit"
            ),
        )
    )
