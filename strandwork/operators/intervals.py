"""Sweep-line operations on genomic intervals: merging, coverage depth and gap detection.

Sweeps use window functions, so a window partition must not span a whole chromosome or a pileup.
Rows are pre-aggregated by position, each block of positions is processed independently, and the few
results that reach a block boundary are merged afterwards. Requires ``start_pos <= end_pos``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count_if,
    expr,
    greatest,
    lead,
    least,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)

from strandwork.functions.intervals import MAX_POSITION
from strandwork.plans.ordering import Aggregate, with_running_totals

BLOCK_BITS = 18


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    touching: bool = False,
    **measures: Aggregate,
) -> DataFrame:
    """Merge overlapping intervals in each group, including adjacent ones if ``touching`` is set.

    Each measure maps a column name to its aggregate function: ``F.sum``, ``F.min`` or ``F.max``.
    """
    islands = merge_within_blocks(intervals, keys, touching, **measures)
    return _merge_across_blocks(islands, keys, touching, measures)


def merge_within_blocks(
    intervals: DataFrame,
    keys: Sequence[str],
    touching: bool = False,
    **measures: Aggregate,
) -> DataFrame:
    """Merge intervals per ``block`` without clipping ends (first stage of ``merge_intervals``)."""
    starts_in_block = col("start_pos") >= _block_start()
    by_start = (
        _explode_blocks(intervals)
        .groupBy(
            *keys, "block", greatest("start_pos", _block_start()).alias("start_pos")
        )
        .agg(
            F.max("end_pos").cast("long").alias("end_pos"),
            *(
                aggregate(when(starts_in_block, col(name))).alias(name)
                for name, aggregate in measures.items()
            ),
        )
    )
    return _merge_islands(by_start, [*keys, "block"], touching, measures)


def disjoint_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's covered regions as non-overlapping, possibly adjacent intervals."""
    islands = merge_within_blocks(intervals, keys, touching=True)
    return islands.select(
        *keys, "start_pos", least("end_pos", _block_end()).alias("end_pos")
    )


def depth_segments(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return segments of constant, positive ``depth`` per group, split at ``block`` boundaries."""
    depth_changes = stack(
        lit(2),
        *(greatest("start_pos", _block_start()), lit(1)),
        *(least("end_pos", _block_end()) + 1, lit(-1)),
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("start_pos")
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        _explode_blocks(intervals)
        .select(*keys, "block", depth_changes.alias("start_pos", "change"))
        .groupBy(*keys, "block", "start_pos")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
        .select(
            *keys,
            "block",
            "start_pos",
            (lead("start_pos").over(block_window) - 1).alias("end_pos"),
            F.sum("change").over(cumulative_window).alias("depth"),
        )
        .filter(col("depth") > 0)
    )


def depth_runs(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return maximal runs of constant, positive ``depth`` per group."""
    return _merge_across_blocks(
        depth_segments(intervals, keys), [*keys, "depth"], True, {}
    )


def merge_depth_segments(
    segments: DataFrame, keys: Sequence[str], **measures: Aggregate
) -> DataFrame:
    """Merge adjacent rows of filtered ``depth_segments`` output, reusing its block partitioning."""
    islands = _merge_islands(segments, [*keys, "block"], True, measures)
    return _merge_across_blocks(islands, keys, True, measures)


def with_previous_end(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop intervals contained in another interval of the same group and add ``previous_end``.

    The remaining starts and ends both increase, so a probe overlaps a consecutive range of rows.
    Only the first row in that range has a ``previous_end`` that is null or before the probe's start.
    """
    longest_per_start = intervals.groupBy(*keys, "start_pos").agg(
        F.max("end_pos").alias("end_pos")
    )
    with_running_max = with_running_totals(
        longest_per_start, keys, ["start_pos"], previous_end=(F.max, col("end_pos"))
    )
    return with_running_max.filter("previous_end IS NULL OR previous_end < end_pos")


def find_gaps(features: DataFrame, chroms: DataFrame) -> DataFrame:
    """Return maximal uncovered ranges of positive positions for each chromosome in either input.

    ``before_id`` is the smallest ``line_id`` among features that end immediately before the gap,
    and ``after_id`` is the smallest among those that start immediately after it. They are null at
    the start and end of the chromosome, respectively.
    """
    # The position before each feature is a candidate gap end. A sentinel row per chromosome
    # closes the final gap.
    gap_ends = features.select(
        "chrom",
        (col("start_pos") - 1).alias("gap_end"),
        "line_id",
        struct("end_pos", bitwise_not("line_id").alias("inverted_id")).alias("reach"),
    )
    sentinels = chroms.select("chrom").union(features.select("chrom"))
    sentinels = sentinels.withColumn("gap_end", lit(MAX_POSITION))
    by_position = (
        gap_ends.unionByName(sentinels, allowMissingColumns=True)
        .groupBy("chrom", "gap_end")
        .agg(F.min("line_id").alias("after_id"), F.max("reach").alias("reach"))
    )
    candidates = with_running_totals(
        by_position, ["chrom"], ["gap_end"], reach=(F.max, col("reach"))
    )
    return candidates.select(
        "chrom",
        (zeroifnull("reach.end_pos").cast("long") + 1).alias("start_pos"),
        col("gap_end").cast("long").alias("end_pos"),
        bitwise_not("reach.inverted_id").alias("before_id"),
        "after_id",
    ).filter("start_pos <= end_pos")


def _explode_blocks(intervals: DataFrame) -> DataFrame:
    blocks = (
        f"sequence(bigint(start_pos) >> {BLOCK_BITS}, bigint(end_pos) >> {BLOCK_BITS})"
    )
    return intervals.selectExpr("*", f"explode({blocks}) AS block")


def _block_start() -> Column:
    return expr(f"block << {BLOCK_BITS}")


def _block_end() -> Column:
    return expr(f"((block + 1) << {BLOCK_BITS}) - 1")


def _merge_islands(
    intervals: DataFrame,
    keys: Sequence[str],
    touching: bool,
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start_pos")
    merge_limit = F.max("end_pos").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + int(touching)
    island_id = count_if("_opens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        intervals.withColumn("_opens", col("start_pos") > merge_limit)
        .withColumn("_island", island_id)
        .groupBy(*keys, "_island")
        .agg(
            F.min("start_pos").alias("start_pos"),
            F.max("end_pos").alias("end_pos"),
            *(aggregate(name).alias(name) for name, aggregate in measures.items()),
        )
        .drop("_island")
    )


def _merge_across_blocks(
    islands: DataFrame,
    keys: Sequence[str],
    touching: bool,
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    """Merge islands across block boundaries.

    At most two islands per block reach a boundary, so the window stays small even for a chromosome.
    """
    at_boundary = (col("start_pos") == _block_start()) | (
        col("end_pos") >= _block_end()
    )
    merged = _merge_islands(islands.filter(at_boundary), keys, touching, measures)
    return islands.filter(~at_boundary).select(*merged.columns).union(merged)
