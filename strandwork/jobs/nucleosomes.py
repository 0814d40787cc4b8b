"""Nucleosome calling from windowed protection scores (WPS; Snyder et al., 2016).

A nucleosome protects its DNA from cleavage, so fragments tend to span it rather than end inside it.
Spark aggregates fragments into per-position score deltas, which bounds the row count at any
coverage depth. Each genome block is then scored independently, with enough padding for exact calls.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from strandwork.functions.intervals import interval_length
from strandwork.functions.text import format_tsv_line
from strandwork.operators.bed import REGION_COLUMNS
from strandwork.plans.ordering import with_running_totals
from strandwork.plans.partitions import full_width
from strandwork.plans.scratch import materialize
from strandwork.session import register_pickle_by_value
from strandwork.sinks.text import write_files
from strandwork.study import Study, StudySource

NUCLEOSOMES_FILE = "nucleosomes.bed"
FRAGMENT_LENGTHS = (120, 180)
CALL_LENGTHS = (50, 150)
# Number of bases that the scoring window extends before and after a position.
BEFORE, AFTER = 60, 59
MEDIAN_RADIUS = 500

BLOCK_BASES = 1 << 16
_BLOCK_PADDING = MEDIAN_RADIUS + CALL_LENGTHS[1] + 1


def call_nucleosome_positions(
    spark: SparkSession, study: StudySource, output: str | None = None
) -> DataFrame:
    """Call nucleosomes as runs of 50 to 150 protected positions, using nucleosome-sized fragments.

    A position's protection score is the number of fragments that span its 120-base window minus
    the number that partially overlap it. A position is protected if at least one fragment spans
    the window and its score exceeds the median within 500 positions. ``spacing`` is the distance
    from the previous call's summit.

    If ``output`` is set, a sorted ``nucleosomes.bed`` is written there, with the summit position
    in the name field and its protection score in the score field.
    """
    register_pickle_by_value()
    changes = _compute_score_deltas(Study.of(spark, study))
    schema = "chrom string, start_pos long, end_pos long, summit_pos long, max_protection long"
    block_keys = ["chrom", "chrom_length", "block_start", "block_end"]
    by_block = changes.repartition(full_width(changes), *block_keys).groupBy(
        *block_keys
    )
    calls = with_running_totals(
        materialize(by_block.applyInArrow(_call_nucleosomes_in_block, schema)),
        ["chrom"],
        ["start_pos"],
        spacing=(F.max, col("summit_pos")),
    ).withColumn("spacing", col("summit_pos") - col("spacing"))
    if output is not None:
        line = format_tsv_line(
            *REGION_COLUMNS, "summit_pos", "max_protection", lit(".")
        )
        write_files(
            calls, output, name=lit(NUCLEOSOMES_FILE), order=REGION_COLUMNS, line=line
        )
    return calls


def _compute_score_deltas(study: Study) -> DataFrame:
    """Compute deltas of the ``spanning`` and ``touching`` counts per block and ``position``."""
    first_block_sql = (
        f"greatest(start_pos - {AFTER + _BLOCK_PADDING + 1}L, 0) div {BLOCK_BASES}"
    )
    last_block_sql = f"(end_pos + {BEFORE + _BLOCK_PADDING}L) div {BLOCK_BASES}"
    deltas_sql = (
        f"stack(4, start_pos - {AFTER}L, 0, 1, end_pos + {BEFORE + 1}L, 0, -1,"
        f" start_pos + {BEFORE}L, 1, 0, end_pos - {AFTER - 1}L, -1, 0)"
    )
    return (
        study.genome.with_length(
            study.fragments().filter(interval_length().between(*FRAGMENT_LENGTHS))
        )
        .withColumn(
            "block", expr(f"explode(sequence({first_block_sql}, {last_block_sql}))")
        )
        .withColumn("block_start", col("block") * BLOCK_BASES + 1)
        .filter("block_start <= chrom_length")
        .selectExpr("*", f"{deltas_sql} AS (position, spanning, touching)")
        .groupBy("chrom", "chrom_length", "block_start", "position")
        .agg(F.sum("spanning").alias("spanning"), F.sum("touching").alias("touching"))
        .withColumn("block_end", col("block_start") + BLOCK_BASES - 1)
    )


def _call_nucleosomes_in_block(
    key: tuple[pa.Scalar, ...], changes: pa.Table
) -> pa.Table:
    chrom, chrom_length, block_start, block_end = (part.as_py() for part in key)
    padded_start = max(1, block_start - _BLOCK_PADDING)
    size = min(chrom_length, block_end + _BLOCK_PADDING) - padded_start + 1
    offsets = np.clip(changes["position"].to_numpy() - padded_start, 0, size)
    spanning, overlapping = (
        np.bincount(offsets, changes[name].to_numpy(), size + 1)
        .cumsum()[:size]
        .astype(np.int64)
        for name in ("spanning", "touching")
    )
    scores = 2 * spanning - overlapping
    is_protected = (spanning > 0) & _exceeds_median(scores)

    run_boundaries = np.diff(is_protected, prepend=False, append=False)
    starts, ends = np.flatnonzero(run_boundaries).reshape(-1, 2).T
    starts_in_block = (block_start <= padded_start + starts) & (
        padded_start + starts <= block_end
    )
    is_call = (
        starts_in_block
        & (CALL_LENGTHS[0] <= ends - starts)
        & (ends - starts <= CALL_LENGTHS[1])
    )
    starts, ends = starts[is_call], ends[is_call]
    summit_offsets = [
        scores[start:end].argmax() for start, end in zip(starts, ends, strict=True)
    ]
    summits = starts + np.array(summit_offsets, np.int64)
    return pa.table(
        {
            "chrom": pa.repeat(chrom, len(starts)),
            "start_pos": padded_start + starts,
            "end_pos": padded_start + ends - 1,
            "summit_pos": padded_start + summits,
            "max_protection": scores[summits],
        }
    )


def _exceeds_median(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that exceed their centered rolling median.

    A value exceeds its window's median if and only if at least half of the window is smaller.
    """
    ranks = np.unique_inverse(values).inverse_indices
    ranks = ranks.astype(np.min_scalar_type(ranks.max()))
    smaller_counts = np.zeros(len(values), np.uint16)
    for distance in range(1, MEDIAN_RADIUS + 1):
        smaller_counts[distance:] += ranks[:-distance] < ranks[distance:]
        smaller_counts[:-distance] += ranks[distance:] < ranks[:-distance]
    left_widths = np.minimum(np.arange(len(values)), MEDIAN_RADIUS)
    return 2 * smaller_counts >= left_widths + 1 + left_widths[::-1]
