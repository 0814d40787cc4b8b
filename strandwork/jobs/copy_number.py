"""Copy number analysis based on fragment counts per window, assigned by fragment midpoint."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    log1p,
    row_number,
    when,
    zeroifnull,
)

from strandwork.functions.intervals import midpoint, window_start
from strandwork.operators.genome import compute_window_composition
from strandwork.plans.batches import map_chunks, run_starts
from strandwork.plans.joins import with_join_hint, build_dense_grid
from strandwork.plans.scratch import MaterializedTable, materialize, store
from strandwork.sinks.tables import write_table
from strandwork.study import Study, StudySource

WINDOW_KEYS = ["chrom", "window_start"]
SAMPLE_WINDOW_KEYS = ["sample_uuid", *WINDOW_KEYS]
GC_POWERS = range(3)


def window_copy_ratios(
    spark: SparkSession, study: StudySource, *, window_size: int = 5000
) -> DataFrame:
    """Compute each sample's fraction of fragments per window relative to the control median."""
    study = Study.of(spark, study)
    counts = _count_fragments_per_window(study, window_size)
    is_control = col("diagnosis") == "control"
    samples = store(
        _count_fragments_per_sample(counts).join(study.labels(), "sample_uuid"),
        controls=count_if(is_control),
    )
    # Zero counts have no rows. They would sort last, so the descending ranks are unaffected.
    num_controls = samples.metrics["controls"]
    fraction = col("fragment_count") / col("sample_size")
    upper_median, lower_median = (
        zeroifnull(F.max(when(col("place") == rank, fraction)))
        for rank in ((num_controls + 1) // 2, num_controls // 2 + 1)
    )
    medians = (
        counts.join(with_join_hint(samples).filter(is_control), "sample_uuid")
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*WINDOW_KEYS).orderBy(-fraction)),
        )
        .groupBy(*WINDOW_KEYS)
        .agg(((upper_median + lower_median) / 2).alias("control_median"))
        .filter("control_median > 0")
    )
    return _build_count_matrix(medians, samples, counts).select(
        "sample_uuid",
        "chrom",
        col("window_start").cast("int"),
        "fragment_count",
        "control_median",
        (fraction / col("control_median")).alias("copy_ratio"),
    )


def segment_copy_number(
    spark: SparkSession,
    study: StudySource,
    *,
    window_size: int = 1000,
    min_score: int = 15,
) -> DataFrame:
    """Segment each sample's chromosomes by coverage relative to the other samples.

    Uses binary segmentation: a segment is split at the breakpoint with the highest chi-square
    score while that score exceeds ``min_score``. Each (sample, chromosome) group fits in memory
    because 32-bit coordinates bound its window count regardless of the number of fragments.
    """
    counts = _count_fragments_per_window(Study.of(spark, study), window_size)
    pooled_counts = counts.groupBy(*WINDOW_KEYS).agg(
        F.sum("fragment_count").alias("pooled_count")
    )
    track_keys = ["sample_uuid", "chrom"]
    count_matrix = _build_count_matrix(
        pooled_counts, store(_count_fragments_per_sample(counts)), counts
    ).selectExpr(
        *SAMPLE_WINDOW_KEYS,
        "fragment_count AS own",
        "pooled_count - fragment_count AS other",
    )
    return map_chunks(
        count_matrix.repartition(*track_keys).sortWithinPartitions(*SAMPLE_WINDOW_KEYS),
        partial(_segment_tracks, window_size=window_size, min_score=min_score),
        "sample_uuid string, chrom string, start_pos bigint, end_pos bigint, "
        "window_count bigint, own_count bigint, other_count bigint",
        chunk_rows=500_000,
        keep_together=track_keys,
    )


def fit_gc_bias(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    window_size: int = 1000,
    min_known_bases: int = 900,
) -> DataFrame:
    """Fit each sample's per-window ``ln(1 + fragment_count)`` as a quadratic in GC content.

    All samples use the same windows, so the 3 x 3 normal matrix is inverted once and each sample
    needs only three sums over its non-empty windows. If ``output`` is set, the coefficients are
    written there as a table.
    """
    study = Study.of(spark, study)
    composition = compute_window_composition(study.genome, window_size)
    valid_windows = composition.filter(
        col("base_count") - col("unknown_count") >= min_known_bases
    )
    windows = store(
        valid_windows.select(*WINDOW_KEYS, "gc_share"),
        low=F.min("gc_share"),
        high=F.max("gc_share"),
    )
    # Scale GC content to [-1, 1] to keep the normal matrix well conditioned.
    min_gc = windows.metrics["low"] or 0.0
    max_gc = windows.metrics["high"] or 0.0
    gc_center = (min_gc + max_gc) / 2
    gc_scale = (max_gc - min_gc) / 2 or 1.0
    scaled_gc = (col("gc_share") - gc_center) / gc_scale
    moments = windows.rows.agg(
        *(zeroifnull(F.sum(scaled_gc**power)) for power in range(5))
    ).first()
    normal_inverse = np.linalg.pinv(
        [moments[row : row + 3] for row in GC_POWERS], 1e-12, hermitian=True
    )

    counts = _count_fragments_per_window(study, window_size)
    response = log1p("fragment_count")
    response_sums = [
        zeroifnull(F.sum(response * scaled_gc**power)) for power in GC_POWERS
    ]
    fits = store(
        counts.join(with_join_hint(windows), WINDOW_KEYS, "left")
        .groupBy("sample_uuid")
        .agg(
            *(
                _weighted_sum(normal_inverse[power], response_sums).alias(f"fit{power}")
                for power in GC_POWERS
            )
        )
    )
    scaled_coefs = [col(f"fit{power}") for power in GC_POWERS]
    if output is not None:
        shift = -gc_center / gc_scale
        coefficients = fits.rows.select(
            "sample_uuid",
            _weighted_sum([1, shift, shift**2], scaled_coefs).alias("intercept"),
            (_weighted_sum([0, 1, 2 * shift], scaled_coefs) / gc_scale).alias("linear"),
            (scaled_coefs[2] / gc_scale**2).alias("quadratic"),
        )
        write_table(coefficients, output)

    bias = exp(
        scaled_coefs[0] + scaled_gc * (scaled_coefs[1] + scaled_gc * scaled_coefs[2])
    )
    return _build_count_matrix(windows.rows, fits, counts).select(
        *SAMPLE_WINDOW_KEYS,
        "gc_share",
        "fragment_count",
        bias.alias("bias"),
        ((1 + col("fragment_count")) / bias).alias("corrected_ratio"),
    )


def _count_fragments_per_window(study: Study, window_size: int) -> DataFrame:
    window_start_col = window_start(midpoint(), window_size).alias("window_start")
    grouped = study.sample_fragments().groupBy("sample_uuid", "chrom", window_start_col)
    return materialize(grouped.agg(count("*").alias("fragment_count")))


def _count_fragments_per_sample(counts: DataFrame) -> DataFrame:
    return counts.groupBy("sample_uuid").agg(
        F.sum("fragment_count").alias("sample_size")
    )


def _build_count_matrix(
    windows: DataFrame, samples: MaterializedTable, counts: DataFrame
) -> DataFrame:
    """Return ``fragment_count`` for every (window, sample) pair, filling missing counts with 0."""
    return (
        build_dense_grid(windows, samples)
        .join(counts, SAMPLE_WINDOW_KEYS, "left")
        .fillna(0, "fragment_count")
    )


def _weighted_sum(weights, terms: list[Column]) -> Column:
    return sum(float(weight) * term for weight, term in zip(weights, terms))


def _segment_tracks(cells: pa.Table, window_size: int, min_score: int) -> pa.Table:
    sample_counts = cells["own"].to_numpy()
    other_counts = cells["other"].to_numpy()
    track_offsets = [
        *np.flatnonzero(run_starts(cells, ["sample_uuid", "chrom"])),
        cells.num_rows,
    ]
    starts = np.array(
        sorted(
            _find_segment_starts(
                sample_counts,
                other_counts,
                list(zip(track_offsets, track_offsets[1:])),
                min_score,
            )
        )
    )
    ends = np.append(starts[1:], cells.num_rows)
    window_starts = cells["window_start"].to_numpy()
    return pa.table(
        {
            "sample_uuid": cells["sample_uuid"].take(starts),
            "chrom": cells["chrom"].take(starts),
            "start_pos": window_starts[starts],
            "end_pos": window_starts[ends - 1] + window_size - 1,
            "window_count": ends - starts,
            "own_count": np.add.reduceat(sample_counts, starts),
            "other_count": np.add.reduceat(other_counts, starts),
        }
    )


def _find_segment_starts(
    sample_counts: np.ndarray,
    other_counts: np.ndarray,
    pending_segments: list[tuple[int, int]],
    min_score: int,
) -> Iterator[int]:
    while pending_segments:
        start, end = pending_segments.pop()
        if split_offset := _find_best_breakpoint(
            sample_counts[start:end], other_counts[start:end], min_score
        ):
            pending_segments += [
                (start, start + split_offset),
                (start + split_offset, end),
            ]
        else:
            yield start


def _find_best_breakpoint(
    sample_counts: np.ndarray, other_counts: np.ndarray, min_score: int
) -> int | None:
    """Return the number of windows before the best breakpoint, if its score exceeds ``min_score``.

    Candidates are shortlisted in floating point, then compared using exact rational arithmetic.
    """
    sample_cumsum = np.cumsum(sample_counts)
    other_cumsum = np.cumsum(other_counts)
    sample_total = int(sample_cumsum[-1])
    other_total = int(other_cumsum[-1])
    if len(sample_counts) < 2 or sample_total == 0 or other_total == 0:
        return None
    total = sample_total + other_total

    def chi_square(a, b):
        denominator = (a + b) * (total - a - b) * sample_total * other_total
        return total * (a * other_total - b * sample_total) ** 2 / denominator

    approx_scores = chi_square(
        sample_cumsum[:-1].astype(float), other_cumsum[:-1].astype(float)
    )
    candidates = np.flatnonzero(
        approx_scores >= max(approx_scores.max(), min_score) * (1 - 1e-6)
    )
    exact_scores = [
        chi_square(Fraction(int(sample_cumsum[i])), int(other_cumsum[i]))
        for i in candidates
    ]
    if not exact_scores or max(exact_scores) <= min_score:
        return None
    return int(candidates[exact_scores.index(max(exact_scores))]) + 1
