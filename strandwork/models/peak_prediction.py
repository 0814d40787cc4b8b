"""Predict which genome windows contain a peak from sequence alone.

A window's score is the sum of the log-ratios of its distinct k-mers, restricted to k-mers whose
presence differs significantly between training windows with and without a peak. Overlapping k-mers
make that sum overconfident, so it is calibrated to a probability by logistic regression on the
training scores.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    log,
    try_divide,
)

from strandwork.functions.arithmetic import chi_square_terms, logistic
from strandwork.functions.intervals import midpoint, window_start
from strandwork.functions.kmer_codes import INVALID_CODE, encode_kmers, decode_kmer
from strandwork.models import RESULT_DIGITS
from strandwork.plans.joins import with_join_hint
from strandwork.plans.scratch import MaterializedTable, materialize, store
from strandwork.sinks.tables import write_table
from strandwork.study import PEAK_FILES, Study, StudySource

TRAINING_CHROMOSOMES = tuple(f"chr{number}" for number in range(1, 23, 2))
MIN_CHI_SQUARE = 20
# Weights are quantized to multiples of this, so scores do not depend on summation order.
WEIGHT_UNIT = 0.01
WINDOW_KEYS = ["chrom", "window_start"]


def predict_peaks_from_sequence(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    replicates: tuple[str, ...] = PEAK_FILES,
    k: int = 6,
    window_size: int = 200,
) -> DataFrame:
    """Train on odd-numbered chromosomes and predict a probability for each full held-out window.

    ``has_peak`` indicates whether a window contains a peak's midpoint. If ``output`` is set, the
    model is written there: the log-odds of a peak is the summed ``weight`` of a window's canonical
    k-mers plus the intercept, which is stored as the empty k-mer.
    """
    windows = _build_labelled_windows(Study.of(spark, study), replicates, window_size)
    codes = explode(array_distinct(encode_kmers("bases", k)))
    kmers = (
        windows.rows.withColumn("code", codes)
        .filter(col("code") != INVALID_CODE)
        .drop("bases")
    )
    weights = store(
        _compute_kmer_weights(kmers.filter("is_training"), **windows.metrics)
    )
    by_window = kmers.join(with_join_hint(weights), "code").groupBy(*WINDOW_KEYS)
    window_scores = by_window.agg(F.sum("units").alias("score"))
    scored = materialize(
        windows.rows.drop("bases")
        .join(window_scores, WINDOW_KEYS, "left")
        .fillna(0, "score")
    )

    # Scores are bounded integers, so the histogram is small enough to collect for any genome.
    by_score = scored.filter("is_training").groupBy("score")
    histogram = by_score.agg(count_if("has_peak"), count("*"))
    scores, peak_counts, window_counts = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    intercept, slope = _fit_logistic_curve(
        scores * WEIGHT_UNIT, peak_counts, window_counts
    )
    slope_per_unit = slope * WEIGHT_UNIT

    if output is not None:
        coefficients = weights.rows.select(
            decode_kmer("code", k), col("units") * slope_per_unit
        )
        intercept_row = spark.range(1).select(lit(""), lit(intercept))
        write_table(coefficients.union(intercept_row).toDF("kmer", "weight"), output)
    probability = F.round(
        logistic(intercept + slope_per_unit * col("score")), RESULT_DIGITS
    )
    held_out = scored.filter("NOT is_training")
    return held_out.select(
        *WINDOW_KEYS, "has_peak", probability.alias("peak_probability")
    )


def _build_labelled_windows(
    study: Study, tracks: tuple[str, ...], window_size: int
) -> MaterializedTable:
    tiles = study.genome.tiles(window_size).filter(length("bases") == window_size)
    midpoint_window = window_start(midpoint(), window_size).alias("window_start")
    peak_counts = study.features(*tracks).groupBy("chrom", midpoint_window).count()
    windows = (
        tiles.withColumnRenamed("tile_start", "window_start")
        .join(peak_counts, WINDOW_KEYS, "left")
        .select(
            *WINDOW_KEYS,
            "bases",
            col("count").isNotNull().alias("has_peak"),
            col("chrom").isin(*TRAINING_CHROMOSOMES).alias("is_training"),
        )
    )
    return store(
        windows,
        with_peak=expr("count_if(is_training AND has_peak)"),
        without_peak=expr("count_if(is_training AND NOT has_peak)"),
    )


def _compute_kmer_weights(
    kmers: DataFrame, with_peak: int, without_peak: int
) -> DataFrame:
    positives = count_if("has_peak").cast("double")
    negatives = count_if(~col("has_peak")).cast("double")
    chi_square = try_divide(
        *chi_square_terms(
            positives, negatives, with_peak - positives, without_peak - negatives
        )
    )
    expected = negatives * with_peak / max(without_peak, 1)
    quantized_weight = F.round(
        log((positives + 1) / (expected + 1)) / WEIGHT_UNIT
    ).cast("long")
    kmer_stats = kmers.groupBy("code").agg(
        quantized_weight.alias("units"), chi_square.alias("chi_square")
    )
    return kmer_stats.filter(col("chi_square") >= MIN_CHI_SQUARE).select(
        "code", "units"
    )


def _fit_logistic_curve(
    scores: np.ndarray, peak_counts: np.ndarray, window_counts: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method; a small L2 penalty keeps them finite."""
    design = np.column_stack([np.ones(len(scores)), scores])
    l2_penalty = 0.1 * np.eye(2)
    coefficients = np.zeros(2)
    for _ in range(100):
        probability = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = (
            design.T @ (peak_counts - window_counts * probability)
            - l2_penalty @ coefficients
        )
        hessian = (
            design.T * (window_counts * probability * (1 - probability)) @ design
            + l2_penalty
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
