"""Estimate the tumour DNA fraction from fragment coordinates using ridge regression.

Tumour DNA has shorter fragments and chromosome gains or losses, so the features are the square
roots of the fraction of a sample's fragments in each length bin and on each chromosome.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    greatest,
    least,
    lit,
    sqrt,
    transform,
    when,
)

from strandwork.functions.arithmetic import div
from strandwork.functions.dna import CHROMOSOMES
from strandwork.functions.intervals import interval_length
from strandwork.functions.vectors import to_dense_frequencies, sparse_vector
from strandwork.models import RESULT_DIGITS
from strandwork.models.cross_fitting import Learner, apply_saved_model, cross_fit
from strandwork.study import Study, StudySource

LENGTH_BIN_WIDTH = 10
# The last length bin holds all longer fragments; the first chromosome bin holds unknown chroms.
LENGTH_BINS = 41
FEATURE_COUNT = LENGTH_BINS + 1 + len(CHROMOSOMES)
# Ridge penalty as a fraction of the total feature variance.
PENALTY = 0.01


def predict_tumor_fraction(
    spark: SparkSession, study: StudySource, output: str | None = None
) -> DataFrame:
    """Return each sample's ``predicted_fraction`` from a model trained on other donors.

    If ``output`` is set, a model trained on all labelled samples is written there for use with
    ``predict_new_tumor_fractions``.
    """
    study = Study.of(spark, study)
    samples = _sample_features(study).join(study.labels(), "sample_uuid", "left")
    learner = Learner((FEATURE_COUNT + 2,) * 2, _cross_products, _solve_ridge)
    scored = cross_fit(samples, col("tumor_fraction"), learner, output)
    return scored.select("sample_uuid", "tumor_fraction", _predicted_fraction())


def predict_new_tumor_fractions(
    spark: SparkSession, study: StudySource, model: str
) -> DataFrame:
    """Score samples with a model saved by ``predict_tumor_fraction``."""
    scored = apply_saved_model(_sample_features(Study.of(spark, study)), model)
    return scored.select("sample_uuid", _predicted_fraction())


def _sample_features(study: Study) -> DataFrame:
    length_bin = least(div(interval_length(), LENGTH_BIN_WIDTH), lit(LENGTH_BINS - 1))
    chrom_bin = LENGTH_BINS + array_position(lit(list(CHROMOSOMES)), col("chrom"))
    frequencies = to_dense_frequencies("counts", FEATURE_COUNT, "fragments")
    return (
        study.sample_fragments()
        .select("sample_uuid", explode(array(length_bin, chrom_bin)).alias("feature"))
        .groupBy("sample_uuid", "feature")
        .count()
        .groupBy("sample_uuid")
        .agg(
            sparse_vector("feature", "count").alias("counts"),
            F.sum(when(col("feature") < LENGTH_BINS, col("count"))).alias("fragments"),
        )
        .select(
            "sample_uuid", transform(frequencies, lambda x: sqrt(x)).alias("features")
        )
    )


def _predicted_fraction() -> Column:
    clipped = least(greatest("score", lit(0.0)), lit(1.0))
    return F.round(clipped, RESULT_DIGITS).alias("predicted_fraction")


def _cross_products(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    augmented = np.column_stack([np.ones(len(labels)), features, labels])
    return augmented.T @ augmented


def _solve_ridge(products: np.ndarray) -> tuple[float, np.ndarray]:
    sample_count = products[0, 0]
    if sample_count == 0:
        return 0.0, np.zeros(FEATURE_COUNT)
    means = products[0, 1:] / sample_count
    centred = products[1:, 1:] - sample_count * np.outer(means, means)
    xtx, xty = centred[:-1, :-1], centred[:-1, -1]
    penalty = PENALTY * max(np.trace(xtx), 1e-6)
    weights = np.linalg.solve(xtx + penalty * np.eye(FEATURE_COUNT), xty)
    return means[-1] - means[:-1] @ weights, weights
