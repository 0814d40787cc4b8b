"""Case/control classification from read k-mers, using nearest shrunken centroids.

Features are canonical 6-mer frequencies, square-root transformed to stabilize their variance.
Only k-mers whose class means differ by more than two standard errors get a nonzero weight,
which suits cohorts with far fewer samples than k-mers.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, transform, when, zeroifnull

from strandwork.functions.arithmetic import logistic
from strandwork.models import RESULT_DIGITS
from strandwork.models.cross_fitting import Learner, apply_saved_model, cross_fit
from strandwork.operators.kmer_counts import count_codes
from strandwork.operators.kmers import build_kmer_profiles
from strandwork.operators.samples import sample_keys
from strandwork.study import Study, StudySource

K = 6
SHRINKAGE = 2.0
# Log-odds of a sample at the case centroid; negated at the control centroid.
CENTROID_LOGIT = 3.0


def classify_samples_by_kmers(
    spark: SparkSession, study: StudySource, output: str | None = None
) -> DataFrame:
    """Predict each sample's ``case_probability`` with a model trained on other donors.

    If ``output`` is set, a model trained on all labelled samples is written there for use by
    ``classify_new_samples``.
    """
    study = Study.of(spark, study)
    diagnosis = col("diagnosis")
    is_case = when(diagnosis.isin("case", "control"), diagnosis == "case")
    samples = _sample_features(study).join(study.labels(), "sample_uuid", "left")
    scored = cross_fit(
        samples,
        is_case,
        Learner((2, 3, 4**K), _compute_class_moments, _fit_from_moments),
        output,
    )
    return scored.select("sample_uuid", "diagnosis", _case_probability())


def classify_new_samples(
    spark: SparkSession, study: StudySource, model: str
) -> DataFrame:
    """Score read files with a model saved by ``classify_samples_by_kmers``."""
    scored = apply_saved_model(_sample_features(Study.of(spark, study)), model)
    return scored.select("sample_uuid", _case_probability())


def _sample_features(study: Study) -> DataFrame:
    """Return one row per sample with reads; ``features`` is null if it has no valid k-mers."""
    profiles = build_kmer_profiles(
        count_codes(study.reads(), K, "sample_key"), K, ["sample_key"]
    )
    samples = sample_keys(study.reads().select("sample_uuid").distinct())
    features = transform("frequencies", lambda frequency: sqrt(frequency)).alias(
        "features"
    )
    with_profiles = samples.join(profiles.hint("merge"), "sample_key", "left")
    return with_profiles.select("sample_uuid", features)


def _case_probability() -> Column:
    return F.round(logistic(zeroifnull("score")), RESULT_DIGITS).alias(
        "case_probability"
    )


def _compute_class_moments(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each feature's count, sum and sum of squares for controls and for cases."""
    features_by_class = (features[labels == 0], features[labels == 1])
    return np.array(
        [
            [(rows**power).sum(axis=0) for power in range(3)]
            for rows in features_by_class
        ]
    )


def _fit_from_moments(moments: np.ndarray) -> tuple[float, np.ndarray]:
    counts = moments[:, 0, :1]
    sums = moments[:, 1]
    sum_squares = moments[:, 2]
    null_model = 0.0, np.zeros(4**K)
    if counts.min() == 0:
        return null_model
    means = sums / counts
    mean_diff = means[1] - means[0]
    pooled_std = np.sqrt(
        np.maximum(sum_squares - sums * means, 0).sum(axis=0) / max(counts.sum() - 2, 1)
    )
    pooled_std += 0.1 * pooled_std[sums.any(axis=0)].mean() + 1e-6
    t_scores = mean_diff / (pooled_std * np.sqrt((1 / counts).sum()))
    weights = (
        np.sign(mean_diff) * np.maximum(np.abs(t_scores) - SHRINKAGE, 0) / pooled_std
    )
    if not weights.any():
        return null_model
    weights *= 2 * CENTROID_LOGIT / (weights @ mean_diff)
    return -weights @ means.mean(axis=0), weights
