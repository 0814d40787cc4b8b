"""Cross-fitted linear models, where no sample is scored by a model trained on its donor."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    pmod,
    xxhash64,
)

from strandwork.functions.vectors import dot
from strandwork.plans.batches import as_arrays, as_matrix, sum_arrays
from strandwork.plans.scratch import materialize
from strandwork.sinks.tables import write_table
from strandwork.sources.storage import Storage

NUM_FOLDS = 10


@dataclass(frozen=True)
class Learner:
    """An estimator that fits a linear model from additive sufficient statistics.

    ``summarize`` maps a feature matrix and its labels to an array of ``shape``. ``solve`` maps a
    sum of such arrays to an intercept and weights, and must handle the case of zero samples.
    """

    shape: tuple[int, ...]
    summarize: Callable[[np.ndarray, np.ndarray], np.ndarray]
    solve: Callable[[np.ndarray], tuple[float, np.ndarray]]


def cross_fit(
    samples: DataFrame, label: Column, learner: Learner, model_path: str | None
) -> DataFrame:
    """Add an out-of-fold ``score`` to rows of ``sample_uuid``, ``subject_code`` and ``features``.

    Donors are hashed into folds, and each fold is scored by a model trained on the others. Statistics
    for all folds are computed in one pass. If ``model_path`` is set, a model trained on all labelled
    samples is written there.
    """
    spark = samples.sparkSession
    fold = pmod(xxhash64(coalesce("subject_code", "sample_uuid")), lit(NUM_FOLDS))
    samples = materialize(samples.withColumn("fold", fold))
    summarize = learner.summarize
    shape = (NUM_FOLDS, *learner.shape)

    def summarize_by_fold(batch: pa.Table) -> np.ndarray:
        features = as_matrix(batch, "features")
        labels = batch["label"].to_numpy()
        fold_masks = batch["fold"].to_numpy() == np.arange(NUM_FOLDS)[:, None]
        return np.stack(
            [summarize(features[mask], labels[mask]) for mask in fold_masks]
        )

    training = samples.select(
        "fold", "features", label.cast("double").alias("label")
    ).dropna()
    fold_stats = sum_arrays(training, summarize_by_fold, shape)
    if model_path is not None:
        write_table(
            _models_to_dataframe(spark, [learner.solve(fold_stats.sum(axis=0))]).drop(
                "fold"
            ),
            model_path,
        )
    fold_models = [
        learner.solve(np.delete(fold_stats, i, axis=0).sum(axis=0))
        for i in range(NUM_FOLDS)
    ]
    return _score_samples(samples, _models_to_dataframe(spark, fold_models))


def apply_saved_model(samples: DataFrame, model_path: str) -> DataFrame:
    """Add a ``score`` column by applying a model saved by ``cross_fit`` to ``features``."""
    spark = samples.sparkSession
    model = spark.read.parquet(Storage(spark).literal(model_path)).first()
    weights = from_json(lit(str(model.weights)), "array<double>")
    return samples.withColumn("score", model.intercept + dot("features", weights))


def _models_to_dataframe(
    spark: SparkSession, models: list[tuple[float, np.ndarray]]
) -> DataFrame:
    intercepts, weights = zip(*models)
    columns = {
        "fold": np.arange(len(models)),
        "intercept": np.array(intercepts, float),
        "weights": as_arrays(np.array(weights)),
    }
    return spark.createDataFrame(pa.table(columns))


def _score_samples(samples: DataFrame, models: DataFrame) -> DataFrame:
    score = col("intercept") + dot("features", "weights")
    return samples.join(broadcast(models), "fold").select(
        *samples.columns, score.alias("score")
    )
