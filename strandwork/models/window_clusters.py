"""Cluster genome windows by 3-mer composition using k-means.

Initialization is deterministic: windows are ranked by GC content and split into equal-sized groups.
Each iteration can only improve on that assignment, and cluster numbers roughly follow GC content.
"""

from collections.abc import Callable
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from strandwork.functions.dna import BASES
from strandwork.operators.kmers import explode_codes, build_kmer_profiles
from strandwork.plans.batches import as_arrays, as_matrix, map_chunks, sum_arrays
from strandwork.plans.scratch import materialize
from strandwork.sinks.tables import write_table
from strandwork.study import Study, StudySource

K = 3
GC_SHARE_OF_KMER = np.array(
    [(kmer.count("C") + kmer.count("G")) / K for kmer in product(BASES, repeat=K)]
)
# Number of GC content bins for ranking windows, and of hash buckets for breaking ties in a bin.
GC_STEPS, LOTS = 2048, 64
# The clustering has converged once at most this fraction of windows would be reassigned.
REASSIGNMENT_TOLERANCE = 0.03
# Centroids are rounded so that results do not depend on Spark's summation order.
MEAN_DIGITS = 12

Assignment = Callable[[pa.Table], np.ndarray]


def cluster_reference_windows(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    clusters: int = 5,
    window_size: int = 1000,
    min_kmers: int = 500,
) -> DataFrame:
    """Cluster genome windows by 3-mer frequencies, with the squared distance to their centroid.

    If ``output`` is set, the centroids are written there as a table.
    """
    tiles = Study.of(spark, study).genome.tiles(window_size)
    by_code = explode_codes(tiles, K, "forward").groupBy("chrom", "tile_start", "code")
    windows = materialize(
        build_kmer_profiles(
            by_code.agg(count("*").alias("kmer_count")), K, ["chrom", "tile_start"]
        )
        .filter(col("kmer_total") >= min_kmers)
        .withColumn("lot", pmod(F.hash("chrom", "tile_start"), lit(LOTS)))
    )
    assign = _make_gc_rank_assignment(windows, clusters)
    means, sizes, _ = _compute_centroids(windows, clusters, assign, assign)
    while True:
        assign_nearest = partial(_nearest_centroid, means=means, sizes=sizes)
        new_means, new_sizes, reassigned_count = _compute_centroids(
            windows, clusters, assign_nearest, assign
        )
        if reassigned_count <= REASSIGNMENT_TOLERANCE * sizes.sum():
            break
        assign, means, sizes = assign_nearest, new_means, new_sizes

    if output is not None:
        non_empty = np.flatnonzero(sizes).astype(np.int32)
        table = {
            "cluster_no": non_empty,
            "window_count": sizes[non_empty],
            "mean": as_arrays(means[non_empty]),
        }
        write_table(spark.createDataFrame(pa.table(table)), output)

    def predict_batch(batch: pa.Table) -> pa.Table:
        labels = assign(batch).astype(np.int32)
        squared_distances = np.square(
            as_matrix(batch, "frequencies") - means[labels]
        ).sum(axis=1)
        return pa.table(
            [batch["chrom"], batch["tile_start"], labels, squared_distances],
            names=["chrom", "window_start", "cluster_no", "squared_distance"],
        )

    schema = (
        "chrom string, window_start bigint, cluster_no int, squared_distance double"
    )
    return map_chunks(windows, predict_batch, schema)


def _gc_sort_key(windows: pa.Table) -> np.ndarray:
    gc_bin = np.rint(
        as_matrix(windows, "frequencies") @ GC_SHARE_OF_KMER * (GC_STEPS - 1)
    )
    return gc_bin.astype(np.int64) * LOTS + windows["lot"].to_numpy()


def _make_gc_rank_assignment(windows: DataFrame, cluster_count: int) -> Assignment:
    key_count = GC_STEPS * LOTS
    histogram = sum_arrays(
        windows,
        lambda batch: np.bincount(_gc_sort_key(batch), minlength=key_count),
        (key_count,),
    )
    rank_offsets = np.cumsum(histogram) - histogram
    boundaries = np.searchsorted(
        rank_offsets, np.arange(1, cluster_count) * histogram.sum() / cluster_count
    )
    return lambda batch: np.searchsorted(boundaries, _gc_sort_key(batch), side="right")


def _nearest_centroid(
    windows: pa.Table, means: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    squared_distances = np.square(
        as_matrix(windows, "frequencies")[:, None] - means
    ).sum(axis=2)
    return np.where(sizes > 0, squared_distances, np.inf).argmin(axis=1)


def _compute_centroids(
    windows: DataFrame,
    cluster_count: int,
    assign: Assignment,
    assign_previous: Assignment,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each cluster's centroid and size, and the number of reassigned windows."""

    def compute_partial_sums(batch: pa.Table) -> np.ndarray:
        labels = assign(batch)
        is_reassigned = labels != assign_previous(batch)
        columns = [as_matrix(batch, "frequencies"), np.ones(len(labels)), is_reassigned]
        return (labels == np.arange(cluster_count)[:, None]) @ np.column_stack(columns)

    sums = sum_arrays(windows, compute_partial_sums, (cluster_count, 4**K + 2))
    sizes = sums[:, -2].astype(np.int64)
    means = sums[:, :-2] / np.maximum(sizes, 1)[:, None]
    return means.round(MEAN_DIGITS), sizes, int(sums[:, -1].sum())
