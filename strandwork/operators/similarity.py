"""Compute pairwise sample overlap without creating a row per shared member and sample pair.

A self-join would produce n^2 rows for a member present in n samples. Instead, each task computes
the Gram matrix of its slice of the members-by-samples matrix. Large cohorts are hash-partitioned
into panels, and a task processes one pair of panels (a tile) at a time to keep its matrices small.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
)

from strandwork.functions.arithmetic import ColumnOrName
from strandwork.plans.batches import map_chunks, split_by
from strandwork.plans.joins import with_join_hint
from strandwork.plans.partitions import full_width
from strandwork.plans.scratch import MaterializedTable, materialize, store

SAMPLES_PER_PANEL = 256
MEMBERS_PER_CHUNK = 100_000
MEMBERS_PER_PRODUCT = 4096


def compute_pairwise_overlap(
    members: DataFrame, names: DataFrame, dense: bool = False
) -> DataFrame:
    """Return one row per pair of samples that share a member, with ``sample_a < sample_b``.

    Each row of ``members`` lists sample keys in ``holders`` and their positive ``counts``;
    ``names`` maps ``sample_key`` to ``sample_uuid``. The result contains each sample's number of
    members and summed counts (``count_a``, ``weight_a``, ...), the intersection size
    (``shared_count``), and the sum of the minimum counts over the intersection (``shared_weight``).
    If ``dense`` is set, pairs of non-empty samples with no overlap are also included.
    """
    samples = store(names)
    num_panels = max(1, math.ceil(samples.row_count / SAMPLES_PER_PANEL))
    overlaps = materialize(
        _compute_overlap_totals(members.select("holders", "counts"), num_panels)
    )
    sample_totals = overlaps.filter("key_a = key_b").join(
        with_join_hint(samples), expr("key_a = sample_key")
    )
    sample_totals = sample_totals.selectExpr(
        "sample_uuid AS sample",
        "key_a AS key",
        "shared_count AS count",
        "shared_weight AS weight",
    )
    sample_totals = store(sample_totals)
    if dense:
        pairs = unordered_pairs(sample_totals, "sample").join(
            overlaps, ["key_a", "key_b"], "left"
        )
        return pairs.fillna(0, ["shared_count", "shared_weight"]).drop("key_a", "key_b")
    totals_a, totals_b = (
        _add_column_suffix(with_join_hint(sample_totals), suffix)
        for suffix in ("_a", "_b")
    )
    pairs = overlaps.join(totals_a, "key_a").join(totals_b, "key_b")
    return pairs.filter("sample_a < sample_b").drop("key_a", "key_b")


def unordered_pairs(items: MaterializedTable, name: str) -> DataFrame:
    """Return all unordered pairs of items, with columns suffixed ``_a`` and ``_b``.

    Both sides are hash-partitioned into panels and joined on the panel pair, which keeps the
    number of rows per join key small.
    """
    num_panels = max(1, math.ceil(items.row_count / SAMPLES_PER_PANEL))
    num_partitions = max(full_width(items.rows), num_panels**2)
    join_keys = ["panel_a", "panel_b"]

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        with_panel = items.rows.withColumn("panel", pmod(F.hash(name), lit(num_panels)))
        all_panels = explode(sequence(lit(0), lit(num_panels - 1)))
        tiled = _add_column_suffix(with_panel, suffix).withColumn(
            f"panel{other_suffix}", all_panels
        )
        return tiled.repartition(num_partitions, *join_keys)

    pairs = (
        build_join_side("_a", "_b")
        .join(build_join_side("_b", "_a").hint("merge"), join_keys)
        .drop(*join_keys)
    )
    return pairs.filter(col(f"{name}_a") < col(f"{name}_b"))


def _add_column_suffix(rows: DataFrame, suffix: str) -> DataFrame:
    return rows.toDF(*(column + suffix for column in rows.columns))


def _compute_overlap_totals(members: DataFrame, num_panels: int) -> DataFrame:
    """Compute ``shared_count`` and ``shared_weight`` per ordered key pair, including self-pairs."""

    def panel_id(key: ColumnOrName) -> Column:
        return pmod(F.hash(key), lit(num_panels))

    def tile_id(panel_a: ColumnOrName, panel_b: ColumnOrName) -> Column:
        return least(panel_a, panel_b) * num_panels + greatest(panel_a, panel_b)

    def is_in_tile(entry: Column) -> Column:
        return panel_id(entry.holders).isin(col("first"), col("second"))

    if num_panels == 1:
        tiled = members.withColumn("tile", lit(0))
    else:
        tiled = (
            members.withColumn("panels", array_distinct(transform("holders", panel_id)))
            .withColumn("first", explode("panels"))
            .withColumn("second", explode("panels"))
            .filter("first <= second")
            .withColumn("part", F.filter(arrays_zip("holders", "counts"), is_in_tile))
            .select(
                "part.holders", "part.counts", tile_id("first", "second").alias("tile")
            )
            .hint("rebalance", "tile")
            .sortWithinPartitions("tile")
        )
    schema = "tile bigint, key_a bigint, key_b bigint, shared_count bigint, shared_weight bigint"
    return (
        map_chunks(tiled, _multiply_tiles, schema, chunk_rows=MEMBERS_PER_CHUNK)
        .filter(col("tile") == tile_id(panel_id("key_a"), panel_id("key_b")))
        .groupBy("key_a", "key_b")
        .agg(*(F.sum(name).alias(name) for name in ("shared_count", "shared_weight")))
    )


def _multiply_tiles(chunk: pa.Table) -> pa.Table:
    return pa.concat_tables(_multiply_tile(*tile) for tile in split_by(chunk, "tile"))


def _multiply_tile(tile: int, members: pa.Table) -> pa.Table:
    encoded = pc.list_flatten(members["holders"]).combine_chunks().dictionary_encode()
    keys = encoded.dictionary.to_numpy()
    sample_idx = encoded.indices.to_numpy()
    weights = pc.list_flatten(members["counts"]).to_numpy()
    member_idx = pc.list_parent_indices(members["holders"]).to_numpy()

    counts, minima = np.zeros((2, len(keys), len(keys)))
    for presence in _iter_shared_row_blocks(
        member_idx, sample_idx, np.ones(len(sample_idx), np.float32), len(keys)
    ):
        counts += presence.T @ presence
    # min(a, b) = 1 + min(a - 1, b - 1), so only counts above 1 need further work.
    has_excess = weights > 1
    for excess in _iter_shared_row_blocks(
        member_idx[has_excess],
        sample_idx[has_excess],
        weights[has_excess] - 1.0,
        len(keys),
    ):
        minima += _sum_pairwise_minima(excess)
    minima += counts
    np.fill_diagonal(counts, np.bincount(sample_idx))
    np.fill_diagonal(minima, np.bincount(sample_idx, weights))

    a, b = np.nonzero(counts)
    return pa.table(
        {
            "tile": np.full(len(a), tile),
            "key_a": keys[a],
            "key_b": keys[b],
            "shared_count": counts[a, b].astype(np.int64),
            "shared_weight": minima[a, b].astype(np.int64),
        }
    )


def _iter_shared_row_blocks(
    row_idx: np.ndarray, col_idx: np.ndarray, value: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield dense blocks of the sparse matrix rows that have at least two entries."""
    row_sizes = np.bincount(row_idx)
    is_shared = row_sizes[row_idx] > 1
    row_idx = np.cumsum(row_sizes > 1)[row_idx[is_shared]] - 1
    col_idx = col_idx[is_shared]
    value = value[is_shared]
    for first_row in range(0, row_idx.max(initial=-1) + 1, MEMBERS_PER_PRODUCT):
        start, end = np.searchsorted(
            row_idx, [first_row, first_row + MEMBERS_PER_PRODUCT]
        )
        block = np.zeros((row_idx[end - 1] - first_row + 1, width), value.dtype)
        block[row_idx[start:end] - first_row, col_idx[start:end]] = value[start:end]
        yield block


def _sum_pairwise_minima(weights: np.ndarray) -> np.ndarray:
    """Sum the element-wise minima of each column pair. Only off-diagonal results are valid.

    Each iteration subtracts a row's smallest positive entry from all of its positive entries and
    accumulates that contribution with a matrix product.
    """
    total = np.zeros((weights.shape[1],) * 2)
    while len(weights):
        presence = weights > 0
        row_minima = presence * np.where(presence, weights, np.inf).min(
            axis=1, keepdims=True
        )
        total += row_minima.T @ presence
        weights = weights - row_minima
        weights = weights[np.count_nonzero(weights, axis=1) > 1]
    return total
