"""Pairwise comparison within buckets, without materializing a row per pair.

Each bucket is hash-partitioned into blocks, and each pair of blocks is a *tile* that one task
compares as a matrix. This bounds the work per tile regardless of bucket size. A tile emits one row
per matched member, with its number of links (matches) and the root of its component in the tile.
This is enough to compute link counts and connected components, so n near-duplicates never produce
n^2 rows. If only components are needed, such a group also avoids n^2 comparisons.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from strandwork.operators.components import connected_components, union_roots
from strandwork.plans.batches import map_chunks, run_starts
from strandwork.plans.joins import with_join_hint, materialize_lookup
from strandwork.plans.partitions import full_width
from strandwork.plans.scratch import (
    MaterializedTable,
    keeping_last_table,
    materialize,
    store,
)

# Maps row indices of shapes (tiles, m) and (tiles, n) to a match mask of shape (tiles, m, n).
SimilarityPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a similarity predicate from the payloads of a chunk of tiles.
PredicateFactory = Callable[[pa.ChunkedArray], SimilarityPredicate]

BLOCK_ROWS = 512
CHUNK_BYTES = 2 << 20
# Small tiles of the same shape are compared in batches of up to this many pairs.
PAIRS_PER_BATCH = 1 << 16

_TILE_KEYS = ("bucket", "low", "high")
_BLOCK_ID_EXPR = "pmod(xxhash64(item), blocks)"


def deduplicate_by_fingerprint(rows: DataFrame) -> MaterializedTable:
    """Return one row per ``fingerprint`` with a unique ``item``, ``copies`` and the minimum ``id``.

    All other columns must be functionally dependent on the fingerprint.
    """
    other_columns = [name for name in rows.columns if name not in ("fingerprint", "id")]
    deduplicated = rows.groupBy("fingerprint", *other_columns).agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    return store(deduplicated.withColumn("item", monotonically_increasing_id()))


def drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop buckets with only one entry and add the bucket ``size`` to the remaining entries."""
    sizes = entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    return entries.join(materialize_lookup(sizes), "bucket")


def deduplicate_buckets(entries: DataFrame) -> DataFrame:
    """Like ``drop_singleton_buckets``, but also keep only one bucket per distinct set of items.

    Near-duplicates collide in most tables of an index. Item sets are identified by a 128-bit hash.
    """
    item_set_hashes = (bit_xor(xxhash64(lit(salt), "item")) for salt in range(2))
    distinct_buckets = (
        entries.groupBy("bucket")
        .agg(count("*").alias("size"), struct(*item_set_hashes).alias("items"))
        .filter("size > 1")
        .groupBy("size", "items")
        .agg(F.min("bucket").alias("bucket"))
    )
    return entries.join(materialize_lookup(distinct_buckets), "bucket")


def prefilter_by_sketch(
    entries: DataFrame, sketches: DataFrame, measure: PredicateFactory
) -> DataFrame:
    """Drop entries with no sketch match in their bucket, then apply ``deduplicate_buckets``.

    ``sketches`` holds a small ``payload`` per ``item``. Multi-block buckets are not filtered, since
    ``connect_members`` compares fewer of their pairs than the prefilter would.
    """
    bucketed = materialize(drop_singleton_buckets(entries)).withColumn(
        "blocks", compute_block_count(col("size"))
    )
    small_buckets = (
        bucketed.filter("blocks = 1")
        .join(materialize_lookup(sketches), "item")
        .withColumn("copies", lit(1))
    )
    candidates = compare_members(small_buckets, measure).select("bucket", "item")
    large_buckets = bucketed.filter("blocks > 1").select("bucket", "item")
    return deduplicate_buckets(materialize(candidates.union(large_buckets)))


def compute_block_count(size: Column) -> Column:
    """Return the number of blocks needed for a bucket with ``size`` members."""
    return ceil(size / BLOCK_ROWS)


def compare_members(members: DataFrame, measure: PredicateFactory) -> DataFrame:
    """Compare members (``bucket``, ``blocks``, ``item``, ``copies``, ``payload``) per bucket.

    Summing ``links`` by ``bucket`` and ``item`` gives the total copies of that item's matches in
    the bucket. The ``item``-to-``root`` edges have the same connected components as the links.
    """
    return _compare_tiles(members, measure, _BLOCK_ID_EXPR, "sequence(0L, blocks - 1)")


@keeping_last_table()
def connect_members(members: DataFrame, measure: PredicateFactory) -> DataFrame:
    """Find the connected components of ``compare_members``, skipping redundant comparisons.

    The first pass compares each block with itself and adjacent blocks, which connects most of a
    large group of near-duplicates. The second pass compares members outside their bucket's largest
    component with the entire bucket.
    """
    adjacent_blocks_expr = "sequence(greatest(own - 1, 0), least(own + 1, blocks - 1))"
    initial_components = find_item_components(
        _compare_tiles(members, measure, _BLOCK_ID_EXPR, adjacent_blocks_expr)
    )
    large_buckets = members.filter("blocks > 2").join(
        materialize_lookup(initial_components), "item", "left"
    )
    block_layout = store(
        large_buckets.groupBy(
            "bucket", "blocks", coalesce("component", "item").alias("part")
        )
        .count()
        .groupBy("bucket", "blocks")
        .agg(expr("max(struct(count, part)) AS largest"), F.sum("count").alias("total"))
        .filter("largest.count < total")
        .withColumn("outside", expr("ceil(blocks * (1 - largest.count / total))"))
        .select("bucket", "largest.part", "outside")
    )
    if not block_layout.row_count:
        return materialize(initial_components)
    # The first ``outside`` blocks hold the members outside the largest component.
    in_largest = "coalesce(component, item) = part"
    block_expr = (
        f"if({in_largest}, outside + {_BLOCK_ID_EXPR}, pmod(xxhash64(item), outside))"
    )
    other_blocks_expr = f"sequence(0L, outside - 1 + if({in_largest}, 0, blocks))"
    remaining_matches = _compare_tiles(
        large_buckets.join(with_join_hint(block_layout), "bucket"),
        measure,
        block_expr,
        other_blocks_expr,
    )
    return materialize(
        find_item_components(
            remaining_matches.select("item", "root").union(initial_components)
        )
    )


def find_item_components(matches: DataFrame) -> DataFrame:
    """Return ``item`` and ``component`` for each vertex on an ``item``-to-``root`` edge.

    Each connected component is identified by one of its items.
    """
    edges = (
        matches.filter("item != root").selectExpr("root AS a", "item AS b").distinct()
    )
    return connected_components(edges).withColumnRenamed("vertex", "item")


def sum_links_per_item(matches: DataFrame) -> DataFrame:
    """Sum ``links`` per ``item``, assuming no pair was compared in more than one bucket."""
    return matches.groupBy("item").agg(F.sum("links").alias("links"))


def _compare_tiles(
    members: DataFrame,
    measure: PredicateFactory,
    block_expr: str,
    other_blocks_expr: str,
) -> DataFrame:
    """Compare each member's block with an array of blocks, both given as SQL expressions."""
    tiles = (
        members.withColumn("own", expr(block_expr))
        .withColumn("other", explode(expr(other_blocks_expr)))
        .selectExpr(
            "bucket",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
            "own > other AS is_right",
            "item",
            "copies",
            "payload",
        )
        .repartition(full_width(members), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "is_right", "item")
    )

    def compare_chunk(chunk: pa.Table) -> pa.Table:
        is_similar = measure(chunk["payload"])
        items = chunk["item"].to_numpy()
        copies = chunk["copies"].to_numpy()
        links = np.zeros(len(items), np.int64)
        roots = np.arange(len(items))
        for left, right in _iter_tile_batches(chunk):
            adjacency = is_similar(left, right) & (
                left[:, :, None] != right[:, None, :]
            )
            links[left] = np.einsum("tlr,tr->tl", adjacency, copies[right])
            links[right] = np.einsum("tlr,tl->tr", adjacency, copies[left])
            roots = _merge_components(roots, left, right, adjacency)
        columns = {
            "bucket": chunk["bucket"],
            "item": items,
            "root": items[roots],
            "links": links,
        }
        return pa.table(columns).filter(links > 0)

    schema = "bucket bigint, item bigint, root bigint, links bigint"
    return map_chunks(
        tiles, compare_chunk, schema, chunk_bytes=CHUNK_BYTES, keep_together=_TILE_KEYS
    )


def _iter_tile_batches(chunk: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield left and right row indices per batch of tiles. Diagonal tiles have identical sides."""
    starts = np.flatnonzero(run_starts(chunk, _TILE_KEYS))
    ends = np.append(starts[1:], chunk.num_rows)
    right_sizes = np.add.reduceat(chunk["is_right"].to_numpy(), starts, dtype=np.int64)
    left_sizes = ends - starts - right_sizes
    is_diagonal = (chunk["low"].to_numpy() == chunk["high"].to_numpy())[starts]
    right_sizes = np.where(is_diagonal, left_sizes, right_sizes)
    for height, width in set(
        zip(left_sizes.tolist(), right_sizes.tolist(), strict=True)
    ):
        if height and width:
            tile_ids = np.flatnonzero((left_sizes == height) & (right_sizes == width))
            batch_size = max(1, PAIRS_PER_BATCH // (height * width))
            for batch in np.split(
                tile_ids, range(batch_size, len(tile_ids), batch_size)
            ):
                left = starts[batch, None] + np.arange(height)
                yield left, ends[batch, None] + np.arange(-width, 0)


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Merge components using one cross-component edge per row and column each round (Boruvka)."""
    while adjacency.any():
        row_mask = adjacency.any(axis=2)
        column_mask = adjacency.any(axis=1)
        row_neighbours = np.take_along_axis(right, adjacency.argmax(axis=2), axis=1)
        column_neighbours = np.take_along_axis(left, adjacency.argmax(axis=1), axis=1)
        roots = union_roots(roots, left[row_mask], row_neighbours[row_mask])
        roots = union_roots(roots, right[column_mask], column_neighbours[column_mask])
        adjacency = adjacency & (roots[left][:, :, None] != roots[right][:, None, :])
    return roots
