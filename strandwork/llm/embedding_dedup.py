"""Find near-duplicate embeddings within each label using lattice hashing and cosine verification.

Identical vectors are deduplicated first. Each remaining vector is assigned, as narrow rows, to its
own and neighboring cells in the ``lattice`` hash tables. Most cell collisions are false positives
and are filtered out using the sketches from ``compute_sign_sketches``. Only the remaining
candidates are fetched and compared, and cells with identical members are compared only once. The
resulting links define connected components. A pair can still collide in several cells, so links are
counted in a second comparison within each component, which also finds links that all tables missed.

No link has a similarity below the threshold. A pair exactly at the threshold is missed with
probability at most ``1 - recall``, and more similar pairs far less often.

Edge cases: a vector has no links if its label is null, or if it is null, empty, all zeros, or has a
null or non-finite element. Vectors of different lengths are never linked. Repeated rows count as
duplicates of each other. A component's id is its smallest non-null ``vec_id``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    when,
)

from strandwork.llm import linking
from strandwork.llm.lattice import LatticeTables
from strandwork.llm.sign_sketches import (
    max_hamming_distance,
    compute_sign_sketches,
    sketch_test,
)
from strandwork.plans.batches import map_chunks, split_by
from strandwork.plans.joins import materialize_lookup
from strandwork.plans.partitions import ensure_parallelism
from strandwork.plans.scratch import keeping_last_table, materialize

THRESHOLD = 0.93
RECALL = 0.999
# Fraction of the false-negative budget allocated to the sketches. The hash tables get the rest.
SKETCH_MISS_RATE = 0.01

CHUNK_BYTES = 1 << 20


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    seed: int = 0,
) -> DataFrame:
    """Assign each row (``vec_id``, ``embedding``, ``label``) a near-duplicate ``component_id``.

    ``n_links`` counts the other rows with the same label whose cosine similarity to it, in double
    precision, is at least ``threshold``. ``kept`` marks the row whose id is the component id.
    """
    is_valid = expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    content_hash = unhex(md5(to_json(struct("label", "embedding"))))
    rows = embeddings.select(
        col("vec_id").alias("id"),
        when(is_valid, content_hash).alias("fingerprint"),
        "label",
        col("embedding").alias("payload"),
    )
    components = _find_duplicate_components(
        rows.filter("fingerprint IS NOT NULL"), threshold, recall, seed
    )
    component_id = coalesce("component_id", "id")
    return rows.join(components, "fingerprint", "left").select(
        col("id").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _entries(vectors: DataFrame, tables: LatticeTables) -> DataFrame:
    """Return an (``item``, ``bucket``) row per vector and cell, with buckets scoped by label."""

    def assign_buckets(chunk: pa.Table) -> pa.Table:
        assignments = []
        for _, length_group in split_by(chunk, "length"):
            cells = tables.cells(_normalize_vectors(length_group["payload"]))
            buckets = cells + length_group["label"].to_numpy()[:, None]
            items = np.repeat(length_group["item"].to_numpy(), cells.shape[1])
            assignments.append(pa.table({"item": items, "bucket": buckets.ravel()}))
        return pa.concat_tables(assignments)

    rows = vectors.selectExpr(
        "item", "xxhash64(label) AS label", "size(payload) AS length", "payload"
    )
    schema = "item bigint, bucket bigint"
    return materialize(
        map_chunks(
            ensure_parallelism(rows), assign_buckets, schema, chunk_bytes=CHUNK_BYTES
        )
    )


def _compute_sketches(vectors: DataFrame, seed: int) -> DataFrame:
    def sketch_chunk(chunk: pa.Table) -> pa.Table:
        sketches = compute_sign_sketches(_normalize_vectors(chunk["payload"]), seed)
        return pa.table({"item": chunk["item"], "payload": sketches})

    schema = "item bigint, payload binary"
    return map_chunks(
        vectors.select("item", "payload"), sketch_chunk, schema, chunk_bytes=CHUNK_BYTES
    )


def _build_candidate_buckets(
    vectors: DataFrame, threshold: float, recall: float, seed: int
) -> DataFrame:
    """Assign vectors to buckets and keep the candidates that pass the sketch prefilter."""
    max_label_size = vectors.groupBy("label").count().agg(F.max("count")).first()[0]
    sketch_miss_prob = SKETCH_MISS_RATE * (1 - recall)
    tables = LatticeTables.plan(
        max_label_size or 0, threshold, recall + sketch_miss_prob, seed
    )
    prefilter = partial(
        sketch_test, most_differing=max_hamming_distance(threshold, sketch_miss_prob)
    )
    entries = linking.prefilter_by_sketch(
        _entries(vectors, tables), _compute_sketches(vectors, seed), prefilter
    )
    return entries.join(vectors, "item").withColumn(
        "blocks", linking.compute_block_count(col("size"))
    )


@keeping_last_table()
def _find_duplicate_components(
    rows: DataFrame, threshold: float, recall: float, seed: int
) -> DataFrame:
    """Return ``fingerprint``, ``n_links`` and ``component_id`` for linked or duplicated vectors."""
    vectors = linking.deduplicate_by_fingerprint(rows).rows
    make_predicate = partial(_make_cosine_predicate, threshold=threshold)
    components = linking.connect_members(
        _build_candidate_buckets(vectors, threshold, recall, seed), make_predicate
    )

    with_components = vectors.join(
        materialize_lookup(components.toDF("item", "bucket")), "item", "left"
    )
    members = with_components.filter("bucket IS NOT NULL")
    component_stats = materialize_lookup(
        members.groupBy("bucket").agg(
            linking.compute_block_count(count("*")).alias("blocks"),
            F.min("id").alias("first_id"),
        )
    )
    link_counts = linking.sum_links_per_item(
        linking.compare_members(members.join(component_stats, "bucket"), make_predicate)
    )
    return materialize_lookup(
        with_components.join(materialize_lookup(link_counts), "item", "left")
        .filter("links IS NOT NULL OR copies > 1")
        .join(component_stats, "bucket", "left")
        .selectExpr(
            "fingerprint",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(first_id, id) AS component_id",
        )
    )


def _normalize_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return the L2-normalized vectors as a matrix, zero-padding the shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    # Scale first to avoid overflow or underflow when squaring very large or very small elements.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _make_cosine_predicate(
    vectors: pa.ChunkedArray, threshold: float
) -> linking.SimilarityPredicate:
    unit_vectors = _normalize_vectors(vectors)
    return lambda left, right: unit_vectors[left] @ unit_vectors[right].mT >= threshold
