"""A self-join of documents on the Jaccard similarity of their word shingles.

Texts are lower-cased and split on whitespace, then processed in three steps:

1. Exact duplicates are reduced to a single shingle set with a MinHash signature.
2. ``chosen_paths`` partitions the sets recursively. Signatures in small buckets are compared by
   brute force, and every pair in a dense bucket is a candidate.
3. Candidates are grouped into connected components, and the exact shingle sets in each group are
   compared tile by tile. Every link (matching pair) is therefore verified and counted once,
   regardless of how many repetitions found it.

A link is missed only if its texts end up in different groups. For a pair at the threshold, this
has probability at most ``1 - recall``. Counting the links among n distinct near-duplicates takes
n^2 comparisons, distributed across tasks. Deduplication needs no counts, so it takes far fewer.

Edge cases: a text shorter than the shingle width is a single shingle. A text that is null or has no
words matches nothing and is retained. Repeated rows are duplicates of each other. A cluster's
``class_id`` is its smallest non-null ``doc_id``.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    to_json,
    xxhash64,
)

from strandwork.llm import linking
from strandwork.llm.chosen_paths import (
    COHESION_BITS,
    TOKENS,
    RecallModel,
    split_into_leaves,
)
from strandwork.llm.corpus import wrap_rows, fingerprint, map_texts, sanitize_text
from strandwork.llm.hashing import GOLDEN_RATIO_64, RollingHasher, mix64
from strandwork.llm.text_arrays import TextArray, counts_to_offsets, expand_groups
from strandwork.plans.batches import concat_bytes
from strandwork.plans.joins import with_join_hint, materialize_lookup
from strandwork.plans.scratch import keeping_last_table, materialize, store

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999

# For long texts, block size is limited by shingle count rather than row count.
BLOCK_SHINGLES = 1 << 18
SHINGLES_PER_PRODUCT = 2048


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each document.

    ``n_links`` counts the other documents with a similarity of at least ``threshold``. A cluster is
    a connected component of these links, and ``kept`` marks its canonical document.
    """
    clusters = _classes(
        documents, RecallModel(threshold, recall), shingle_words, count_links=True
    )
    cluster_id = coalesce("class_id", "doc_id")
    return (
        documents.select("doc_id", fingerprint().alias("fingerprint"))
        .join(clusters, "fingerprint", "left")
        .select(
            "doc_id",
            cluster_id.alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
            cluster_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest ID, preserving all columns."""
    clusters = _classes(
        documents, RecallModel(threshold, recall), shingle_words, count_links=False
    )
    rows = wrap_rows(documents, fingerprint=fingerprint())
    is_canonical = "names_class AND row.doc_id <=> class_id"
    retained = rows.join(clusters, "fingerprint", "left").filter(
        f"names_class IS NULL OR {is_canonical}"
    )

    # Limit the tie-breaking shuffle to rows that duplicate both a canonical row's ID and its text.
    canonical = rows.join(clusters, "fingerprint").filter(is_canonical)
    ties = store(canonical.groupBy("fingerprint").count().filter("count > 1"))
    if not ties.row_count:
        return retained.select("row.*")
    deduplicated = (
        retained.join(with_join_hint(ties), "fingerprint", "left_semi")
        .groupBy("fingerprint")
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    unique_rows = retained.join(with_join_hint(ties), "fingerprint", "left_anti")
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


@keeping_last_table()
def _classes(
    documents: DataFrame, model: RecallModel, width: int, count_links: bool
) -> DataFrame:
    """Assign a ``class_id`` to each text that has exact or near-duplicates.

    ``names_class`` marks the canonical text. ``n_links`` is only valid if ``count_links`` is set.
    """
    signatures = linking.deduplicate_by_fingerprint(
        _compute_minhash_signatures(documents, width)
    ).rows
    members = _join_candidate_texts(
        documents, signatures, _find_candidate_groups(signatures, model)
    )
    predicate_factory = partial(
        _make_jaccard_predicate, threshold=model.threshold, width=width
    )
    if count_links:
        matches = materialize(linking.compare_members(members, predicate_factory))
        linked = linking.find_item_components(matches).join(
            linking.sum_links_per_item(matches), "item"
        )
    else:
        components = linking.connect_members(materialize(members), predicate_factory)
        linked = components.withColumn("links", lit(None).cast("bigint"))

    texts = materialize(
        signatures.join(materialize_lookup(linked), "item", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .selectExpr(
            "coalesce(component, item) AS component",
            "struct(id IS NULL AS lacks_id, id, fingerprint) AS name",
            "copies - 1 + if(component IS NULL, 0, links) AS n_links",
        )
    )
    canonical = texts.groupBy("component").agg(F.min("name").alias("first"))
    return materialize_lookup(
        texts.join(materialize_lookup(canonical), "component").selectExpr(
            "name.fingerprint",
            "first.id AS class_id",
            "n_links",
            "name = first AS names_class",
        )
    )


def _find_candidate_groups(signatures: DataFrame, model: RecallModel) -> DataFrame:
    leaves = split_into_leaves(signatures, model)
    members = leaves.small.join(
        signatures.selectExpr("item", "copies", "sketch AS payload"), "item"
    )
    members = members.withColumn("blocks", linking.compute_block_count(col("size")))
    candidates = linking.compare_members(
        members, partial(_make_sketch_predicate, fewest=model.fewest_shared)
    )
    return linking.find_item_components(
        candidates.select("item", "root").union(leaves.dense)
    )


def _join_candidate_texts(
    documents: DataFrame, signatures: DataFrame, groups: DataFrame
) -> DataFrame:
    """Join candidates to their texts, one bucket per group, shuffling one copy of each text."""
    candidates = signatures.select(
        "item", "fingerprint", "id", "copies", "shingles"
    ).join(materialize_lookup(groups.withColumnRenamed("component", "bucket")), "item")
    num_blocks = greatest(
        linking.compute_block_count(count("*")),
        ceil(F.sum("shingles") / BLOCK_SHINGLES),
    )
    block_counts = candidates.groupBy("bucket").agg(
        least(num_blocks, count("*")).alias("blocks")
    )
    return (
        documents.select(
            "doc_id",
            fingerprint().alias("fingerprint"),
            sanitize_text().alias("payload"),
        )
        .join(
            materialize_lookup(
                candidates.join(materialize_lookup(block_counts), "bucket")
            ),
            "fingerprint",
        )
        .filter("doc_id <=> id")
        .select("bucket", "blocks", "item", "copies", "payload")
        .distinct()
    )


def _hash_shingles(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and the per-text offsets into them."""
    array = TextArray(texts, lower=True)
    spans = array.words()
    word_counts = np.diff(spans.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    text_ids, positions = expand_groups(shingle_counts)
    starts = spans.bounds[text_ids] + positions
    ends = starts + np.minimum(word_counts, width)[text_ids]
    return RollingHasher(array.hashes(spans))(starts, ends), counts_to_offsets(
        shingle_counts
    )


def _compute_minhash_signatures(documents: DataFrame, width: int) -> DataFrame:
    """Compute a MinHash ``signature`` for each text with at least one word.

    ``sketch`` holds one byte per MinHash value, and ``bits`` packs the low bits of its first
    ``COHESION_BITS`` bytes.
    """
    multipliers = (
        mix64(np.arange(1, TOKENS + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
            np.uint32
        )
        | 1
    )

    def compute_signatures(chunk: pa.Table) -> pa.Table:
        hashes, offsets = _hash_shingles(chunk["text"], width)
        non_empty = np.flatnonzero(np.diff(offsets))
        values = hashes.astype(np.uint32)
        starts = offsets[non_empty]
        minhashes = np.column_stack(
            [np.minimum.reduceat(values * m, starts) for m in multipliers]
        )
        sketches = mix64(minhashes.astype(np.uint64)).astype(np.uint8)
        return pa.table(
            {
                "fingerprint": chunk["fingerprint"].take(non_empty),
                "id": chunk["id"].take(non_empty),
                "shingles": np.diff(offsets)[non_empty],
                "signature": _as_binary(minhashes),
                "sketch": _as_binary(sketches),
                "bits": (sketches[:, :COHESION_BITS] & 1)
                @ (1 << np.arange(COHESION_BITS)),
            }
        )

    schema = (
        "fingerprint binary, id bigint, shingles bigint, signature binary, sketch binary, "
        "bits bigint"
    )
    key_columns = fingerprint().alias("fingerprint"), col("doc_id").cast(
        "bigint"
    ).alias("id")
    return map_texts(documents, compute_signatures, schema, *key_columns)


def _as_binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _make_sketch_predicate(
    sketches: pa.ChunkedArray, fewest: int
) -> linking.SimilarityPredicate:
    tokens = concat_bytes(sketches.combine_chunks()).reshape(-1, TOKENS)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        equal = tokens[left][:, :, None] == tokens[right][:, None]
        return (
            np.bitwise_count(equal.view(np.uint64)).sum(axis=3, dtype=np.uint8)
            >= fewest
        )

    return is_similar


def _make_jaccard_predicate(
    texts: pa.ChunkedArray, threshold: float, width: int
) -> linking.SimilarityPredicate:
    hashes, offsets = _hash_shingles(texts, width)
    shingle_sets = [
        _deduplicate_sorted(np.sort(part)) for part in np.split(hashes, offsets[1:-1])
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlaps = np.array(
            [
                _count_shared_shingles(shingle_sets, *tile)
                for tile in zip(left, right, strict=True)
            ]
        )
        return (
            overlaps / (sizes[left][:, :, None] + sizes[right][:, None] - overlaps)
            >= threshold
        )

    return is_similar


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]


def _count_shared_shingles(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying incidence matrices."""
    first_row = left[0]
    tile_sets = shingle_sets[first_row : right[-1] + 1]
    rows = np.repeat(np.arange(len(tile_sets)), list(map(len, tile_sets)))
    shingles = np.concatenate(tile_sets)
    order = np.argsort(shingles)
    is_duplicate = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    rows = rows[order][is_shared]
    shingle_ids = np.cumsum(~is_duplicate[is_shared]) - 1
    batch_ids, columns = np.divmod(shingle_ids, SHINGLES_PER_PRODUCT)

    overlaps = np.zeros((len(left), len(right)))
    for start, end in pairwise(counts_to_offsets(np.bincount(batch_ids))):
        incidence = np.zeros((len(tile_sets), columns[end - 1] + 1), np.float32)
        incidence[rows[start:end], columns[start:end]] = 1
        overlaps += incidence[left - first_row] @ incidence[right - first_row].T
    return overlaps
