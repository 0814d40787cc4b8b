"""Detect benchmark contamination in documents using approximate substring matching.

Texts are compared as sequences of lowercased words (runs of letters and digits), so case, spacing
and punctuation are ignored. In scripts written without spaces, each character counts as a word.
An item of ``n`` words matches a passage within ``k = floor(n * error_rate)`` word insertions,
deletions or substitutions. By the pigeonhole principle, if the item is split into ``k + 1`` pieces,
at least one must appear in the passage unchanged. Tasks probe an index of these pieces at every
position of every text, then compute the edit distance around each hit with Myers' bit-parallel
algorithm. No match within the edit budget is missed, and the search does not shuffle documents.

The benchmark is measured and indexed in shards of bounded size, with one corpus scan per shard.

Edge cases: null text is treated as empty. An item with both fewer than ``min_words`` words and
fewer than ``min_chars`` letters and digits is too short to indicate contamination and never
matches. Duplicate items count once, and duplicate documents each get a result.
"""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    struct,
    xxhash64,
)

from strandwork.llm.corpus import (
    Shared,
    wrap_rows,
    fingerprint,
    map_texts,
    apply_text_udf,
    sanitize_text,
)
from strandwork.llm.hashing import MISSING, HashTable, RollingHasher
from strandwork.llm.text_arrays import (
    Spans,
    TextArray,
    counts_to_offsets,
    expand_groups,
    group_sums,
)
from strandwork.plans.joins import materialize_lookup
from strandwork.plans.scratch import materialize, store

ERROR_RATE = 0.2
MIN_WORDS = 5
# Roughly the length of five short words, so items with a few long words also qualify.
MIN_CHARS = 20
# Unicode character name prefixes for scripts written without spaces.
UNSPACED_SCRIPTS = re.compile(
    r"(CJK|IDEOGRAPHIC|HIRAGANA|(HALFWIDTH )?KATAKANA|BOPOMOFO|YI|THAI|LAO|KHMER|MYANMAR|TIBETAN"
    r"|(NEW )?TAI|JAVANESE|BALINESE|BUGINESE)\b"
)

# Bytes of benchmark text per broadcast index. The index is about four times as large.
SHARD_BYTES = 16 << 20
# Candidate windows per batch. A piece shared by many items produces many windows per hit.
WINDOWS_AT_ONCE = 1 << 19

_BREAK, _SPACED, _UNSPACED = range(3)


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Find the benchmark items (``item_id``, ``text``) contained in each document.

    The output columns are ``doc_id``, ``contaminated``, ``n_items``, the sorted ``item_ids``, and
    ``min_distance``, the smallest word edit distance of any match (null for a clean document).
    """
    contamination = (
        _find_matches(
            documents, _shard_benchmark(items), error_rate, min_words, min_chars
        )
        .groupBy("fingerprint")
        .agg(
            array_sort(collect_set(struct("item_id")))["item_id"].alias("item_ids"),
            F.min("distance").alias("min_distance"),
        )
    )
    item_ids = coalesce("item_ids", F.array())
    return (
        documents.select("doc_id", fingerprint().alias("fingerprint"))
        .join(materialize_lookup(contamination), "fingerprint", "left")
        .select(
            "doc_id",
            col("min_distance").isNotNull().alias("contaminated"),
            F.size(item_ids).cast("bigint").alias("n_items"),
            item_ids.alias("item_ids"),
            "min_distance",
        )
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns.

    With a single benchmark shard, this is a filter in the scan, however many documents match.
    With multiple shards, the matches are anti-joined, since a worker holds one index at a time.
    """
    shards = _shard_benchmark(items)
    if len(shards) == 1:
        return documents.filter(
            _is_uncontaminated(shards[0], error_rate, min_words, min_chars)
        )
    matches = _find_matches(documents, shards, error_rate, min_words, min_chars)
    contaminated = matches.select("fingerprint").distinct()
    rows = wrap_rows(documents, fingerprint=fingerprint())
    return rows.join(
        materialize_lookup(contaminated), "fingerprint", "left_anti"
    ).select("row.*")


def substring_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from a non-empty pattern to any substring (Myers, 1999).

    Bit ``i`` of ``vert_pos`` and ``vert_neg`` marks a +1 or -1 delta from row ``i`` of the current
    column to the next row. Python's arbitrary-precision integers allow patterns of any length.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    last_row_mask = 1 << len(pattern) - 1
    all_rows_mask = (1 << len(pattern)) - 1
    vert_pos, vert_neg = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_mask:
            distance += 1
        elif horiz_neg & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows_mask
        vert_neg = horiz_pos << 1 & diag_zero & all_rows_mask
    return min_distance


class PieceIndex:
    """An inverted index of benchmark item pieces, keyed by the hash of their words."""

    def __init__(
        self, texts: pa.ChunkedArray, error_rate: float, min_words: int, min_chars: int
    ):
        if not 0 <= error_rate <= 0.5:
            raise ValueError("error_rate must lie between 0 and 0.5")
        self._words, self._bounds = _hash_normalized_words(texts)
        self._sizes = np.diff(self._bounds)
        self._budgets = (self._sizes * error_rate + 1e-9).astype(np.int64)

        is_eligible = (self._sizes >= max(min_words, 1)) | (
            _count_alphanumerics(texts) >= max(min_chars, 1)
        )
        item_idx, piece_idx = expand_groups(np.where(is_eligible, self._budgets + 1, 0))
        n_words = self._sizes[item_idx]
        n_pieces = self._budgets[item_idx] + 1
        starts = piece_idx * n_words // n_pieces
        ends = (piece_idx + 1) * n_words // n_pieces
        hashes = RollingHasher(self._words)(
            self._bounds[item_idx] + starts, self._bounds[item_idx] + ends
        )
        self._piece_sizes = np.unique(ends - starts).tolist()

        order = np.argsort(hashes)
        self._items = item_idx[order]
        self._offsets = starts[order]
        unique_hashes, posting_counts = np.unique(hashes, return_counts=True)
        self._uses = counts_to_offsets(posting_counts)
        self._pieces = HashTable(unique_hashes, np.arange(len(unique_hashes)))

    def search(self, texts: pa.ChunkedArray) -> dict[tuple[int, int], int]:
        """Return the edit distance for each (text index, item index) pair within the edit budget."""
        words, bounds = _hash_normalized_words(texts)
        distances = {}
        for text_idx, item_idx, start, end in self._windows(words, bounds):
            min_distance = distances.get(
                (text_idx, item_idx), self._budgets[item_idx] + 1
            )
            if min_distance:
                pattern = self._words[
                    self._bounds[item_idx] : self._bounds[item_idx + 1]
                ]
                distance = substring_distance(
                    pattern.tolist(), words[start:end].tolist()
                )
                if distance < min_distance:
                    distances[text_idx, item_idx] = distance
        return distances

    def _hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted start positions of exact piece matches and the matching piece ids."""
        hasher = RollingHasher(words)
        piece_ids = np.full((len(words), len(self._piece_sizes)), MISSING, np.int32)
        for column, size in enumerate(self._piece_sizes):
            starts = np.arange(len(words) - size + 1)
            piece_ids[: len(starts), column] = self._pieces.get(
                hasher(starts, starts + size)
            )
        positions, columns = np.nonzero(piece_ids != MISSING)
        return positions, piece_ids[positions, columns]

    def _windows(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[list[int]]:
        """Yield merged candidate windows around hits as [text index, item index, start, end]."""
        positions, piece_ids = self._hits(words)
        posting_counts = self._uses[piece_ids + 1] - self._uses[piece_ids]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(posting_counts) // WINDOWS_AT_ONCE)) + 1
        )
        for batch in filter(len, np.split(np.arange(len(piece_ids)), split_points)):
            hit_idx, posting_offset = expand_groups(posting_counts[batch])
            position = positions[batch][hit_idx]
            posting_idx = self._uses[piece_ids[batch]][hit_idx] + posting_offset
            text_idx = np.searchsorted(bounds, position, "right") - 1
            item_idx = self._items[posting_idx]
            aligned_start = position - self._offsets[posting_idx]
            max_edits = self._budgets[item_idx]
            start = np.maximum(aligned_start - max_edits, bounds[text_idx])
            end = np.minimum(
                aligned_start + self._sizes[item_idx] + max_edits, bounds[text_idx + 1]
            )

            order = np.lexsort((end, start, item_idx))
            text_idx = text_idx[order]
            item_idx = item_idx[order]
            start = start[order]
            end = end[order]
            starts_group = (item_idx[1:] != item_idx[:-1]) | (start[1:] >= end[:-1])
            first_idx = np.flatnonzero(np.append(True, starts_group))
            merged = (
                text_idx[first_idx],
                item_idx[first_idx],
                start[first_idx],
                np.maximum.reduceat(end, first_idx),
            )
            yield from np.column_stack(merged).tolist()


def _hash_normalized_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    array = TextArray(texts, lower=True)
    char_classes = array.classify(_classify_character)
    edges = array.edges(char_classes)
    in_word = char_classes != _BREAK
    edges[:-1] |= (char_classes == _UNSPACED) & (array.data >= 0xC0)
    starts = np.flatnonzero(edges[:-1] & in_word)
    ends = np.flatnonzero(edges[1:] & in_word) + 1
    spans = Spans(starts, ends, np.searchsorted(starts, array.bounds))
    return array.hashes(spans), spans.bounds


def _classify_character(character: str) -> int:
    if not character.isalnum():
        return _BREAK
    return (
        _UNSPACED
        if UNSPACED_SCRIPTS.match(unicodedata.name(character, ""))
        else _SPACED
    )


def _count_alphanumerics(texts: pa.ChunkedArray) -> np.ndarray:
    """Count the letters and digits in each text."""
    array = TextArray(texts)
    is_leading_byte = array.data & 0xC0 != 0x80
    return group_sums(array.classify(str.isalnum, bool) & is_leading_byte, array.bounds)


def _shard_benchmark(items: DataFrame) -> list[DataFrame]:
    distinct_items = store(
        items.select("item_id", sanitize_text().alias("text")).distinct()
    )
    n_shards = max(1, math.ceil(distinct_items.memory_bytes / SHARD_BYTES))
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    return [distinct_items.rows.filter(shard_id == shard) for shard in range(n_shards)]


def _is_uncontaminated(
    shard: DataFrame, error_rate: float, min_words: int, min_chars: int
) -> Column:
    index = PieceIndex(shard.toArrow()["text"], error_rate, min_words, min_chars)
    broadcast_index = Shared(shard.sparkSession, index)

    def flag_clean_texts(texts: pa.ChunkedArray) -> pa.Array:
        is_clean = np.ones(len(texts), bool)
        is_clean[[text_idx for text_idx, _ in broadcast_index.value.search(texts)]] = (
            False
        )
        return pa.array(is_clean)

    return apply_text_udf(shard.sparkSession, flag_clean_texts, "boolean")


def _find_matches(
    documents: DataFrame,
    shards: list[DataFrame],
    error_rate: float,
    min_words: int,
    min_chars: int,
) -> DataFrame:
    """Return ``fingerprint``, ``item_id`` and ``distance`` for each match within the edit budget."""
    shard_matches = (
        _match_shard(documents, shard, error_rate, min_words, min_chars)
        for shard in shards
    )
    return reduce(DataFrame.union, shard_matches)


def _match_shard(
    documents: DataFrame,
    items: DataFrame,
    error_rate: float,
    min_words: int,
    min_chars: int,
) -> DataFrame:
    shard = items.toArrow()
    index = PieceIndex(shard["text"], error_rate, min_words, min_chars)
    broadcast_index = Shared(
        documents.sparkSession, (index, shard["item_id"].combine_chunks())
    )

    def search_chunk(chunk: pa.Table) -> pa.Table:
        index, item_ids = broadcast_index.value
        distances = index.search(chunk["text"])
        text_idx, item_idx = np.array(list(distances), np.int64).reshape(-1, 2).T
        return pa.table(
            {
                "fingerprint": chunk["fingerprint"].take(text_idx),
                "item_id": item_ids.take(item_idx),
                "distance": pa.array(distances.values(), pa.int64()),
            }
        )

    schema = (
        f"fingerprint binary, item_id {dict(items.dtypes)['item_id']}, distance bigint"
    )
    matches = materialize(
        map_texts(documents, search_chunk, schema, fingerprint().alias("fingerprint"))
    )
    broadcast_index.release()
    return matches
