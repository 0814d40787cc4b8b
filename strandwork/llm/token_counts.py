"""Exact token counts for a byte-level BPE tokenizer, computed without a shuffle.

BPE never merges across pre-tokens, so a text's count is the sum of its pre-tokens' counts. Tasks
pre-tokenize a whole chunk of texts at once and look the counts up in two tiers: a broadcast hash
table of frequent pre-tokens, then a bounded cache that each Python worker keeps across tasks.
Only pre-tokens that miss both are encoded. A few sampling tasks populate the table; the sample
affects how often the tokenizer is called, but never the counts.

Edge cases: null text is treated as empty and has no tokens. A special token's string counts as one
token, as in the ``tokenizers`` library. Every input row produces one output row.
"""

import json
import os
from collections.abc import Iterator
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from strandwork.llm.corpus import CHUNK_BYTES, Shared, map_texts, sanitize_text
from strandwork.llm.hashing import MISSING, HashTable
from strandwork.llm.text_arrays import (
    Spans,
    TextArray,
    counts_to_offsets,
    factorize,
    group_sums,
)
from strandwork.plans.batches import iter_chunks

# Maximum number of pre-tokens in the broadcast lookup table (12 MB).
TABLE_ENTRIES = 1 << 19
# A worker's cache is cleared once it reaches this many entries.
CACHE_ENTRIES = 1 << 19
SAMPLE_TASKS = 4
SAMPLE_BYTES = 16 << 20

LETTER, NUMBER, OTHER, SPACE = range(4)
# Suffixes that form a separate pre-token together with a leading apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, without adding special tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the machine that launches the job.
    """
    spark = documents.sparkSession
    encoder = Shared(
        spark, PreTokenEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    lookup_table = Shared(spark, _build_token_count_cache(documents, encoder))

    def count_chunk_tokens(chunk: pa.Table) -> pa.Table:
        segments, offsets = encoder.value.plain_stretches(chunk["text"])
        spans = encoder.value.pre_tokens(segments)
        keys = segments.hashes(spans)
        token_counts = lookup_table.value.get(keys)
        misses = np.flatnonzero(token_counts == MISSING)
        token_counts[misses] = encoder.value.lengths(segments, spans, keys, misses)
        special_token_counts = np.diff(offsets) - 1
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                "n_tokens": group_sums(token_counts, spans.bounds[offsets])
                + special_token_counts,
            }
        )

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    return map_texts(
        documents, count_chunk_tokens, schema, documents["doc_id"].cast("bigint")
    )


class PreTokenEncoder:
    """Replicates byte-level pre-tokenization and caches the token count of each pre-token."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        self._definition = tokenizer_json
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = "|".join(rf"\Q{token}\E" for token in reversed(special_tokens))
        self._cache: dict[int, int] = {}

    def plain_stretches(self, texts: pa.ChunkedArray) -> tuple[TextArray, np.ndarray]:
        """Split texts on special tokens and return the segments and each text's segment offsets."""
        if not self._specials:
            return TextArray(texts), np.arange(len(texts) + 1)
        parts = pc.split_pattern_regex(texts, self._specials)
        return TextArray(pc.list_flatten(parts)), counts_to_offsets(
            pc.list_value_length(parts).to_numpy()
        )

    def pre_tokens(self, texts: TextArray) -> Spans:
        """Split texts into contractions and runs of letters, numbers, symbols or whitespace."""
        data = texts.data
        char_classes = texts.classify(self._kind_of)
        is_boundary = texts.edges(char_classes)
        is_interior = np.ones(len(data) + 1, bool)
        is_interior[texts.bounds] = False

        # Split off the last whitespace character before non-whitespace. A space joins the next span.
        last_whitespace = np.flatnonzero(
            (char_classes == SPACE) & is_boundary[1:] & is_interior[1:]
        )
        is_boundary[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
        while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation
        is_boundary[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[is_interior[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_boundary[matches + 1] = False
            is_boundary[matches + 1 + len(suffix)] = True

        boundaries = np.flatnonzero(is_boundary)
        return Spans(
            boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, texts.bounds)
        )

    def lengths(
        self, texts: TextArray, spans: Spans, keys: np.ndarray, chosen: np.ndarray
    ) -> np.ndarray:
        """Return the token count of each pre-token indexed by ``chosen``."""
        if len(self._cache) >= CACHE_ENTRIES:
            self._cache.clear()
        unique_keys, inverse = factorize(keys[chosen])
        representative_idx = np.empty(len(unique_keys), np.int64)
        representative_idx[inverse] = chosen
        byte_chars = _byte_alphabet().take(texts.data).tobytes().decode("utf-16-le")
        count_cache = self._cache
        tokenize = self._tokenizer.model.tokenize
        starts = spans.starts[representative_idx].tolist()
        ends = spans.ends[representative_idx].tolist()
        token_counts = [
            count_cache.get(key)
            or count_cache.setdefault(key, len(tokenize(byte_chars[start:end])))
            for key, start, end in zip(unique_keys.tolist(), starts, ends, strict=True)
        ]
        return np.array(token_counts, np.int32)[inverse]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _kind_of(self):
        """Character classifier that probes the tokenizer, whose Unicode tables may not match Python's."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        probes = {LETTER: "a", NUMBER: "0", OTHER: "!"}

        @cache
        def classify_char(char: str) -> int:
            matches = (
                char_class
                for char_class, probe in probes.items()
                if len(pre_tokenize(probe + char)) == 1
            )
            return next(matches, SPACE)

        return classify_char


def _build_token_count_cache(
    documents: DataFrame, encoder: Shared[PreTokenEncoder]
) -> HashTable:
    """Sample several partitions and build a token count table of the most frequent pre-tokens."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency_tables, bytes_read = [], 0
        for chunk in iter_chunks(batches, size=CHUNK_BYTES):
            segments, _ = encoder.value.plain_stretches(chunk["text"])
            spans = encoder.value.pre_tokens(segments)
            keys = segments.hashes(spans)
            unique_keys, first_idx, frequencies = np.unique(
                keys, return_index=True, return_counts=True
            )
            token_counts = encoder.value.lengths(segments, spans, keys, first_idx)
            columns = {
                "key": unique_keys.view(np.int64),
                "length": token_counts,
                "seen": frequencies,
            }
            frequency_tables.append(pa.table(columns))
            bytes_read += chunk.nbytes
            if bytes_read >= SAMPLE_BYTES:
                break
        if frequency_tables:
            yield from _most_frequent_pre_tokens(
                pa.concat_tables(frequency_tables)
            ).to_batches()

    texts = documents.select(sanitize_text().alias("text")).coalesce(SAMPLE_TASKS)
    frequent = _most_frequent_pre_tokens(
        texts.mapInArrow(
            sample_partition, "key bigint, length int, seen bigint"
        ).toArrow()
    )
    return HashTable(
        frequent["key"].to_numpy().view(np.uint64), frequent["length"].to_numpy()
    )


def _most_frequent_pre_tokens(frequencies: pa.Table) -> pa.Table:
    totals = frequencies.group_by(["key", "length"], use_threads=False).aggregate(
        [("seen", "sum")]
    )
    ranked = totals.rename_columns({"seen_sum": "seen"}).sort_by(
        [("seen", "descending")]
    )
    return ranked[:TABLE_ENTRIES]


def _byte_alphabet() -> np.ndarray:
    """Map bytes to code points: visible characters to themselves, the rest in order from U+0100."""
    needs_remap = np.array(
        [not chr(byte).isprintable() or byte == ord(" ") for byte in range(256)]
    )
    return np.where(needs_remap, 0xFF + np.cumsum(needs_remap), np.arange(256)).astype(
        "<u2"
    )


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(
            "Only byte-level tokenizers that leave the text unchanged are supported"
        )
