"""Vectorized word splitting over a contiguous byte buffer, with no Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strandwork.llm.hashing import GOLDEN_RATIO_64, mix64
from strandwork.plans.batches import concat_bytes

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Ordered, non-empty byte ranges. Text ``i`` has the spans ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextArray:
    """The UTF-8 bytes of non-null texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower: bool = False):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        if lower:
            texts = pc.utf8_lower(texts)
        self.data = concat_bytes(texts)
        self.bounds = counts_to_offsets(pc.binary_length(texts).to_numpy())

    def classify(
        self, classify_char: Callable[[str], int], dtype: type = np.uint8
    ) -> np.ndarray:
        """Return each byte's character class. Calls ``classify_char`` once per distinct character."""
        ascii_classes = [classify_char(chr(code)) for code in range(128)]
        char_classes = np.array(ascii_classes + [0] * 128, dtype).take(self.data)
        non_ascii_idx = np.flatnonzero(self.data >= 0x80)
        non_ascii_bytes = self.data[non_ascii_idx]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        unique_codes, inverse = factorize(code_points)
        non_ascii_classes = np.array(
            [classify_char(chr(code)) for code in unique_codes.tolist()], dtype
        )
        char_classes[non_ascii_idx] = non_ascii_classes[
            inverse[np.cumsum(non_ascii_bytes >= 0xC0) - 1]
        ]
        return char_classes

    def edges(self, char_classes: np.ndarray) -> np.ndarray:
        """Return a mask of text and class boundaries, with an entry per byte plus one for the end."""
        is_boundary = np.zeros(len(char_classes) + 1, bool)
        is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
        is_boundary[self.bounds] = True
        return is_boundary

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask`` within each text."""
        is_boundary = self.edges(mask)
        starts = np.flatnonzero(is_boundary[:-1] & mask)
        ends = np.flatnonzero(is_boundary[1:] & mask) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> Spans:
        """Split on ASCII whitespace and return the word spans."""
        return self.runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents, read in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_block(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - starts
            content = blocks[starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            return mix64(content + remaining.view(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_block(spans.starts, spans.ends)
        span_idx, block_idx = expand_groups((spans.ends - spans.starts - 1) >> 3)
        np.add.at(
            hashes,
            span_idx,
            hash_block(
                spans.starts[span_idx] + 8 * block_idx + 8, spans.ends[span_idx]
            ),
        )
        return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group ID and index within its group."""
    offsets = counts_to_offsets(counts)
    group_ids = offsets_to_group_ids(offsets)
    return group_ids, np.arange(offsets[-1]) - offsets[group_ids]


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each group, returning 0 for empty groups."""
    sums = np.zeros(len(offsets) - 1, np.promote_types(values.dtype, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices, using hashing instead of sorting."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
