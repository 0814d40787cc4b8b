"""Consecutive k-mers packed into runs (super-k-mers), far cheaper to shuffle than a row per k-mer.

A k-mer's *minimizer* is the minimum hash of its short canonical substrings (words), so it is the
same on both strands. Adjacent k-mers usually share a minimizer and then form a *run*. A run's
``head`` is the code of its first k-mer; its ``tail`` is a sentinel 1 bit, then the remaining bases.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType

from strandwork.functions.arithmetic import ColumnOrName
from strandwork.functions.kmer_codes import (
    INVALID_CODE,
    Strand,
    encode_kmer_batch,
    encode_joined_texts,
    to_kmer_lists,
    rolling_codes,
)
from strandwork.plans.batches import concat_bytes
from strandwork.session import register_pickle_by_value

WORD_BASES = 10
RUN_SCHEMA = "minimizer int, head bigint, tail bigint"


class KmerRuns(NamedTuple):
    """Parallel arrays of each run's text index, offset in that text, k-mer count and minimizer."""

    text_no: np.ndarray
    offset: np.ndarray
    size: np.ndarray
    minimizer: np.ndarray


def compute_minimizer(code: ColumnOrName, k: int) -> Column:
    """Compute the minimizer of an encoded k-mer."""
    register_pickle_by_value()

    @arrow_udf(IntegerType())
    def find_minimizers(codes: pa.Array) -> pa.Array:
        forward = codes.fill_null(0).to_numpy()
        revcomp = _reverse_complement_codes(forward, k)
        mask = 4 ** _word_size(k) - 1
        min_hash = np.iinfo(np.int32).max
        max_shift = 2 * (k - _word_size(k))
        for shift in range(0, max_shift + 1, 2):
            words = np.minimum(
                (forward >> shift) & mask, (revcomp >> (max_shift - shift)) & mask
            )
            min_hash = np.minimum(min_hash, _hash_words(words))
        return pa.array(min_hash)

    return find_minimizers(code)


def split_into_runs(bases: ColumnOrName, k: int) -> Column:
    """Return an array of each run's ``offset``, ``size`` and ``minimizer``. Supports any ``k``."""
    register_pickle_by_value()

    @arrow_udf("array<struct<offset: int, size: int, minimizer: int>>")
    def list_runs(texts: pa.Array) -> pa.Array:
        text_no, *fields = find_runs(texts, k)
        list_offsets = np.searchsorted(text_no, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        runs = pa.StructArray.from_arrays(fields, ["offset", "size", "minimizer"])
        return pa.ListArray.from_arrays(list_offsets, runs)

    return list_runs(bases)


def find_runs(texts: pa.Array, k: int) -> KmerRuns:
    """Find a batch's runs on an executor. Invalid k-mers get the minimizer ``INVALID_CODE``."""
    words = encode_joined_texts(texts, _word_size(k), "canonical")
    hashes = np.where(words == INVALID_CODE, INVALID_CODE, _hash_words(words))
    return _split_by_minimizer(
        to_kmer_lists(texts, k, _min_hash_per_kmer(hashes, k)), k
    )


def pack_runs(pieces: pa.Table, k: int, keep_unclean: bool = False) -> pa.Table:
    """Explode ``bases`` into one row per run, as ``offset`` and ``RUN_SCHEMA``, on an executor."""
    texts = pieces["bases"].combine_chunks()
    runs = find_runs(texts, k)
    code_lists = encode_kmer_batch(texts, k, "forward")
    # Sort the runs by minimizer to improve compression.
    order = np.argsort(runs.minimizer, kind="stable")
    order = order if keep_unclean else order[runs.minimizer[order] != INVALID_CODE]
    text_no, offset, size, minimizer = (values[order] for values in runs)

    codes = code_lists.values.to_numpy()
    head_idx = code_lists.offsets.to_numpy()[text_no] + offset
    sentinel_bit = 1 << 2 * (size.astype(np.int64) - 1)
    tail = sentinel_bit | (codes[head_idx + size - 1] & (sentinel_bit - 1))
    run_columns = {
        "offset": offset,
        "minimizer": minimizer,
        "head": codes[head_idx],
        "tail": tail,
    }
    return pa.table(_take_passthrough_columns(pieces, text_no) | run_columns)


def expand_runs_to_codes(
    head: np.ndarray, tail: np.ndarray, k: int, strand: Strand
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack valid runs into their k-mer codes and per-run k-mer counts, on an executor."""
    head = head.astype(np.int64)
    tail = tail.astype(np.int64)
    # A tail of n bases lies between 4^n and 2 * 4^n, so its logarithm can safely be rounded down.
    sizes = (np.log2(tail) / 2 + 0.25).astype(np.int64) + 1
    # Left-align the tail bases so that shifting by a k-mer's offset yields the bases to append.
    aligned_tail = (tail << (64 - 2 * sizes)) & (2**62 - 1)
    shifts = 2 * _concat_ranges(sizes)
    codes = np.repeat(head, sizes) << shifts
    codes |= np.repeat(aligned_tail, sizes) >> (62 - shifts)
    codes &= 4**k - 1
    if strand != "forward":
        canonical = np.minimum(codes, _reverse_complement_codes(codes, k))
        codes = (
            canonical if strand == "canonical" else 2 * canonical + (canonical != codes)
        )
    return codes, sizes


def find_invalid_runs(pieces: pa.Table, k: int) -> pa.Table:
    """Extract the runs of k-mers in ``bases`` that cannot be encoded, on an executor.

    These runs remain strings. Their ``minimizer`` is computed from a two-bit hash per character.
    """
    texts = pieces["bases"].combine_chunks()
    text_bytes = concat_bytes(texts, b" ")
    char_starts = np.append(np.flatnonzero(text_bytes & 0xC0 != 0x80), len(text_bytes))
    digits = np.pad((text_bytes[char_starts[:-1]] * 0x9D) >> 6, (0, _word_size(k) - 1))
    minimizers = _min_hash_per_kmer(
        _hash_words(rolling_codes(digits, _word_size(k))), k
    )
    minimizers[encode_joined_texts(texts, k, "forward") != INVALID_CODE] = INVALID_CODE
    runs = _split_by_minimizer(to_kmer_lists(texts, k, minimizers), k)
    text_no, offset, size, minimizer = (
        values[runs.minimizer != INVALID_CODE] for values in runs
    )

    lengths = pc.utf8_length(texts).to_numpy()
    run_starts = np.cumulative_sum(lengths + 1, include_initial=True)[text_no] + offset
    nbytes = char_starts[run_starts + size + k - 1] - char_starts[run_starts]
    data = text_bytes[
        np.repeat(char_starts[run_starts], nbytes) + _concat_ranges(nbytes)
    ]
    byte_offsets = np.cumulative_sum(nbytes, dtype=np.int32, include_initial=True)
    bases = pa.StringArray.from_buffers(
        len(nbytes), pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )
    return pa.table(
        _take_passthrough_columns(pieces, text_no)
        | {"minimizer": minimizer, "bases": bases}
    )


def _take_passthrough_columns(
    pieces: pa.Table, text_no: np.ndarray
) -> dict[str, pa.ChunkedArray]:
    return {
        name: pieces[name].take(text_no)
        for name in pieces.column_names
        if name != "bases"
    }


def _concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(size)`` for each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _word_size(k: int) -> int:
    return min(WORD_BASES, (k + 1) // 2)


def _hash_words(words: np.ndarray) -> np.ndarray:
    mixed = (words.astype(np.uint32) + 0x7F4A7C15) * 0x9E3779B1
    return (((mixed ^ (mixed >> 15)) * 0x85EBCA6B) >> 12).view(np.int32)


def _min_hash_per_kmer(hashes: np.ndarray, k: int) -> np.ndarray:
    """Replace each word hash, in place, with the minimum hash in the k-mer at that position."""
    width, words_per_kmer = 1, k - _word_size(k) + 1
    while step := min(width, words_per_kmer - width):
        hashes[:-step], width = np.minimum(hashes[:-step], hashes[step:]), width + step
    return hashes


def _split_by_minimizer(minimizers: pa.ListArray, k: int) -> KmerRuns:
    """Split into runs at text boundaries and minimizer changes, with at most ``k`` k-mers each."""
    keys = minimizers.values.to_numpy()
    offsets = minimizers.offsets.to_numpy()
    is_boundary = np.zeros(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    extra_splits = (np.diff(bounds) - 1) // k
    is_boundary[
        np.repeat(bounds[:-1], extra_splits) + k * (1 + _concat_ranges(extra_splits))
    ] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    text_no = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    return KmerRuns(
        text_no, bounds[:-1] - offsets[text_no], np.diff(bounds), keys[bounds[:-1]]
    )


def _reverse_complement_codes(codes: np.ndarray, k: int) -> np.ndarray:
    bits = (~codes).view(np.uint64).byteswap()
    for width, mask in ((4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333)):
        bits = ((bits >> width) & mask) | ((bits & mask) << width)
    return (bits >> (64 - 2 * k)).view(np.int64)
