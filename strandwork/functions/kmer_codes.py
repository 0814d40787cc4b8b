"""Encoding of ACGT k-mers as 64-bit integers, using two bits per base.

Codes preserve k-mer sort order and are cheaper to hash, join and shuffle than strings. Encoding
uses a vectorised Arrow UDF because Spark has no built-in for it; everything else runs in the JVM.
"""

from itertools import product
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    conv,
    lit,
    lpad,
    reverse,
    shiftright,
    split,
    substring,
)
from pyspark.sql.types import ArrayType, LongType

from strandwork.functions.arithmetic import ColumnOrName, column
from strandwork.functions.dna import BASES
from strandwork.plans.batches import concat_bytes
from strandwork.session import register_pickle_by_value

MAX_K = 31
INVALID_CODE = -1

# "forward" encodes a k-mer as read. "canonical" encodes the smaller of the k-mer and its reverse
# complement. "oriented" is twice the canonical code, plus one if the reverse complement was used.
Strand = Literal["forward", "canonical", "oriented"]

_INVALID_DIGIT = len(BASES)
_BYTE_TO_DIGIT = np.full(256, _INVALID_DIGIT, np.uint8)
_BYTE_TO_DIGIT[list((BASES + BASES.lower()).encode())] = [0, 1, 2, 3] * 2
_TRIPLETS = " ".join(map("".join, product(BASES, repeat=3)))
# Encode in slices of this size so that the intermediate arrays fit in the CPU cache.
_CODES_PER_SLICE = 32_768


def encode_kmers(bases: ColumnOrName, k: int, strand: Strand = "canonical") -> Column:
    """Return an array with the code of the k-mer at each offset, ignoring case.

    K-mers with non-ACGT characters get ``INVALID_CODE``. Input shorter than ``k`` yields no codes.
    """
    validate_kmer_length(k)
    register_pickle_by_value()

    @arrow_udf(ArrayType(LongType()))
    def pack_kmers(texts: pa.Array) -> pa.Array:
        return encode_kmer_batch(texts, k, strand)

    return pack_kmers(bases)


def encode_kmer_batch(texts: pa.Array, k: int, strand: Strand) -> pa.ListArray:
    """Compute ``encode_kmers`` for an Arrow batch of strings. Runs on executors."""
    return to_kmer_lists(texts, k, encode_joined_texts(texts, k, strand))


def to_kmer_lists(texts: pa.Array, k: int, values: np.ndarray) -> pa.ListArray:
    """List each text's values at k-mer starts, given one per character of the space-joined texts."""
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    kmer_counts = np.maximum(lengths - k + 1, 0)
    mask_run_lengths = np.column_stack([kmer_counts, lengths + 1 - kmer_counts]).ravel()
    is_kmer_start = np.repeat(np.tile([True, False], len(texts)), mask_run_lengths)
    list_offsets = np.cumulative_sum(kmer_counts, dtype=np.int32, include_initial=True)
    return pa.ListArray.from_arrays(list_offsets, values[is_kmer_start[:-1]])


def encode_valid_kmers(texts: pa.Array, k: int, strand: Strand) -> np.ndarray:
    """Return the codes of all valid k-mers in a batch of strings. Runs on executors."""
    codes = encode_joined_texts(texts, k, strand)
    return codes[codes != INVALID_CODE]


def validate_kmer_length(k: int) -> None:
    """Raise ``ValueError`` unless ``k`` is between 1 and ``MAX_K``."""
    if not 1 <= k <= MAX_K:
        raise ValueError(f"k must lie between 1 and {MAX_K}, got {k}")


def decode_kmer(code: ColumnOrName, k: int) -> Column:
    """Decode a k-mer code to a string, looking up three bases at a time."""
    triplets = split(lit(_TRIPLETS), " ")
    shifts = reversed(range(0, 2 * k, 6))
    parts = [
        triplets[shiftright(code, shift).bitwiseAND(63).cast("int")] for shift in shifts
    ]
    return substring(concat(*parts), 3 * len(parts) - k + 1, k)


def reverse_complement_code(code: ColumnOrName, k: int) -> Column:
    """Return the code of a k-mer's reverse complement."""
    complement = column(code).bitwiseXOR(lit(4**k - 1)).cast("string")
    return conv(reverse(lpad(conv(complement, 10, 4), k, "0")), 4, 10).cast("long")


def encode_joined_texts(texts: pa.Array, k: int, strand: Strand) -> np.ndarray:
    """Join the texts with spaces and encode the k-mer starting at each character."""
    text_bytes = concat_bytes(texts.fill_null(""), b" ")
    if text_bytes.max(initial=0) >= 0x80:
        # Drop UTF-8 continuation bytes so that each character takes one byte.
        text_bytes = text_bytes[text_bytes & 0xC0 != 0x80]
    codes = np.full(len(text_bytes), INVALID_CODE)
    for start in range(0, len(text_bytes) - k + 1, _CODES_PER_SLICE):
        digits = _BYTE_TO_DIGIT.take(
            text_bytes[start : start + _CODES_PER_SLICE + k - 1]
        )
        codes[start : start + len(digits) - k + 1] = _encode_digits(digits, k, strand)
    return codes


def _encode_digits(digits: np.ndarray, k: int, strand: Strand) -> np.ndarray:
    codes = rolling_codes(digits & 3, k)
    if strand != "forward":
        revcomp = rolling_codes(~digits[::-1] & 3, k)[::-1]
        canonical = np.minimum(codes, revcomp)
        codes = (
            canonical if strand == "canonical" else 2 * canonical + (canonical != codes)
        )
    is_invalid, width = digits == _INVALID_DIGIT, 1
    while step := min(width, k - width):
        is_invalid = is_invalid[:-step] | is_invalid[step:]
        width = width + step
    codes[is_invalid] = INVALID_CODE
    return codes


def rolling_codes(digits: np.ndarray, k: int) -> np.ndarray:
    """Encode each sliding window of ``k`` digits by doubling the packed width up to 32."""
    words = np.concatenate([digits, np.zeros(32 - k, np.uint8)])
    for width in (1, 2, 4, 8, 16):
        packed = words[:-width].astype(np.min_scalar_type(4 ** (2 * width) - 1))
        packed <<= 2 * width
        packed |= words[width:]
        words = packed
    words >>= 64 - 2 * k
    return words.view(np.int64)
