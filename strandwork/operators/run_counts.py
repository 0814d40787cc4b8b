"""Count the k-mers in runs without creating a row per run or per k-mer occurrence.

All occurrences of a k-mer are in runs with the same minimizer, and therefore in the same minimizer
*bucket*. Within a chunk, the encoded runs of each holder and bucket are serialized into one shuffle
row, a *bundle*. Spark sorts the bundles, so a task processes one bucket at a time regardless of how
many buckets its partition contains.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strandwork.functions.kmer_codes import Strand
from strandwork.functions.kmer_runs import expand_runs_to_codes
from strandwork.plans.batches import (
    RESULT_BATCH_ROWS,
    iter_chunks,
    concat_bytes,
    run_starts,
)
from strandwork.plans.partitions import (
    MAX_SHUFFLE_PARTITIONS,
    full_width,
    estimate_input_bytes,
)
from strandwork.session import register_pickle_by_value

BUNDLE_SCHEMA = "holder bigint, bucket int, runs binary"
# Target amount of stored input per k-mer bucket.
INPUT_BYTES_PER_BUCKET = 1 << 20
# Buckets with more runs than this are counted incrementally, retaining only distinct k-mers.
RUNS_AT_ONCE = 300_000

_COUNT_SCHEMA = "holder bigint, code bigint, kmer string, kmer_count bigint"
_COUNT_COLUMNS = ["holder", "code", "kmer", "kmer_count"]


def bucket_count(sequences: DataFrame) -> int:
    """Return the number of buckets needed for each bucket's k-mers to fit in task memory."""
    if (input_bytes := estimate_input_bytes(sequences)) is None:
        return max(full_width(sequences), MAX_SHUFFLE_PARTITIONS)
    return max(4 * full_width(sequences), input_bytes // INPUT_BYTES_PER_BUCKET)


def bundle_runs(runs: pa.Table, k: int, buckets: int) -> pa.Table:
    """Serialize clean runs with ``holder`` and ``kmer_count`` to ``BUNDLE_SCHEMA`` in a task."""
    holders = pc.dictionary_encode(runs["holder"].combine_chunks())
    keys = (
        holders.indices.to_numpy() * np.int64(buckets)
        + runs["minimizer"].to_numpy() % buckets
    )
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    holder_idx, bucket = np.divmod(keys[order[starts]], buckets)
    fields = [runs[name].to_numpy()[order] for name in _record_dtype(k).names]
    return pa.table(
        {
            "holder": holders.dictionary.take(holder_idx),
            "bucket": bucket.astype(np.int32),
            "runs": _serialize_bundles(fields, starts, k),
        }
    )


def sum_runs(bundles: DataFrame, k: int, strand: Strand, above: int) -> DataFrame:
    """Sum ``kmer_count`` per ``holder`` and ``code`` or ``kmer``, keeping totals over ``above``.

    ``bundles`` must be partitioned by ``holder`` and ``bucket``. Negative buckets hold unencoded
    text runs instead, one per row, with ``bases`` and ``kmer_count``. Their output rows have a
    ``kmer`` and a null ``code``.
    """
    register_pickle_by_value()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for is_text, buckets in groupby(_iter_buckets(batches, k), itemgetter(0)):
            if is_text:
                tables = (
                    _text_counts(holder, parts, k, above)
                    for _, holder, parts in buckets
                )
            else:
                bucket_counts = (
                    _code_counts(*bucket, k, strand, above) for _, *bucket in buckets
                )
                tables = map(
                    _code_table,
                    _batch_by_size(
                        bucket_counts, RESULT_BATCH_ROWS, lambda arr: arr.shape[1]
                    ),
                )
            for counts in tables:
                yield from counts.to_batches(RESULT_BATCH_ROWS)

    return bundles.sortWithinPartitions("bucket", "holder").mapInArrow(
        count_partition, _COUNT_SCHEMA
    )


def _record_dtype(k: int) -> np.dtype:
    code_dtype = np.min_scalar_type(4**k - 1)
    return np.dtype(
        [("head", code_dtype), ("tail", code_dtype), ("kmer_count", np.uint32)]
    ).newbyteorder("<")


def _serialize_bundles(
    fields: list[np.ndarray], starts: np.ndarray, k: int
) -> pa.Array:
    records = np.rec.fromarrays(fields, _record_dtype(k))
    offsets = (np.append(starts, len(records)) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _iter_buckets(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[tuple[bool, int, Iterator]]:
    """Yield ``(is_text, holder, run_batches)`` for each bucket and holder."""

    def iter_keyed_parts(
        chunk: pa.Table,
    ) -> Iterator[tuple[tuple[int, int], pa.Table | np.ndarray]]:
        bundles = chunk["runs"].combine_chunks().fill_null(b"")
        records = concat_bytes(bundles).view(_record_dtype(k))
        sizes = pc.binary_length(bundles).to_numpy() // records.itemsize
        offsets = np.cumulative_sum(sizes, include_initial=True)
        buckets = chunk["bucket"].to_numpy()
        holders = chunk["holder"].to_numpy()
        starts = np.flatnonzero(run_starts(chunk, ["bucket", "holder"]))
        for start, end in pairwise([*starts, chunk.num_rows]):
            part = (
                chunk[start:end]
                if buckets[start] < 0
                else records[offsets[start] : offsets[end]]
            )
            yield (buckets[start], holders[start]), part

    parts = (
        keyed_part
        for chunk in iter_chunks(batches)
        for keyed_part in iter_keyed_parts(chunk)
    )
    for (bucket, holder), group in groupby(parts, itemgetter(0)):
        yield bucket < 0, holder, map(itemgetter(1), group)


def _batch_by_size(
    parts: Iterable, size: int, size_fn: Callable = len
) -> Iterator[list]:
    """Group consecutive parts into batches of at least ``size``. The last may be smaller."""
    batch, batch_size = [], 0
    for part in parts:
        batch.append(part)
        if (batch_size := batch_size + size_fn(part)) >= size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _code_counts(
    holder: int, parts: Iterator[np.ndarray], k: int, strand: Strand, above: int
) -> np.ndarray:
    """Count encoded k-mers and return a stacked array of holders, codes and counts.

    ``np.unique`` counts each occurrence once; any weight beyond 1 is added afterwards.
    """
    unique_codes = counts = np.empty(0, np.int64)
    for runs in map(np.concatenate, _batch_by_size(parts, RUNS_AT_ONCE)):
        codes, sizes = expand_runs_to_codes(runs["head"], runs["tail"], k, strand)
        codes = np.append(unique_codes, codes)
        weights = np.append(counts, np.repeat(runs["kmer_count"], sizes))
        unique_codes, counts = np.unique(codes, return_counts=True)
        weighted_idx = np.flatnonzero(weights > 1)
        np.add.at(
            counts,
            np.searchsorted(unique_codes, codes[weighted_idx]),
            weights[weighted_idx] - 1,
        )
    mask = counts > above
    return np.stack([np.full(mask.sum(), holder), unique_codes[mask], counts[mask]])


def _code_table(counts: list[np.ndarray]) -> pa.Table:
    holders, codes, totals = np.hstack(counts)
    return pa.table(
        [holders, codes, pa.nulls(len(codes), pa.string()), totals], _COUNT_COLUMNS
    )


def _text_counts(
    holder: int, parts: Iterator[pa.Table], k: int, above: int
) -> pa.Table:
    """Count the k-mers in text runs. A run shorter than ``k`` is treated as a single k-mer."""
    column_names, counts = ["kmer", "kmer_count"], []
    for runs in map(pa.concat_tables, _batch_by_size(parts, RUNS_AT_ONCE)):
        offset = 0
        while runs.num_rows:
            kmers = pc.utf8_slice_codeunits(runs["bases"], offset, offset + k).cast(
                pa.string()
            )
            counts.append(pa.table([kmers, runs["kmer_count"]], column_names))
            runs = runs.filter(pc.greater(pc.utf8_length(runs["bases"]), offset + k))
            offset += 1
        grouped = pa.concat_tables(counts).group_by("kmer", use_threads=False)
        counts = [
            grouped.aggregate([("kmer_count", "sum")]).rename_columns(column_names)
        ]
    kmers, totals = counts[0].filter(pc.greater(counts[0]["kmer_count"], above)).columns
    holders = np.full(len(kmers), holder)
    codes = pa.nulls(len(kmers), pa.int64())
    return pa.table([holders, codes, kmers, totals], _COUNT_COLUMNS)
