"""Vectorised Arrow batch processing for operations that have no built-in Spark expression."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandwork.session import register_pickle_by_value

RESULT_BATCH_ROWS = 65_536


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    *,
    chunk_rows: int = 1,
    chunk_bytes: int = 0,
    keep_together: Sequence[str] = (),
) -> DataFrame:
    """Apply a function to each partition in non-empty chunks of about the given size.

    Consecutive rows with equal values in the ``keep_together`` columns are never split across
    chunks, so the caller must ensure that these groups are small.
    """
    register_pickle_by_value()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_rows, chunk_bytes, keep_together):
            yield from func(chunk).to_batches(RESULT_BATCH_ROWS)

    return rows.mapInArrow(process_partition, schema)


def iter_chunks(
    batches: Iterator[pa.RecordBatch],
    rows: int = 1,
    size: int = 0,
    keep_together: Sequence[str] = (),
) -> Iterator[pa.Table]:
    """Regroup a task's batches into chunks as ``map_chunks`` does, for stateful processing."""
    chunks = _accumulate_chunks(batches, rows, size, keep_together)
    return (chunk.combine_chunks() for chunk in chunks if chunk.num_rows)


def sum_arrays(
    rows: DataFrame, summarize: Callable[[pa.Table], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum a fixed-shape array of statistics, such as a model's moments, over all batches."""
    register_pickle_by_value()

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += summarize(pa.Table.from_batches([batch]))
        nonzero_idx = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_idx, "value": total.ravel()[nonzero_idx]}
        )

    partial_sums = rows.mapInArrow(sum_partition, "cell bigint, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def run_starts(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return a mask of the rows that start a new run of equal values in non-null ``columns``."""
    is_start = np.zeros(table.num_rows, bool)
    is_start[:1] = True
    for name in columns:
        is_start[1:] |= pc.not_equal(table[name][1:], table[name][:-1]).to_numpy()
    return is_start


def split_by(table: pa.Table, column: str) -> Iterator[tuple[int, pa.Table]]:
    """Group by a non-null integer column and yield ``(key, rows)`` pairs."""
    sorted_table = table.sort_by(column)
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(sorted_table, [column])), table.num_rows]
    ):
        yield sorted_table[column][start].as_py(), sorted_table[start:end]


def concat_bytes(values: pa.Array, separator: bytes = b"") -> np.ndarray:
    """Concatenate non-null string or binary values into one byte array."""
    list_array = pa.ListArray.from_arrays([0, len(values)], values.cast(pa.binary()))
    return np.frombuffer(pc.binary_join(list_array, separator)[0].as_buffer(), np.uint8)


def as_matrix(table: pa.Table, column: str) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return pc.list_flatten(table[column]).to_numpy().reshape(table.num_rows, -1)


def as_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column of arrays, one per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _accumulate_chunks(
    batches: Iterator[pa.RecordBatch],
    rows: int,
    size: int,
    keep_together: Sequence[str],
) -> Iterator[pa.Table]:
    buffered = []
    for batch in _slice_batches(batches, size) if size else batches:
        table = pa.Table.from_batches([*buffered, batch])
        end = 0
        if table.num_rows >= rows and table.nbytes >= size:
            end = table.num_rows
            if keep_together:
                end = np.flatnonzero(run_starts(table, keep_together))[-1]
            yield table[:end]
        buffered = table[end:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches by byte size. Spark sizes them by row count, so long strings make them huge."""
    for batch in batches:
        slice_rows = 1 + batch.num_rows * size // max(2 * batch.nbytes, 1)
        yield from (
            batch[start : start + slice_rows]
            for start in range(0, batch.num_rows, slice_rows)
        )
