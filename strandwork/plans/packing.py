"""Compressed columnar shuffle for large datasets with a small alphabet.

Spark's shuffle compression only exploits repeated byte sequences. DNA has few of those, but can be
encoded in two bits per base.
"""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from strandwork.plans.batches import map_chunks, split_by

# Chunk sizes for packing (uncompressed bytes) and unpacking (compressed bytes).
PACK_BYTES = 16 << 20
UNPACK_BYTES = 1 << 20


def repartition_packed(
    rows: DataFrame, num_partitions: int, partition_col: str
) -> DataFrame:
    """Apply ``repartitionById`` with a compressed shuffle and drop ``partition_col``.

    Rows in a chunk with the same target partition are serialized into a single shuffle row. All
    columns must be of integer, string or binary type.
    """
    keyed = rows.withColumnRenamed(partition_col, "_task")
    packed = map_chunks(
        keyed, _pack, "_task int, content binary", chunk_bytes=PACK_BYTES
    )
    shuffled = packed.repartitionById(num_partitions, "_task")
    return map_chunks(
        shuffled,
        _unpack,
        rows.drop(partition_col).schema.toDDL(),
        chunk_bytes=UNPACK_BYTES,
    )


def _pack(rows: pa.Table) -> pa.Table:
    payloads = [
        (partition_id, _to_parquet_bytes(group.drop_columns("_task")))
        for partition_id, group in split_by(rows, "_task")
    ]
    partition_ids, contents = zip(*payloads)
    return pa.table({"_task": pa.array(partition_ids, pa.int32()), "content": contents})


def _to_parquet_bytes(rows: pa.Table) -> bytes:
    encodings = {
        field.name: (
            "DELTA_BINARY_PACKED"
            if pa.types.is_integer(field.type)
            else "DELTA_BYTE_ARRAY"
        )
        for field in rows.schema
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        column_encoding=encodings,
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _unpack(packed: pa.Table) -> pa.Table:
    readers = (
        pq.ParquetFile(pa.BufferReader(content.as_buffer()))
        for content in packed["content"]
    )
    return pa.concat_tables(
        reader.read(use_threads=False) for reader in readers
    ).combine_chunks()
