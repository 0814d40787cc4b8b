"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, allows reuse without recomputation, protects it
against executor loss, and provides its exact size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from strandwork.session import defaults
from strandwork.sources.storage import Storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Fixed size per row and per field in a join's hash table, excluding variable-length data.
ROW_BYTES = 24
FIELD_BYTES = 8

# Use Parquet v2 for its delta encodings, and zstd because it compresses small alphabets well.
_COMPACT_WRITE_OPTIONS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.writer.version": "v2",
}

_written_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("written")


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized intermediate result and the metrics collected while writing it."""

    rows: DataFrame
    row_count: int
    memory_bytes: int
    metrics: dict[str, Any]
    _path: str

    def release(self) -> None:
        """Delete the table now, e.g. once a loop has replaced it. ``rows`` becomes unreadable."""
        Storage(self.rows.sparkSession).remove_temporary(self._path)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is valid until the application ends.

    Clusters must configure a checkpoint directory. Local sessions fall back to the warehouse.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if base_dir is None:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors reach"
            )
        base_dir = spark.conf.get("spark.sql.warehouse.dir")
    return f"{_session_folder(spark, base_dir)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to scratch storage and return a DataFrame that reads them back."""
    return _write(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_compactly(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but slower and much smaller for large DNA or sorted-value tables."""
    with defaults(rows.sparkSession, _COMPACT_WRITE_OPTIONS):
        return materialize(rows)


def store(rows: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize the rows, collecting row count, size and any extra metrics during the write."""
    observation = Observation()
    observed = rows.observe(
        observation,
        expr("count(*) AS row_count"),
        expr(f"sum({_row_size_expr(rows)}) AS memory_bytes"),
        *(aggregate.alias(name) for name, aggregate in metrics.items()),
    )
    path = new_scratch_path(rows.sparkSession, "table")
    materialized = _write(observed, path)
    stats = dict(observation.get)
    row_count = stats.pop("row_count")
    memory_bytes = stats.pop("memory_bytes") or 0
    return MaterializedTable(materialized, row_count, memory_bytes, stats, path)


@contextmanager
def keeping_last_table() -> Iterator[None]:
    """On successful exit, delete all tables written in the block except the last (its result)."""
    tables = []
    token = _written_paths.set(tables)
    try:
        yield
    finally:
        _written_paths.reset(token)
    _written_paths.get([]).extend(tables[-1:])
    for spark, path in tables[:-1]:
        Storage(spark).remove_temporary(path)


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    _written_paths.get([]).append((rows.sparkSession, path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@lru_cache(maxsize=8)
def _session_folder(spark: SparkSession, shared: str) -> str:
    return Storage(spark).make_temporary_folder(shared, "strandwork")


def _row_size_expr(rows: DataFrame) -> str:
    field_sizes = (
        _field_size_expr(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return " + ".join([f"{ROW_BYTES}L", *field_sizes])


def _field_size_expr(value: str, kind: DataType) -> str:
    """Build a SQL expression for the in-memory size of a value, including nested data."""
    match kind:
        case StringType() | BinaryType():
            data_size = f"octet_length({value})"
        case StructType():
            data_size = " + ".join(
                _field_size_expr(f"{value}.`{f.name}`", f.dataType) for f in kind
            )
        case ArrayType(
            elementType=StringType() | BinaryType() | StructType() | ArrayType()
        ):
            element_size = _field_size_expr("element", kind.elementType)
            data_size = (
                f"aggregate({value}, 0L, (total, element) -> total + {element_size})"
            )
        case ArrayType():
            data_size = f"array_size({value}) * {FIELD_BYTES}L"
        case _:
            return str(FIELD_BYTES)
    return f"{FIELD_BYTES} + coalesce({data_size}, 0)"
