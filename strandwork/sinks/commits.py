"""Incremental, crash-safe Parquet output backed by a commit log.

Each batch is written to a uniquely named directory and becomes visible only once a numbered commit
file references it. An interrupted batch leaves no commit file and can be retried. Output is
append-only, so readers always see a consistent snapshot. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strandwork.sources.storage import CONCURRENT_REQUESTS, Storage, map_concurrently

Commit = dict[str, Any]


class CommittedOutput:
    """An output directory with Parquet batches in ``data`` and a commit log in ``commits``."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self._spark = spark
        self._storage = Storage(spark)
        self._folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def has(self, batch_no: int) -> bool:
        """Return whether the batch has been committed."""
        return self._storage.exists(self._record_path(batch_no))

    def commit(
        self,
        batch_no: int,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **metadata: Any,
    ) -> None:
        """Write the batch's data, then publish its commit file with any extra metadata."""
        batch_dir = f"step={batch_no}-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(
            self._storage.resolve(self._data_path(batch_dir))
        )
        commit_json = json.dumps({"number": batch_no, "step": batch_dir, **metadata})
        self._storage.publish_text(self._record_path(batch_no), commit_json)

    def commits(self) -> Iterator[Commit]:
        """Yield commits newest first, lazily reading several commit files at a time."""
        commit_files = self._storage.entries(f"{self._folder}/commits")
        commit_paths = sorted((entry.path for entry in commit_files), reverse=True)
        for paths in batched(commit_paths, CONCURRENT_REQUESTS):
            yield from map(json.loads, map_concurrently(self._storage.read_text, paths))

    def read(self, commits: Iterable[Commit]) -> DataFrame:
        """Read the data for the given commits in a single scan."""
        paths = [
            self._storage.literal(self._data_path(commit["step"])) for commit in commits
        ]
        if not paths:
            return self._spark.createDataFrame([], self._schema)
        reader = self._spark.read.schema(self._schema)
        reader = reader.option(
            "basePath", self._storage.resolve(f"{self._folder}/data")
        )
        return reader.parquet(*paths).select(*self._schema.names)

    def unused_folders(self, active_commits: Iterable[Commit]) -> list[str]:
        """List data directories that the given commits do not reference.

        These are safe to delete only when no readers or writers are active.
        """
        active_dirs = {commit["step"] for commit in active_commits}
        data_dirs = self._storage.entries(f"{self._folder}/data")
        return sorted(
            entry.path for entry in data_dirs if entry.name not in active_dirs
        )

    def _data_path(self, batch_dir: str) -> str:
        return f"{self._folder}/data/{batch_dir}"

    def _record_path(self, batch_no: int) -> str:
        return f"{self._folder}/commits/{batch_no:012d}.json"
