"""Listing and small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_REQUESTS = 16
# Spark treats files with these prefixes as metadata and skips them when reading.
HIDDEN_PREFIXES = ("_", ".")

_temporary_folders: set[str] = set()


@dataclass(frozen=True)
class StorageEntry:
    """A file or directory. ``uri`` uses the same format as Spark's ``_metadata.file_path``."""

    path: str
    uri: str

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


class Storage:
    """A common interface to local files, HDFS and object stores, using the session's config."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def resolve(self, path: str) -> str:
        """Rewrite ``s3://`` paths to ``s3a://`` unless an ``s3`` connector is configured."""
        path = str(path)
        if path.startswith("s3://") and self._settings.get("fs.s3.impl") is None:
            return "s3a://" + path.removeprefix("s3://")
        return path

    def literal(self, path: str) -> str:
        """Resolve a path and escape its glob characters for use with a Spark reader."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.resolve(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def refuse_existing(self, path: str) -> None:
        """Raise if the path exists, to avoid overwriting or mixing with earlier output."""
        if self.exists(path):
            raise FileExistsError(f"Output exists already: {path}")

    def entries(self, path: str) -> list[StorageEntry]:
        """List a directory's non-hidden children, or the file itself; empty for a missing path."""
        fs, hadoop_path = self._locate(path)
        return self._visible(
            fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        )

    def matches(self, pattern: str) -> list[StorageEntry]:
        """List the non-hidden files and directories that match a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return self._visible(fs.globStatus(hadoop_path) or [])

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def concatenate(self, sources: Iterable[str], target: str) -> None:
        """Concatenate the sources into a new file, streaming bytes entirely within the JVM."""
        fs, hadoop_path = self._locate(target)
        with closing(fs.create(hadoop_path, False)) as output_stream:
            for source_fs, source in map(self._locate, sources):
                with closing(source_fs.open(source)) as input_stream:
                    input_stream.transferTo(output_stream)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = f"{self.resolve(parent).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _temporary_folders.add(temp_dir)
        return temp_dir

    def remove_temporary(self, path: str) -> None:
        """Remove an entry of a temporary folder that this application made, and nothing else."""
        parent, _, name = path.rpartition("/")
        if parent not in _temporary_folders or not name.strip("."):
            raise ValueError(f"Not in a temporary folder of this application: {path}")
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        self.refuse_existing(target)
        fs, destination = self._locate(target)
        fs.mkdirs(destination.getParent())
        if not fs.rename(self._locate(source)[1], destination):
            raise OSError(f"Could not move {source} to {target}")

    def _locate(self, path: str):
        hadoop_path = self._path_class(self.resolve(path))
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def _visible(self, statuses) -> list[StorageEntry]:
        entries = []
        for status in statuses:
            path = status.getPath().toString()
            uri = self._path_class(path).toUri().toString()
            entries.append(StorageEntry(path, uri))
        return [
            entry for entry in entries if not entry.name.startswith(HIDDEN_PREFIXES)
        ]


def map_concurrently(
    request: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one storage request per item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(CONCURRENT_REQUESTS) as pool:
        return list(pool.map(request, items))
