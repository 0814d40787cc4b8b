"""Read text files into a line table, with correct line numbers regardless of input splits.

A *text file* is a plain or compressed file, or a directory of ``part-`` files that form one
logical file, written by this library or any other Spark job.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    nvl,
    raise_error,
    timestamp_add,
    unix_micros,
)

from strandwork.plans.joins import with_join_hint_for_size
from strandwork.plans.partitions import estimate_input_bytes
from strandwork.session import set_if_unset
from strandwork.sources.storage import (
    HIDDEN_PREFIXES,
    StorageEntry,
    Storage,
    map_concurrently,
)
from strandwork.sources.tables import TIMED_LINE_SCHEMA

# line_id = file_no * LINE_IDS_PER_FILE + line_no, with files numbered from 0 in path order.
LINE_IDS_PER_FILE = 10**12
# Estimated join memory for the numbering columns of one file or split.
_NUMBERING_BYTES = 64


def find_files(spark: SparkSession, locations: str | Iterable[str]) -> list[str]:
    """Expand files, directories and glob patterns into sorted, distinct text file paths."""
    storage = Storage(spark)

    def list_files(location: str) -> list[str]:
        if not storage.exists(location):
            if matches := storage.matches(location):
                return [entry.path.removeprefix("file:") for entry in matches]
            raise FileNotFoundError(f"No such input: {location}")
        if not storage.is_folder(location) or _are_part_files(
            entries := storage.entries(location)
        ):
            return [location]
        return [f"{location.rstrip('/')}/{entry.name}" for entry in entries]

    listings = map_concurrently(
        list_files, [locations] if isinstance(locations, str) else locations
    )
    return sorted({path for paths in listings for path in paths})


def missing_files(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return the paths that do not exist."""
    paths = list(paths)
    exists_flags = map_concurrently(Storage(spark).exists, paths)
    return [path for path, exists in zip(paths, exists_flags) if not exists]


def read_lines(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read text files in a single scan, keeping each ``file_path`` exactly as passed in.

    ``written_at`` is the file's modification time in UTC. ``line_id`` and ``line_no`` (the line
    number within the file) require a counting pass, which Spark prunes if neither column is used.
    Raises an error if a file is missing or has a name that Spark treats as hidden.
    """
    storage = Storage(spark)
    paths = sorted(set(paths))
    if missing_paths := missing_files(spark, paths):
        raise FileNotFoundError(f"No such input: {', '.join(missing_paths)}")
    if hidden_paths := [
        path for path in paths if _name(path).startswith(HIDDEN_PREFIXES)
    ]:
        raise ValueError(
            f"Spark skips names that start with _ or . so rename: {', '.join(hidden_paths)}"
        )
    parts = [
        (file_no, part_no, entry)
        for file_no, entries in enumerate(map_concurrently(storage.entries, paths))
        for part_no, entry in enumerate(
            sorted(entries, key=lambda e: (len(e.name), e.name))
        )
    ]
    if not parts:
        return spark.createDataFrame([], TIMED_LINE_SCHEMA)

    # Both passes must use the same input splits, even if the executor count changes in between.
    parallelism = str(spark.sparkContext.defaultParallelism)
    set_if_unset(spark, "spark.sql.files.minPartitionNum", parallelism)
    raw_df = spark.read.text(
        sorted({storage.literal(entry.path) for *_, entry in parts})
    ).select(
        col("value").alias("line_text"),
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split_start"),
        modification_time().alias("written_at"),
        monotonically_increasing_id().alias("scan_no"),
    )
    listing = pa.Table.from_pylist(
        [
            {
                "uri": entry.uri,
                "file_path": paths[file_no],
                "file_no": file_no,
                "part_no": part_no,
            }
            for file_no, part_no, entry in parts
        ]
    )
    listing_bytes = listing.nbytes + len(parts) * _NUMBERING_BYTES
    files_df = with_join_hint_for_size(spark.createDataFrame(listing), listing_bytes)
    unlisted_error = raise_error(
        concat(lit("Read a file that was not listed: "), "uri")
    )
    joined_df = raw_df.join(files_df, "uri", "left").withColumn(
        "file_path", nvl("file_path", unlisted_error)
    )
    lines_df = _with_line_id(joined_df, _estimate_max_splits(raw_df, len(parts)))
    line_no = (col("line_id") % LINE_IDS_PER_FILE).alias("line_no")
    return lines_df.select("line_id", "file_path", "line_text", "written_at", line_no)


def modification_time() -> Column:
    """Return the input file's modification time in UTC, regardless of the session time zone."""
    epoch_micros = unix_micros("_metadata.file_modification_time")
    return timestamp_add(
        "MICROSECOND", epoch_micros, expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def _name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def _estimate_max_splits(df: DataFrame, num_files: int) -> int:
    """Estimate an upper bound on the input splits in a scan of ``num_files`` files."""
    spark = df.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    min_partitions = int(spark.conf.get("spark.sql.files.minPartitionNum"))
    return num_files + min_partitions + estimate_input_bytes(df) // split_bytes


def _with_line_id(df: DataFrame, max_splits: int) -> DataFrame:
    """Add ``line_id`` as a per-split offset plus ``scan_no``, which is consecutive in a split."""
    split_keys = ["file_no", "part_no", "split_start"]
    file_window = Window.partitionBy("file_no").orderBy("part_no", "split_start")
    last_line_id = col("file_no") * LINE_IDS_PER_FILE + F.sum("lines").over(file_window)
    offsets_df = (
        df.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("scan_no").alias("last_scan_no"))
        .select(*split_keys, (last_line_id - col("last_scan_no")).alias("offset"))
    )
    joined_df = df.join(
        with_join_hint_for_size(offsets_df, max_splits * _NUMBERING_BYTES),
        split_keys,
        "left",
    )
    return joined_df.withColumn("line_id", col("scan_no") + col("offset"))


def _are_part_files(entries: list[StorageEntry]) -> bool:
    return bool(entries) and all(entry.name.startswith("part-") for entry in entries)
