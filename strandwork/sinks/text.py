"""Parallel writers for sorted text output.

Rows are range-partitioned by sort key, so a large sample is spread over many tasks and its part
files are globally sorted when read in name order. Computing range boundaries takes an extra pass,
so materialize the input first. The writers never overwrite or delete existing output, and each
uses the same layout regardless of output size.
"""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, left, lit

from strandwork.functions.arithmetic import ColumnOrName, column, div
from strandwork.plans.joins import with_join_hint
from strandwork.plans.names import collect_per_name, distinct_names
from strandwork.plans.packing import repartition_packed
from strandwork.plans.partitions import full_width
from strandwork.plans.scratch import store
from strandwork.sources.storage import Storage, map_concurrently

# Number of lines, each a few hundred characters long, that one task can sort in memory.
LINES_PER_TASK = 1_000_000
# Keys that share a prefix of this length are sorted by the same task.
PREFIX_CHARACTERS = 4
# Characters that Spark escapes in partition directory names.
_PARTITION_ESCAPES = r"""[\x01-\x1f\x7f"#%'*/:=?\[\\\]^{]"""


def write_sorted(
    rows: DataFrame, output: str, *, order: Sequence[str], line: Column
) -> None:
    """Write globally sorted lines as part files in a new directory."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df.select(line).write.text(Storage(rows.sparkSession).resolve(output))


def write_numbered(
    rows: DataFrame,
    output: str,
    *,
    by: str,
    number: str,
    line: Column,
    sizes: DataFrame,
) -> None:
    """Write numbered lines to a new directory, partitioned into ``BY=VALUE`` subdirectories.

    ``number`` names the column of 1-based line numbers within each group, and ``sizes`` holds each
    group's value and line count. Together they determine each row's task, so the input is scanned
    only once. A group with no lines gets an empty directory.
    """
    storage = Storage(rows.sparkSession)
    line_counts = dict(collect_per_name(sizes))
    (
        _partition_by_line_number(
            rows, by, number, line_counts, kept=[by, number, line.alias("line")]
        )
        .sortWithinPartitions(by, number)
        .select(by, "line")
        .write.partitionBy(by)
        .text(storage.resolve(output))
    )
    empty_partitions = (
        _percent_encode(_PARTITION_ESCAPES, name)
        for name, count in line_counts.items()
        if not count
    )
    map_concurrently(
        storage.make_folder, (f"{output}/{by}={name}" for name in empty_partitions)
    )


def write_folders(
    rows: DataFrame,
    output: str,
    dir_names: Mapping[str, str],
    *,
    by: str,
    key: str,
    line: Column,
) -> None:
    """Write one directory of part files per value of ``by``, named according to ``dir_names``.

    Lines are sorted by ``key``, which must be a non-null string with well-distributed prefixes,
    such as a k-mer. ``line`` is evaluated only after sorting. A value with no rows gets an empty
    directory.
    """

    def partition_and_sort(df: DataFrame) -> DataFrame:
        output_columns = df.drop("_name").columns
        prefixed_df = df.withColumn("_prefix", left(key, lit(PREFIX_CHARACTERS)))
        running_count = F.sum("count").over(
            Window.partitionBy("text_no").orderBy("_prefix")
        )
        prefix_counts_df = prefixed_df.groupBy("text_no", "_prefix").count()
        end_offsets = store(
            prefix_counts_df.select("text_no", "_prefix", running_count.alias("_last"))
        )
        line_counts = dict(
            collect_per_name(end_offsets.rows.groupBy("text_no").max("_last"))
        )
        joined_df = prefixed_df.join(
            with_join_hint(end_offsets), ["text_no", "_prefix"]
        )
        partitioned_df = _partition_by_line_number(
            joined_df, "text_no", "_last", line_counts, output_columns
        )
        return partitioned_df.sortWithinPartitions("text_no", key).withColumn(
            "_line", line
        )

    _write_named(
        rows.withColumnRenamed(by, "_name"),
        output,
        dir_names,
        partition_and_sort,
        plain=False,
    )


def write_parts(
    rows: DataFrame,
    output: str,
    *,
    name: ColumnOrName,
    order: Sequence[str],
    line: Column,
    also: DataFrame | None = None,
) -> None:
    """Write one directory of part files per ``name``, for outputs that scale with sample size.

    Names that are paths or URLs are mirrored under ``output``. Names found in ``also`` get an
    output too, even if it is empty.
    """
    lines_df, paths = _prepare_named_outputs(rows, name, order, line, also)
    _write_named(lines_df, output, paths, _make_range_partitioner(order), plain=False)


def write_files(
    rows: DataFrame,
    output: str,
    *,
    name: ColumnOrName,
    order: Sequence[str],
    line: Column,
    also: DataFrame | None = None,
) -> None:
    """Like ``write_parts``, but concatenate the part files in order into one file per name."""
    lines_df, paths = _prepare_named_outputs(rows, name, order, line, also)
    _write_named(lines_df, output, paths, _make_range_partitioner(order), plain=True)


def safe_name(name: str) -> str:
    """Percent-encode a name so that it forms a single, non-hidden path segment."""
    return _percent_encode(r"\A[._]|[%/:\\\x00-\x1f]", name) or "%"


def mirrored_path(path: str) -> str:
    """Convert a path or URL to a relative path that is safe from directory traversal."""
    segments = path.replace("://", "/", 1).split("/")
    return "/".join(safe_name(segment) for segment in segments if segment) or safe_name(
        path
    )


def _percent_encode(pattern: str, name: str) -> str:
    return re.sub(pattern, lambda match: f"%{ord(match[0]):02X}", name)


def _partition_by_line_number(
    rows: DataFrame,
    by: str,
    number: str,
    sizes: Mapping[str | int, int],
    kept: list[ColumnOrName],
) -> DataFrame:
    """Repartition rows into equal ranges of global position (group offset plus ``number``)."""
    group_keys = sorted(sizes)
    *offsets, total_lines = accumulate(map(sizes.get, group_keys), initial=0)
    if not total_lines:
        return rows.select(*kept)
    offsets_df = rows.sparkSession.createDataFrame(
        pa.table({by: group_keys, "_before": offsets})
    )
    num_partitions = max(
        min(full_width(rows), total_lines), total_lines // LINES_PER_TASK
    )
    partition_id = div(
        col("_before") + col(number) - 1, math.ceil(total_lines / num_partitions)
    )
    assigned_df = rows.join(broadcast(offsets_df), by).select(
        *kept, partition_id.alias("_task")
    )
    return repartition_packed(assigned_df, num_partitions, "_task")


def _make_range_partitioner(order: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    sort_keys = "text_no", *order
    return lambda df: df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _prepare_named_outputs(
    rows: DataFrame,
    name: ColumnOrName,
    order: Sequence[str],
    line: Column,
    also: DataFrame | None,
) -> tuple[DataFrame, dict[str, str]]:
    lines_df = rows.select(column(name).alias("_name"), *order, line.alias("_line"))
    names_df = (
        lines_df if also is None else lines_df.select("_name").union(also.select(name))
    )
    return lines_df, {
        output_name: mirrored_path(output_name)
        for output_name in distinct_names(names_df, "_name")
    }


def _write_named(
    lines_df: DataFrame,
    output: str,
    paths: Mapping[str, str],
    partition_and_sort: Callable[[DataFrame], DataFrame],
    plain: bool,
) -> None:
    """Write all outputs to a staging directory in one job, then move each to its final path."""
    spark = lines_df.sparkSession
    storage = Storage(spark)
    names = sorted(paths)
    map_concurrently(
        storage.refuse_existing, (f"{output}/{paths[name]}" for name in names)
    )
    staging_dir = f"{storage.make_temporary_folder(output, '_staging')}/texts"
    name_lookup = pa.table(
        {
            "_name": pa.array(names, pa.string()),
            "text_no": pa.array(range(len(names)), pa.int32()),
        }
    )
    lines_df = lines_df.join(broadcast(spark.createDataFrame(name_lookup)), "_name")
    (
        partition_and_sort(lines_df)
        .select("text_no", "_line")
        .write.partitionBy("text_no")
        .option("maxRecordsPerFile", 0)
        .text(staging_dir)
    )

    def publish_output(text_no: int) -> None:
        name = names[text_no]
        partition_dir = f"{staging_dir}/text_no={text_no}"
        target = f"{output}/{paths[name]}"
        if plain and storage.exists(partition_dir):
            storage.move(_concat_part_files(storage, partition_dir), target)
        elif plain:
            storage.publish_text(target, "")
        elif storage.exists(partition_dir):
            storage.move(partition_dir, target)
        else:
            storage.make_folder(target)

    map_concurrently(publish_output, range(len(names)))
    storage.remove_temporary(staging_dir)


def _concat_part_files(storage: Storage, directory: str) -> str:
    """Concatenate part files in task order, if there are several, and return the file's path."""
    parts = sorted(
        storage.entries(directory), key=lambda part: int(part.name.split("-")[1])
    )
    if len(parts) == 1:
        return parts[0].path
    merged_path = f"{directory}/whole"
    storage.concatenate((part.path for part in parts), merged_path)
    return merged_path
