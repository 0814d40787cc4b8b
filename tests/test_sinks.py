from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit

from strandwork.sinks import text
from strandwork.sinks.commits import CommittedOutput
from strandwork.sinks.tables import write_table
from strandwork.sources.storage import Storage
from tests.support import (
    make_dataframe,
    rows,
    settings,
    list_visible_names,
    written_lines,
)


def write_ids(df, output, name):
    text.write_files(df, output, name=name, order=["id"], line=col("id").cast("string"))


@pytest.mark.parametrize("write", [text.write_files, text.write_parts])
def test_output_layout_depends_on_writer_not_data_size(spark, output, write):
    ids_df = spark.range(999, -1, -1).selectExpr(
        "id", "if(id < 1, 'small', 'large') AS name"
    )
    names_df = make_dataframe(spark, "name string", [("empty",)])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write(
            ids_df,
            output,
            name="name",
            order=["id"],
            line=expr("string(id)"),
            also=names_df,
        )
    paths = [Path(output, name) for name in ("empty", "small", "large")]
    assert {path.is_file() for path in paths} == {write is text.write_files}
    assert write is text.write_files or len(list_visible_names(paths[-1])) > 3
    assert sum(map(written_lines, paths), []) == [str(number) for number in range(1000)]


def test_single_file_is_written_in_parallel_and_concatenated_in_order(
    spark, output, monkeypatch
):
    def list_entries_reversed(storage, folder):
        parts.extend(
            sorted(
                list_entries(storage, folder), key=lambda part: part.name, reverse=True
            )
        )
        return parts

    parts, list_entries = [], Storage.entries
    monkeypatch.setattr(Storage, "entries", list_entries_reversed)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_ids(spark.range(999, -1, -1), output, lit("file"))
    assert len(parts) > 3
    assert Path(output, "file").read_text() == "".join(
        f"{number}\n" for number in range(1000)
    )
    assert not list(Path(output).rglob("part-*"))


def test_file_names_are_sanitized_to_prevent_path_traversal(spark, tmp_path, output):
    names = ["../up", "/etc/x", "s3://bucket.example/y", "_hidden"]
    lines_df = make_dataframe(spark, "id int, name string", enumerate(names))
    write_ids(lines_df, output, "name")
    assert list_visible_names(tmp_path) == ["output"]
    paths = ["%2E./up", "etc/x", "s3/bucket.example/y", "%5Fhidden"]
    assert [written_lines(f"{output}/{path}") for path in paths] == [
        ["0"],
        ["1"],
        ["2"],
        ["3"],
    ]


def test_existing_output_is_not_overwritten(spark, output):
    write_ids(spark.range(2), output, lit("file"))
    with pytest.raises(FileExistsError):
        write_ids(spark.range(5), output, lit("file"))
    with pytest.raises(FileExistsError):
        write_table(spark.range(5), output)
    assert written_lines(f"{output}/file") == ["0", "1"]


def test_failed_commit_preserves_previous_state(spark, output):
    sink = CommittedOutput(spark, output, "id long")
    sink.commit(0, spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        sink.commit(
            1, spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id")
        )
    assert sink.has(0) and not sink.has(1)
    sink.commit(1, spark.range(5, 6))
    assert rows(sink.read(sink.commits())) == [(0,), (1,), (5,)]
    assert len(sink.unused_folders(sink.commits())) == 1
