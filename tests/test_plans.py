import random
from itertools import accumulate, combinations, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from strandwork.operators import similarity
from strandwork.plans import joins
from strandwork.plans.batches import map_chunks
from strandwork.plans.ordering import (
    with_row_number,
    with_sorted_row_number,
    with_running_totals,
)
from strandwork.plans.scratch import (
    CHECKPOINT_SETTING,
    keeping_last_table,
    materialize,
    store,
)
from strandwork.sources.storage import Storage
from tests.support import make_dataframe, rows, settings

POSITIONS = sorted(
    {-(2**63), 2**63 - 1}
    | {
        base + step
        for base in (-(2**42), 0, 2**16, 2**17, 2**40, 2**42)
        for step in range(-3, 4)
    }
)


def test_running_totals_carry_across_block_boundaries(spark):
    values = random.Random(1).choices(range(100), k=len(POSITIONS))
    records = [(key, *pair) for key in "ab" for pair in zip(POSITIONS, values)]
    totals_df = with_running_totals(
        make_dataframe(spark, "key string, position long, value int", records[::-1]),
        ["key"],
        ["position"],
        summed=(F.sum, col("value")),
        highest=(F.max, col("value")),
    )
    prefix_totals = list(
        zip(POSITIONS, [0, *accumulate(values)], [None, *accumulate(values, max)])
    )
    expected = [(key, *row) for key in "ab" for row in prefix_totals]
    assert rows(totals_df, "key", "position", "summed", "highest") == expected


def test_row_numbers_follow_multi_column_ordering(spark):
    records = list(product("a", ["B", "a", "é"], POSITIONS))
    lines_df = make_dataframe(
        spark, "key string, file string, position long", records[::-1]
    )
    numbered_df = with_row_number(lines_df, ["key"], ["file", "position"], "number")
    expected = [(*row, number) for number, row in enumerate(records, 1)]
    assert rows(numbered_df, "key", "file", "position", "number") == expected


def test_sorted_row_numbers_continue_across_partitions(spark):
    words = sorted(str(number) for number in range(300))
    words_df = make_dataframe(
        spark, "key string, word string", [*product("a", words), ("b", "x")]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_sorted_row_number(words_df, ["key"], ["word"], "number")
    expected = [("a", word, number) for number, word in enumerate(words, 1)] + [
        ("b", "x", 1)
    ]
    assert rows(numbered_df, "key", "word", "number") == expected


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    root = spark.conf.get(CHECKPOINT_SETTING, "")
    assert all(
        f"{root}/strandwork-" in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cleanup_deletes_scratch_table_and_rejects_other_paths(spark, tmp_path):
    table = store(spark.range(3))
    storage = Storage(spark)
    files = table.rows.inputFiles()
    table.release()
    assert files and not any(map(storage.exists, files))
    with pytest.raises(ValueError, match="temporary folder"):
        storage.remove_temporary(str(tmp_path))


def test_scratch_scope_deletes_only_its_intermediate_tables(spark):
    tables = [materialize(spark.range(3))]
    with keeping_last_table():
        with keeping_last_table():
            tables.append(materialize(tables[-1]))
        tables.append(materialize(tables[-1]))
    assert [Storage(spark).exists(table.inputFiles()[0]) for table in tables] == [
        True,
        False,
        True,
    ]


def test_broadcasts_only_tables_below_size_threshold(spark, capsys):
    table = store(spark.range(100).withColumn("text", lit("x" * 1000)), top=F.max("id"))
    assert (table.row_count, table.metrics) == (100, {"top": 99})
    for threshold, strategy in (
        (200_000, "BroadcastHashJoin"),
        (100_000, "SortMergeJoin"),
    ):
        with settings(spark, {joins.BROADCAST_SETTING: threshold}):
            spark.range(5).join(joins.with_join_hint(table), "id").explain()
        assert strategy in capsys.readouterr().out


def test_dense_grid_contains_each_cell_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "MATRIX_PANEL_COLUMNS", 3)
    grid_df = joins.build_dense_grid(
        spark.range(4).toDF("row"), store(spark.range(10).toDF("column"))
    )
    assert rows(grid_df, "row", "column") == list(product(range(4), range(10)))


def test_unordered_pairs_are_unique_and_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SAMPLES_PER_PANEL", 10)
    pairs_df = similarity.unordered_pairs(store(spark.range(60)), "id")
    actual = rows(pairs_df.withColumn("task", spark_partition_id()))
    assert [row[:2] for row in actual] == list(combinations(range(60), 2))
    assert len({partition_id for *_, partition_id in actual}) > 12


def test_map_chunks_keeps_groups_in_one_chunk(spark):
    def count_rows_per_run(chunk: pa.Table) -> pa.Table:
        return chunk.group_by("run").aggregate([([], "count_all")])

    df = spark.range(0, 70, 1, 1).selectExpr("id div 7 AS run")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        schema = "run long, count_all long"
        counts_df = map_chunks(
            df, count_rows_per_run, schema, chunk_rows=4, keep_together=["run"]
        )
        assert rows(counts_df) == [(run, 7) for run in range(10)]
