"""Tests for streaming jobs that are stopped, replayed and restarted as new files arrive."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from strandwork.sources.tables import TIMED_LINE_SCHEMA
from strandwork.streaming import current_table, jobs
from strandwork.streaming.deliveries import Deliveries
from tests.support import (
    bed_line,
    make_dataframe,
    make_study,
    rows,
    settings,
    list_visible_names,
    write_text_files,
)

ON = bed_line("chr1", 1, 4)
ALSO_ON = bed_line("chr1", 3, 6)
OFF = bed_line("chr1", 7, 8)
# NIGHT falls in the daylight saving time gap in America/New_York, which one test uses.
NIGHT = datetime(2025, 3, 9, 2, 30)
NOON = datetime(2025, 3, 11, 12, 5)
INPUT_BATCHES = [
    [(ON, NOON), (OFF, NOON), (OFF, None), (None, NOON)],
    [(ON, NIGHT), ("cut", NIGHT)],
    [(ON, NOON), (ALSO_ON, NIGHT)],
]


@pytest.fixture(scope="module")
def study(spark):
    return make_study(
        spark,
        manifest=[("s", "a.bed"), ("s", "a.bed")],
        track_lines={"targets.bed": [bed_line("chr1", 4, 5)]},
        reference_lines={"chr1.fa": ["AACCGGTT"]},
    )


def write_input_batch(spark, batch_id: int, lines: list[tuple], input_dir: str) -> None:
    records = [(10 * batch_id + i, "a.bed", *line) for i, line in enumerate(lines)]
    make_dataframe(spark, TIMED_LINE_SCHEMA, records).coalesce(1).write.parquet(
        input_dir, mode="append"
    )


def uncommit_last_batch(output: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
    for commits_dir in Path(output).glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def run_with_a_crash(spark, study, tmp_path, output):
    def run(job):
        source = Deliveries(str(tmp_path / "arrivals"), files_per_batch=1)
        for batch_id, lines in enumerate(INPUT_BATCHES):
            write_input_batch(spark, batch_id, lines, source.folder)
            if batch_id == 1:
                job(spark, study, output, deliveries=source)
                uncommit_last_batch(output)
        return job(spark, study, output, deliveries=source)

    return run


def test_on_target_records_are_emitted_once(spark, run_with_a_crash, output):
    on_target_df = run_with_a_crash(jobs.stream_intersect_targets)
    assert rows(on_target_df, "start_pos", "end_pos") == [(1, 4), (3, 6)]
    quarantined = rows(spark.read.parquet(f"{output}/quarantine"), "line_id", "reason")
    assert quarantined == [(3, "unreadable"), (11, "too_few_fields")]


def test_sequences_are_emitted_exactly_once(spark, run_with_a_crash, output):
    sequences = rows(
        run_with_a_crash(jobs.stream_extract_sequences), "line_id", "bases"
    )
    assert sequences == [
        *enumerate(["aacc", "tt", "tt"]),
        (10, "aacc"),
        (20, "aacc"),
        (21, "ccgg"),
    ]
    assert rows(spark.read.parquet(f"{output}/quarantine"), "line_id") == [(3,), (11,)]


def test_late_records_update_hourly_window_in_any_time_zone(spark, run_with_a_crash):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert rows(run_with_a_crash(jobs.stream_hourly_yield)) == [
            ("s", NIGHT.replace(minute=0), 2, 8, 1),
            ("s", NOON.replace(minute=0), 3, 10, 1),
        ]


def test_molecule_state_persists_across_batches(run_with_a_crash):
    assert rows(run_with_a_crash(jobs.stream_library_saturation)) == [
        ("a.bed", 6, 3, 1)
    ]


def test_kmer_threshold_applies_to_running_totals_from_text_source(
    spark, study, tmp_path, output
):
    def run(files):
        source = Deliveries(write_text_files(tmp_path / "arrivals", files), "text")
        return rows(
            jobs.stream_kmer_counts(spark, study, output, deliveries=source, k=2)
        )

    assert run({"s 1.fa": [">x", "aaac"], "t+.fa": ["GGGG"]}) == [("t+", "GG", 3)]
    uncommit_last_batch(output)
    assert run({"s 1": ["AA"]}) == [("s 1", "AA", 3), ("t+", "GG", 3)]


def test_sequences_from_text_source_include_file_path_and_line_id(spark, tmp_path):
    input_dir = write_text_files(tmp_path / "arrivals", {"a.bed": [ON, "cut", OFF]})
    path = f"{input_dir}/a.bed"
    study = make_study(spark, [("s", path)], reference_lines={"chr1.fa": ["AACCGGTT"]})
    result_df = jobs.stream_extract_sequences(
        spark, study, deliveries=Deliveries(input_dir, "text")
    )
    assert rows(result_df, "file_path", "line_id", "bases") == [
        (path, 1, "aacc"),
        (path, 3, "tt"),
    ]


def test_multi_file_table_is_streamed_in_place(spark, tmp_path, output):
    for batch_id, lines in enumerate(INPUT_BATCHES):
        write_input_batch(spark, batch_id, lines, f"{tmp_path}/bed_lines.parquet")
    saturation_df = jobs.stream_library_saturation(spark, str(tmp_path), output)
    assert rows(saturation_df) == [("a.bed", 6, 3, 1)]
    assert (
        "backfill" not in list_visible_names(output)
        and len(list_visible_names(f"{output}/commits")) == 3
    )


@pytest.mark.parametrize(
    "job, columns, after_each_file",
    [
        (jobs.stream_kmer_counts, "kmer_count", [[], [(4,)], [(6,)]]),
        (
            jobs.stream_intersect_targets,
            "start_pos",
            [[(1,)], [(1,), (3,)], [(1,), (3,)]],
        ),
        (
            jobs.stream_extract_sequences,
            "end_pos",
            [[(4,)], [(4,), (6,)], [(4,), (4,), (6,)]],
        ),
        (jobs.stream_hourly_yield, "fragment_count", [[(1,)], [(2,)], [(3,)]]),
        (jobs.stream_library_saturation, "singleton_count", [[(1,)], [(2,)], [(1,)]]),
    ],
)
def test_restarts_process_appended_files(
    spark, study, tmp_path, job, columns, after_each_file
):
    incremental_study = replace(study, table_folder=str(tmp_path))
    output = f"{tmp_path}/output"
    for batch_id, (line, expected) in enumerate(
        zip([ON, ALSO_ON, ON], after_each_file)
    ):
        write_input_batch(
            spark, batch_id, [(line, NOON)], f"{tmp_path}/bed_lines.parquet"
        )
        write_input_batch(
            spark, batch_id, [("A" * 7, NOON)], f"{tmp_path}/read_lines.parquet"
        )
        assert rows(job(spark, incremental_study, output), columns) == expected
    first_offset_log = next(Path(output).glob("checkpoints/*/offsets/0")).read_text()
    assert (
        "RocksDBStateStoreProvider" in first_offset_log
        and 'partitions":"8"' in first_offset_log
    )


def test_restart_with_different_input_is_rejected(spark, tmp_path, output):
    def run(*lines, **options):
        study = make_study(spark, bed_lines={"a.bed": lines})
        return rows(jobs.stream_library_saturation(spark, study, output, **options))

    assert run(ON, ON) == run(ON, ON) == [("a.bed", 2, 1, 0)]
    with pytest.raises(ValueError, match="another content"):
        run(ON, OFF)
    with pytest.raises(ValueError, match="another source"):
        run(
            deliveries=Deliveries(
                write_text_files(tmp_path / "new", {"a.bed": [ON]}), "text"
            )
        )


def test_snapshots_supersede_earlier_batches(spark, output, monkeypatch):
    monkeypatch.setattr(current_table, "BATCHES_PER_SNAPSHOT", 2)
    schema = "key string, value int"
    table = current_table.MergeOnReadTable(spark, output, schema, ["key"])
    for batch_id, upserts in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)]]):
        table.update(make_dataframe(spark, schema, upserts), batch_id)
    assert rows(table.rows()) == [("a", 2), ("b", 1), ("c", 3)]
    assert len(table.unused_folders()) == 1
