import gzip

import pytest

from strandwork import Study
from strandwork.jobs.loading import store_study
from strandwork.sources.manifest import read_manifest
from strandwork.sources.storage import Storage
from strandwork.sources.text import LINE_IDS_PER_FILE, find_files, read_lines
from tests.support import rows, write_text_files


def numbered_lines(lines_df):
    return [
        (path, line_id % LINE_IDS_PER_FILE, text)
        for path, line_id, text in rows(lines_df, "file_path", "line_id", "line_text")
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, tiny_splits):
    files = {
        name: ["" if number % 50 == 0 else f"{name} {number}" for number in range(400)]
        for name in ("a b%20.txt", "b[1]{x}*.txt", "c+#?.txt")
    }
    folder = write_text_files(tmp_path, files)
    assert numbered_lines(read_lines(spark, find_files(spark, folder))) == [
        (f"{folder}/{name}", line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def test_reads_gzip_files_part_files_and_mixed_line_endings(spark, tmp_path):
    write_text_files(
        tmp_path, {"parts/part-00000": "ab", "parts/part-00001": "c", "empty": ""}
    )
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"a\r\nb\rc"))
    assert numbered_lines(
        read_lines(spark, find_files(spark, f"{tmp_path}/*") * 2)
    ) == [
        (f"{tmp_path}/{name}", line_no, text)
        for name in ("packed.gz", "parts")
        for line_no, text in enumerate("abc", 1)
    ]


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing"):
        find_files(spark, f"{tmp_path}/nothing*")


@pytest.mark.parametrize("name", ["_a.bed", ".a.bed"])
def test_explicit_path_to_hidden_file_is_rejected(spark, tmp_path, name):
    folder = write_text_files(tmp_path, {name: ["x"], "b.bed": ["y"]})
    assert rows(
        Study.from_files(spark, beds=folder).table("bed_lines"), "line_text"
    ) == [("y",)]
    with pytest.raises(ValueError, match=name):
        Study.from_files(spark, beds=f"{folder}/{name}").table("bed_lines")


def test_s3_urls_resolve_to_s3a_connector(spark):
    assert (
        Storage(spark).resolve("s3://bucket.example/a.bed")
        == "s3a://bucket.example/a.bed"
    )


def test_manifest_columns_are_matched_by_header_name(spark, tmp_path):
    lines = [
        "remark,bed_file_path_selected_sample,tumor_fraction,sample_uuid",
        '"said ""fine"",\nthen left","/a,b.bed",0.25,s1',
        ',"",unknown,007',
    ]
    folder = write_text_files(tmp_path, {"manifest.csv": lines})
    assert rows(read_manifest(spark, f"{folder}/manifest.csv")) == [
        ("007", None, None, None, None, None),
        ("s1", "/a,b.bed", None, None, None, 0.25),
    ]


def test_manifest_missing_required_column_raises(spark, tmp_path):
    folder = write_text_files(
        tmp_path, {"manifest.csv": ["sample_uuid,path", "s1,/a.bed"]}
    )
    with pytest.raises(ValueError, match="bed_file_path_selected_sample"):
        read_manifest(spark, f"{folder}/manifest.csv")


def test_stored_study_round_trips_source_lines(spark, tmp_path, output):
    reads_dir = write_text_files(
        tmp_path / "reads", {"s1.fa": [">r", "ACGT"], "s2.fa": ["TT"]}
    )
    study = Study.from_files(spark, reads=reads_dir)
    assert rows(store_study(spark, study, output)) == [("read_lines", 3)]
    expected = rows(
        study.table("read_lines"), "line_id", "file_path", "line_text", "written_at"
    )
    assert rows(Study.of(spark, output).table("read_lines")) == expected


def test_missing_input_error_names_required_table(spark):
    with pytest.raises(ValueError, match="needs bed_lines"):
        Study.from_files(spark).fragments()


def test_misnamed_track_file_raises_instead_of_returning_empty_track(spark, tmp_path):
    study = Study.from_files(
        spark, tracks=write_text_files(tmp_path, {"panel.bed": ["x"]})
    )
    with pytest.raises(FileNotFoundError, match="targets.bed"):
        study.features("targets.bed")
