"""Test file-based entry points on a non-default Hadoop file system (ViewFs over a local folder)."""

import uuid

import pytest

from strandwork import Study
from strandwork.jobs.extraction import extract_from_files
from strandwork.jobs.intersection import intersect_files
from strandwork.jobs.kmer_counting import count_extracted_kmers, count_kmers_in_files
from tests.support import (
    bed_line,
    rows,
    settings,
    list_visible_names,
    write_text_files,
    written_lines,
)

ON_TARGET = bed_line("chr1", 1, 4)


@pytest.fixture
def remote(spark, tmp_path):
    mount = f"store{uuid.uuid4().hex}"
    root = f"viewfs://{mount}/data"
    manifest = [
        "sample_uuid,bed_file_path_selected_sample",
        f"s,{root}/a b.bed",
        "_no/file,",
        "e,",
    ]
    files = {
        "manifest.csv": manifest,
        "a b.bed": [bed_line("chr1", 6, 8), ON_TARGET],
        "targets.bed": [bed_line("chr1", 4, 5)],
        "genome/chr1.fa": [">x", "AAAAC", "CGT"],
    }
    write_text_files(tmp_path, files)
    with settings(
        spark, {f"fs.viewfs.mounttable.{mount}.link./data": tmp_path.as_uri()}
    ):
        yield root


def test_extraction_then_counting_handles_empty_sample(spark, remote, tmp_path):
    inputs = f"{remote}/manifest.csv", f"{remote}/genome"
    extract_from_files(spark, *inputs, f"{remote}/reads", "s,e", as_read_files=True)
    count_kmers_in_files(spark, f"{remote}/reads", "s,e", f"{remote}/kmers", 3, 0)
    assert written_lines(tmp_path / "reads/s.fa") == ["cgt", "aaaa"]
    assert list_visible_names(tmp_path / "kmers") == ["e", "s"]
    assert written_lines(tmp_path / "kmers/s") == ["AAA, 2", "CGT, 1"]


def test_count_extracted_kmers_writes_sequences_and_counts(spark, remote, tmp_path):
    study = Study.from_files(
        spark, manifest=f"{remote}/manifest.csv", reference=f"{remote}/genome"
    )
    counts_df = count_extracted_kmers(spark, study, f"{remote}/run", k=3)
    assert rows(counts_df) == [("_no/file", "", 0), ("e", "", 0), ("s", "AAA", 2)]
    assert list_visible_names(tmp_path / "run/sequences") == [
        "%5Fno%2Ffile.fa",
        "e.fa",
        "s.fa",
    ]
    assert list_visible_names(tmp_path / "run/kmers") == ["%5Fno%2Ffile", "e", "s"]


def test_intersection(spark, remote, tmp_path):
    intersect_files(
        spark, f"{remote}/a*.bed", f"{remote}/targets.bed", f"{remote}/hits"
    )
    assert written_lines(tmp_path / "hits") == [ON_TARGET]
