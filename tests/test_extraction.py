"""Test per-sample sequence extraction from text files against Python string slicing."""

import random
from collections import Counter

import pytest

from strandwork import Study
from strandwork.jobs import extraction
from strandwork.jobs.audits import audit_sample_manifest
from strandwork.jobs.kmer_counting import count_kmers_in_files
from strandwork.jobs.loading import load_reference_rows, store_study
from strandwork.operators.bed import MalformedLineError
from tests.support import (
    bed_line,
    fasta_lines,
    make_study,
    random_dna,
    rows,
    list_visible_names,
    write_text_files,
    written_lines,
)

GENOME = {
    "chr1": random_dna(7000, 1, "ACGTacgtN"),
    "chr10": random_dna(2073, 2),
    "chrY": random_dna(37, 3),
}
BOUNDARY_POSITIONS = [
    -5,
    0,
    1,
    37,
    38,
    50,
    51,
    512,
    513,
    2048,
    2049,
    2073,
    2560,
    2561,
    7000,
    7001,
]
REGIONS = {
    "b.bed": [
        (chrom, a, b)
        for chrom in (*GENOME, "chrM", "CHR1")
        for a in BOUNDARY_POSITIONS
        for b in BOUNDARY_POSITIONS
    ],
    "a.bed": [
        ("chr1", pos, pos + 166)
        for pos in random.Random(4).choices(range(1, 7000), k=99)
    ]
    * 2,
}


def expected_sequences(*file_names: str) -> list[str]:
    regions = [region for name in file_names for region in REGIONS[name]]
    sequences = (
        GENOME.get(chrom, "")[max(a, 1) - 1 : max(b, 0)] for chrom, a, b in regions
    )
    return [bases.lower() for bases in sequences if bases]


@pytest.fixture
def folder(tmp_path) -> str:
    files = {
        f"genome/{name}.fa": fasta_lines("any name", bases)
        for name, bases in GENOME.items()
    }
    files["genome/chrM.fa"] = fasta_lines("chrM", "ACGT" * 30)
    files["a.bed"] = [
        "track name=a",
        *(bed_line(*region, strand="-") for region in REGIONS["a.bed"]),
    ]
    files["b.bed"] = ["\t".join(map(str, region)) for region in REGIONS["b.bed"]]
    manifest_rows = [
        ("both", "b"),
        ("both", "a"),
        ("both", "a"),
        ("one", "b"),
        ("lost", "absent"),
    ]
    files["manifest.csv"] = [
        "sample_uuid,bed_file_path_selected_sample",
        *(f"{sample},{tmp_path}/{name}.bed" for sample, name in manifest_rows),
    ]
    return write_text_files(tmp_path, files)


def extract(spark, folder, output, *samples, **options):
    inputs = f"{folder}/manifest.csv", f"{folder}/genome"
    return extraction.extract_from_files(spark, *inputs, output, *samples, **options)


def test_sequences_are_written_per_sample_in_bed_order(
    spark, folder, output, tiny_splits
):
    extract(spark, folder, output)
    assert list_visible_names(output) == ["uuid=both", "uuid=lost", "uuid=one"]
    assert written_lines(f"{output}/uuid=both") == expected_sequences("a.bed", "b.bed")
    assert written_lines(f"{output}/uuid=one") == expected_sequences("b.bed")
    assert written_lines(f"{output}/_missing_bed_files.txt") == [f"{folder}/absent.bed"]
    quarantined = rows(spark.read.parquet(f"{output}/_quarantine"))
    assert quarantined == [(f"{folder}/a.bed", 1, "track name=a", "comment")]


def test_reads_only_selected_sample_files(spark, folder, output):
    extract(spark, folder, output, "one,unknown", strict=True)
    assert list_visible_names(output) == ["uuid=one"]
    assert written_lines(f"{output}/uuid=one") == expected_sequences("b.bed")
    assert written_lines(f"{output}/_missing_bed_files.txt") == []


def test_extracted_sequences_can_be_counted_as_reads(spark, folder, output):
    extract(spark, folder, output, "one", as_read_files=True)
    counts_df = count_kmers_in_files(spark, output, "one", f"{folder}/counts", 1, 0)
    base_counts = Counter("".join(expected_sequences("b.bed")).upper())
    assert rows(counts_df, "kmer", "kmer_count") == sorted(base_counts.items())


def test_strict_mode_rejects_non_region_line(spark, folder, output):
    with pytest.raises(MalformedLineError, match="a.bed: comment"):
        extract(spark, folder, output, strict=True)


def test_raises_if_output_exists(spark, folder):
    with pytest.raises(FileExistsError):
        extract(spark, folder, folder)


def test_extracts_from_stored_reference_rows(spark, folder, output):
    load_reference_rows(
        spark, Study.from_files(spark, reference=f"{folder}/genome"), output
    )
    assert list_visible_names(output) == [f"chrom={name}" for name in GENOME]
    study = Study.from_files(
        spark, manifest=f"{folder}/manifest.csv", reference_rows=output
    )
    result_df = extraction.extract_sample_sequences(spark, study, samples=["one"])
    assert rows(result_df, "output_line", "bases") == list(
        enumerate(expected_sequences("b.bed"), 1)
    )


def test_delivered_files_are_reconciled_with_the_manifest(spark, folder):
    study = Study.from_files(
        spark, manifest=f"{folder}/manifest.csv", beds=f"{folder}/*.bed"
    )
    statuses = rows(audit_sample_manifest(spark, study), "file_name", "status")
    assert statuses == [("a.bed", "ok"), ("absent.bed", "missing"), ("b.bed", "shared")]


def test_writes_empty_folder_for_sample_without_regions(spark, folder, output):
    extract(spark, folder, output, "lost")
    assert list_visible_names(output) == ["uuid=lost"] and not list_visible_names(
        f"{output}/uuid=lost"
    )
    assert written_lines(f"{output}/_missing_bed_files.txt") == [f"{folder}/absent.bed"]


def test_file_path_filter_is_pushed_down_to_scan(spark, output, written_plans):
    study = make_study(
        spark,
        manifest=[("s", "a.bed", None, "b02"), ("s", "b.bed"), ("t", "c.bed")],
        bed_lines={
            name: [bed_line("chr1", 1, 2)] for name in ("a.bed", "b.bed", "c.bed")
        },
        reference_lines={"chr1.fa": ["ACGT"]},
    )
    store_study(spark, study, output)
    assert (
        rows(extraction.extract_selected_samples(spark, output), "bases")
        == [("ac",)] * 2
    )
    assert any(
        "PushedFilters: [In(file_path, [a.bed,b.bed])" in plan for plan in written_plans
    )
