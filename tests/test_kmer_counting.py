"""Test per-sample k-mer counting: single runs, resumed runs and incremental upserts."""

from pathlib import Path

import pytest

from strandwork.jobs.kmer_counting import count_kmers_in_files
from strandwork.jobs.kmer_store import KmerCountStore, upsert_kmer_counts
from strandwork.jobs.resumable_counting import resume_kmer_counting
from strandwork.sources.storage import Storage
from tests.support import (
    make_line_table,
    make_study,
    random_dna,
    rows,
    text_kmer_counts,
    list_visible_names,
    write_text_files,
    written_lines,
)

EDGE_CASE_READS = ["acgtACGTn", "AC", "ac", " @x", "IIII, II"]
READS = {
    "s1": [*EDGE_CASE_READS, "A" * 150, "C" * 151, random_dna(900, 1)] * 2,
    "s2": [random_dna(200, 2, "ACGTN"), "é" * 45],
    "s3": [],
}
READ_FILES = {
    f"{sample}.fa": [
        ">AAAA",
        "  >AAAA",
        "@AAAA",
        "+",
        ";AAAA",
        "!AAAA",
        "~AAAA",
        "",
        *reads,
    ]
    for sample, reads in READS.items()
}


def expected_kmer_counts(
    sample: str, k: int, threshold: int, max_length: int = 10**9
) -> list[tuple[str, int]]:
    reads = [read.upper() for read in READS[sample] if len(read) <= max_length]
    return sorted(
        entry for entry in text_kmer_counts(reads, k).items() if entry[1] > threshold
    )


def get_file_mtimes(folder: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize(
    "k, above, short_reads_only", [(4, 1, 0), (21, 0, -3), (40, 1, 0)]
)
def test_counts_are_written_sorted_per_sample(
    spark, tmp_path, output, k, above, short_reads_only
):
    folder = write_text_files(
        tmp_path / "reads", {**READ_FILES, "unlisted.fa": ["AAAAAAAA"]}
    )
    count_kmers_in_files(
        spark, folder, "s1,s2,s3,s1", output, k, above, short_reads_only
    )
    assert list_visible_names(output) == list(READS)
    for sample in READS:
        expected = expected_kmer_counts(
            sample, k, above, 150 if short_reads_only else 10**9
        )
        assert written_lines(f"{output}/{sample}") == [
            f"{kmer}, {n}" for kmer, n in expected
        ]


def test_raises_if_sample_file_is_missing(spark, tmp_path, output):
    folder = write_text_files(tmp_path / "reads", READ_FILES)
    with pytest.raises(FileNotFoundError, match="s4.fa"):
        count_kmers_in_files(spark, folder, "s1,s4", output, 3, 0)


def test_raises_before_writing_if_sample_output_exists(spark, tmp_path, output):
    folder = write_text_files(tmp_path / "reads", READ_FILES)
    Path(output, "s2").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="s2"):
        count_kmers_in_files(spark, folder, "s1,s2", output, 3, 0)
    assert list_visible_names(output) == ["s2"]


def test_resume_skips_completed_samples_and_rewrites_partial_output(spark, output):
    study = make_study(spark, read_lines=READ_FILES)
    expected = [
        (sample, *entry)
        for sample in READS
        for entry in expected_kmer_counts(sample, 5, 1)
    ]
    partial_df = resume_kmer_counting(spark, study, output, stop_after=1)
    assert rows(partial_df) == [row for row in expected if row[0] == "s1"]
    s1_mtimes = get_file_mtimes(f"{output}/s1")
    # Simulate partial output left by an interrupted write.
    write_text_files(
        Path(output), {"s2/part-00000.txt": ["AAAAA, 99"], "s2/old/part-0": ["AA"]}
    )

    assert (
        rows(resume_kmer_counting(spark, study, output, samples_per_wave=1)) == expected
    )
    assert get_file_mtimes(f"{output}/s1") == s1_mtimes
    lines = sum(map(written_lines, sorted(Path(output, "s2").rglob("part-*"))), [])
    assert lines == [f"{kmer}, {n}" for kmer, n in expected_kmer_counts("s2", 5, 1)]
    assert list_visible_names(output) == list(READS)
    all_mtimes = get_file_mtimes(output)
    assert rows(resume_kmer_counting(spark, study, output)) == expected
    assert get_file_mtimes(output) == all_mtimes
    with pytest.raises(ValueError, match="other settings"):
        resume_kmer_counting(spark, study, output, k=6)


def test_upsert_accumulates_counts_and_ignores_replayed_batch(spark, output):
    def upsert_batch(batch_id, files):
        study = make_study(spark, read_lines=files)
        return rows(upsert_kmer_counts(spark, study, output, batch_id, k=2, above=1))

    assert upsert_batch(1, {"a.fa": ["ACC"], "b.fa": ["GGG"]}) == [("b", "GG", 2, 1, 1)]
    expected = [("a", "AC", 2, 1, 2), ("a", "TT", 2, 2, 2), ("b", "GG", 2, 1, 1)]
    for _ in range(2):
        assert upsert_batch(2, {"a.fa": ["ac", "TTT"]}) == expected
    assert upsert_batch(3, {}) == expected
    with pytest.raises(ValueError, match="2-mers"):
        KmerCountStore(spark, output, k=3)


def test_interrupted_merge_preserves_committed_counts(spark, output, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    store = KmerCountStore(spark, output, k=2)
    lines_df = make_line_table(spark, {"a.fa": ["AA"]})
    store.apply(1, lines_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "publish_text", raise_interrupted)
        store.apply(2, lines_df)
    assert rows(store.counts()) == [("a", "AA", 1, 1, 1)]
    assert store.apply(2, lines_df) and rows(store.counts()) == [("a", "AA", 2, 1, 2)]
    assert len(store.unused_folders()) == 2
