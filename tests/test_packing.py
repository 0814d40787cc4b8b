"""Tests for packing sequences and counts on the write path. All sequences are synthetic."""

import random

from strandwork.jobs.kmer_counting import count_extracted_kmers, count_sample_kmers
from tests.support import (
    bed_line,
    fasta_lines,
    make_study,
    random_dna,
    rows,
    settings,
    text_kmer_counts,
    list_visible_names,
    written_lines,
)
from tests.test_data_movement import measured


def repeated_kmers(sequences: list[str]) -> list[tuple[str, int]]:
    return sorted(
        entry for entry in text_kmer_counts(sequences, 12).items() if entry[1] > 1
    )


def test_extraction_and_counting_shuffle_fewer_bytes_than_they_write(spark, output):
    genome = random_dna(300_000, "packed")
    starts = random.Random(2).choices(range(len(genome) - 150), k=6000)
    study = make_study(
        spark,
        manifest=[("s", "a.bed")],
        bed_lines={
            "a.bed": [bed_line("chr1", start + 1, start + 150) for start in starts]
        },
        reference_lines={"chr1.fa": fasta_lines("chr1", genome)},
    )
    with measured(spark) as shuffle_metrics:
        actual = rows(count_extracted_kmers(spark, study, output), "kmer", "kmer_count")
    sequences = [genome[start : start + 150] for start in starts]
    count_lines = [f"{kmer}, {count}" for kmer, count in actual]
    assert actual == repeated_kmers(sequences)
    assert written_lines(f"{output}/sequences/s.fa") == [
        bases.lower() for bases in sequences
    ]
    assert written_lines(f"{output}/kmers/s") == count_lines
    assert shuffle_metrics["bytes"] < sum(map(len, sequences + count_lines))


def test_unicode_kmer_counts_stay_sorted_across_batches_and_tasks(
    spark, output, monkeypatch
):
    monkeypatch.setattr("strandwork.sinks.text.LINES_PER_TASK", 200)
    monkeypatch.setattr("strandwork.operators.run_counts.RUNS_AT_ONCE", 2)
    reads = [random_dna(n, n, "ACGT" * 9 + "NÉ ,語😀") for n in range(1, 80)]
    files = {
        "a.fa": reads * 2 + reads[::3],
        "b.fa": reads + reads[::7],
        "none.fa": ["ACGT" * 3],
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        count_sample_kmers(
            spark, make_study(spark, read_lines=files), output, k=12, above=1
        )
    assert (
        list_visible_names(output) == ["a", "b", "none"]
        and len(list_visible_names(f"{output}/a")) > 9
    )
    for name, lines in files.items():
        expected = [f"{kmer}, {count}" for kmer, count in repeated_kmers(lines)]
        assert written_lines(f"{output}/{name.removesuffix('.fa')}") == expected
