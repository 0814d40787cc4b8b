"""Compare trimming with a pure-Python implementation using synthetic adapters and reads."""

import random

from strandwork.jobs.kmer_counting import count_kmers_in_files
from strandwork.jobs.trimming import trim_fastq_reads
from tests.support import make_study, random_dna, rows, text_kmer_counts, written_lines

ADAPTERS = [random_dna(33, "first"), random_dna(12, "second") + "N"]
ADAPTER_FASTA_LINES = [
    ">adapter_1 x",
    ADAPTERS[0][:20].lower(),
    ";note",
    ADAPTERS[0][20:],
    " >adapter_1",
]
ADAPTER_FASTA_LINES += [
    ADAPTERS[1],
    ">adapter_short",
    "AC",
    ">adapter_empty",
    ">other",
    "A" * 30,
]


def expected_trim_result(bases: str, qualities: str) -> tuple:
    quality_deficits = [20 - (ord(char) - 33) for char in qualities]
    quality_end = max(
        range(len(bases) + 1), key=lambda end: (sum(quality_deficits[end:]), end)
    )

    def is_adapter_start(offset: int) -> bool:
        alignments = (
            list(zip(bases.upper()[offset:quality_end], adapter))
            for adapter in ADAPTERS
        )
        return any(
            len(pairs) >= max(3, 10 * sum(a != b for a, b in pairs))
            for pairs in alignments
        )

    trim_end = next(filter(is_adapter_start, range(quality_end)), quality_end)
    return (
        bases.upper()[:trim_end],
        qualities[:trim_end],
        len(bases) - quality_end,
        quality_end - trim_end,
        trim_end >= 21,
    )


def test_fastq_records_are_trimmed_and_written_as_read_files(spark, tmp_path, output):
    rng, records = random.Random(0), []
    for i in range(200):
        noisy_adapter = "".join(
            base if rng.random() < 0.93 else "n" for base in ADAPTERS[i % 2]
        )
        bases = (random_dna(i % 50, i) + noisy_adapter + "GG")[: rng.randint(1, 80)]
        qualities = "".join(rng.choices(["I5", "456", "#5I"][i % 3], k=len(bases)))
        records.append((bases, qualities))
    lines = [
        line for bases, quals in records for line in ("@read x", bases, "+", quals)
    ]
    files = {"run/s.fa": lines, "t.fa": ["@cut", "ACGT", "+", None]}
    study = make_study(
        spark, read_lines=files, screen_lines={"known.fa": ADAPTER_FASTA_LINES}
    )

    expected = [expected_trim_result(*record) for record in records]
    assert all(
        sum(bool(row[col_idx]) for row in expected) > 30 for col_idx in (2, 3, 4)
    )
    assert [row[2:] for row in rows(trim_fastq_reads(spark, study, output))] == expected
    passing_reads = [row[:2] for row in expected if row[-1]]
    expected_fastq = [
        line
        for bases, quals in passing_reads
        for line in ("@read x", bases, "+", quals)
    ]
    assert written_lines(f"{output}/fastq/run/s.fa") == expected_fastq
    counts_df = count_kmers_in_files(
        spark, f"{output}/reads", "s,t", f"{tmp_path}/counts", 2, 0
    )
    assert dict(rows(counts_df, "kmer", "kmer_count")) == text_kmer_counts(
        next(zip(*passing_reads)), 2
    )
