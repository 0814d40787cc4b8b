"""Test sketches and random sampling against exact results, within their stated error bounds."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from strandwork.jobs import (
    fragments,
    kmer_sketches,
    kmer_statistics,
    read_screening,
    tracks,
)
from strandwork.operators import similarity
from strandwork.plans.joins import BROADCAST_SETTING
from tests.support import (
    bed_line,
    canonical_kmers,
    valid_kmers,
    fasta_lines,
    make_study,
    mirror,
    random_dna,
    rows,
    settings,
    written_lines,
)

SOURCE = random_dna(40_000, 1)
READS = {
    "apart": [random_dna(9000, 2), "G" * 300, "CAT" * 40],
    "half": [SOURCE[:20_000].lower(), SOURCE[:100], "N" * 40],
    "mirrored": [mirror(SOURCE)] * 2,
    "tiny": [SOURCE[:22], "ACGT"],
    "whole": [SOURCE],
}


def count_sample_kmers(sample: str, k: int) -> Counter:
    return Counter(kmer for read in READS[sample] for kmer in canonical_kmers(read, k))


@pytest.fixture(scope="module")
def study(spark):
    files = {
        f"/in/{sample}.fa": [">name", None, *reads] for sample, reads in READS.items()
    }
    return make_study(spark, read_lines={**files, "/in/none.fa": ["IIII"]})


def test_approx_distinct_kmers_within_tolerance(spark, study):
    actual = {
        row[:2]: row[2:]
        for row in rows(kmer_sketches.approx_distinct_kmers(spark, study))
    }
    exact = {
        (sample, k): count_sample_kmers(sample, k)
        for sample in READS
        for k in (15, 21, 31)
    }
    assert actual == {
        key: (counts.total(), pytest.approx(len(counts), rel=0.05))
        for key, counts in exact.items()
        if counts
    }


def test_approx_frequent_kmers_match_exact_counts(spark, study):
    reads = [read for sample_reads in READS.values() for read in sample_reads]
    counts = Counter(kmer for read in reads for kmer in valid_kmers(read, 21))
    total = counts.total()
    expected = sorted(
        (kmer, n, total) for kmer, n in counts.items() if n * 20_000 >= total
    )
    assert (
        expected and rows(kmer_sketches.approx_frequent_kmers(spark, study)) == expected
    )


def test_estimates_jaccard_similarity_from_stored_sketches(spark, study, output):
    actual = rows(kmer_sketches.approx_sample_similarity(spark, study, output))
    kmer_sets = {sample: set(count_sample_kmers(sample, 21)) for sample in READS}
    assert [row[:2] for row in actual] == list(combinations(READS, 2))
    for a, b, estimate in actual:
        exact = len(kmer_sets[a] & kmer_sets[b]) / len(kmer_sets[a] | kmer_sets[b])
        assert estimate == (
            exact if exact in (0, 1) else pytest.approx(exact, abs=0.05)
        )
    sketches_df = spark.read.parquet(output)
    assert max(len(sketch) for (sketch,) in rows(sketches_df, "sketch")) < 40_000
    assert rows(kmer_sketches.compare_sketches(sketches_df)) == actual


def test_exact_distances_across_multiple_panels(spark, study, monkeypatch):
    monkeypatch.setattr(similarity, "SAMPLES_PER_PANEL", 2)
    expected = []
    for (a, counts_a), (b, counts_b) in combinations(
        ((s, count_sample_kmers(s, 21)) for s in READS), 2
    ):
        shared = counts_a & counts_b
        combined = counts_a + counts_b
        distance = pytest.approx(1 - 2 * shared.total() / combined.total())
        expected.append((a, b, len(shared), len(shared) / len(combined), distance))
    assert rows(kmer_statistics.sample_kmer_distances(spark, study)) == expected


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_host_filter_has_no_false_negatives(spark, output, broadcast_bytes):
    genome = SOURCE[:6000]
    reads = [
        genome[17 * n :][: n % 100] + random_dna(100 - n % 100, f"f{n}")
        for n in range(300)
    ]
    study = make_study(
        spark,
        reference_lines={"chr1.fa": fasta_lines("chr1", genome.lower())},
        read_lines={
            "s.fa": [*reads, mirror(genome[900:3100]), "N" * 30, genome[:24], None]
        },
    )
    with settings(spark, {BROADCAST_SETTING: broadcast_bytes}):
        classified_df = read_screening.approx_host_read_filter(spark, study, output)
    actual = dict(rows(classified_df, "line_id", "is_host"))

    host_kmers = set(canonical_kmers(genome, 25))
    sequences = dict(rows(study.reads(), "line_id", "bases"))
    hits = {
        line: [kmer in host_kmers for kmer in canonical_kmers(sequences[line], 25)]
        for line in sequences
    }
    expected = {
        line: 2 * sum(flags) >= len(flags) for line, flags in hits.items() if flags
    }
    non_host_lines = [line for line in expected if not expected[line]]
    assert actual.keys() == expected.keys() and all(
        actual[line] for line in expected if expected[line]
    )
    assert sum(actual[line] for line in non_host_lines) <= math.ceil(
        len(non_host_lines) / 100
    )
    assert written_lines(f"{output}/s.fa")[1::2] == [
        sequences[x] for x in sequences if not actual.get(x)
    ]


def test_host_filter_false_positives_match_with_and_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("strandwork.operators.bloom.BITS_PER_CODE", 3)
    study = make_study(
        spark,
        reference_lines={"chr1.fa": fasta_lines("chr1", SOURCE[:6000])},
        read_lines={"s.fa": [random_dna(26, f"foreign{n}") for n in range(100)]},
    )
    broadcast_rows = rows(read_screening.approx_host_read_filter(spark, study))
    assert 0 < sum(is_host for *_, is_host in broadcast_rows) < 100
    with settings(spark, {BROADCAST_SETTING: -1}):
        assert (
            rows(read_screening.approx_host_read_filter(spark, study)) == broadcast_rows
        )


def test_approx_length_quantiles_within_rank_error(spark):
    lengths = {"chr1": random.Random(3).choices(range(1, 900), k=5000), "odd": [7]}
    lines = [bed_line(chrom, 5, 4 + n) for chrom in lengths for n in lengths[chrom]]
    study = make_study(
        spark, [("s", "a")], bed_lines={"a": [*lines, None, bed_line("x", 9, 1)]}
    )
    actual = rows(fragments.approx_length_quantiles(spark, study))
    assert [row[1:3] for row in actual] == [
        (c, p) for c in lengths for p in (5, 25, 50, 75, 95)
    ]
    for _, chrom, percentile, estimate, count in actual:
        assert count == len(lengths[chrom]) and estimate in lengths[chrom]
        assert (
            100 * sum(n <= estimate for n in lengths[chrom]) >= (percentile - 1) * count
        )
        assert (
            100 * sum(n < estimate for n in lengths[chrom]) <= (percentile + 1) * count
        )


def test_downsampling_is_exact_uniform_and_deterministic(spark, output, monkeypatch):
    files = {
        "large": [bed_line("chr1", start, start + 9) for start in range(1, 4001)],
        "small": [*[bed_line("chr1", 1, 9)] * 800, None],
    }
    manifest = [("large", "large"), ("small", "small"), ("none", "x")]
    study = make_study(spark, manifest, bed_lines=files)
    sampled_rows = rows(fragments.downsample_fragments(spark, study, output))
    assert Counter(row[0] for row in set(sampled_rows)) == {"large": 800, "small": 800}
    starts = [start for sample, _, _, start, _ in sampled_rows if sample == "large"]
    assert all(
        abs(n - 200) < 60
        for n in Counter((start - 1) // 1000 for start in starts).values()
    )
    assert written_lines(f"{output}/large.bed") == [
        files["large"][start - 1] for start in starts
    ]

    monkeypatch.setattr(fragments, "MAX_DRAW_BUCKET_BITS", 1)
    assert rows(fragments.downsample_fragments(spark, study)) == sampled_rows
    assert rows(fragments.downsample_fragments(spark, study, seed=1)) != sampled_rows


def test_shuffled_overlap_distinguishes_enriched_from_depleted_tracks(spark):
    study = make_study(
        spark,
        reference_lines={"chr1.fa": fasta_lines("chr1", "A" * 1000)},
        track_lines={
            "genes.bed": [bed_line("chr1", 1, 300), bed_line("chr1", 200, 400)],
            "inside.bed": [
                *[bed_line("chr1", 10, 19)] * 100,
                bed_line("chr1", 9, 1001),
                None,
            ],
            "outside.bed": [
                bed_line("chr1", 400, 409),
                *[bed_line("chr1", 700, 709)] * 99,
            ],
            "unplaced.bed": [bed_line("chr2", 1, 9)],
        },
    )
    expected_hits = pytest.approx(100 * 400 / 991, abs=2.5)
    assert rows(tracks.shuffled_overlap_enrichment(spark, study)) == [
        ("inside.bed", 100, 100, expected_hits, 1 / 101),
        ("outside.bed", 100, 1, expected_hits, 1.0),
    ]
