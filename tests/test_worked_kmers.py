"""Tests for the read and k-mer jobs on a small study with hand-computed expected rows."""

import pytest

from strandwork.catalog import discover_jobs
from tests.support import bed_line, make_study, rows

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def study(spark):
    """Canonical 3-mers: a has AAA x3, AAC, CCC x2; b has AAA, CCC x2; c has ACG x2; d has none."""
    labels = {"a": "case", "b": "case", "c": "control", "d": "control"}
    return make_study(
        spark,
        manifest=[
            (sample, None, None, None, label) for sample, label in labels.items()
        ],
        read_lines={
            "a.fa": [" >x", "AAAAC", "ttt", "CCCC", None],
            "b.fa": ["GGGGNAAA"],
            "c.fa": ["ACGT"],
            "d.fa": ["@1", "aN", "+", "5I", "@2", "G", "+", "4", "@cut", ""],
        },
        reference_lines={"chr1.fa": [">x", "tt", "TTN", "ACG"], "chr2.fa": ["GTT"]},
        track_lines={
            "peaks_a.bed": [bed_line("chr1", 1, 3), bed_line("chr1", 6, 7)],
            "peaks_b.bed": [bed_line("chr1", 1, 3), bed_line("chr1", 7, 8)],
        },
        screen_lines={
            "known.fa": [">y one", "AAACC", ";note", "c", ">x", "AAACGT", ">empty"]
        },
    )


# Job name -> (options, columns to compare, expected rows in any order).
WORKED_EXAMPLES = {
    "audit_read_files": (
        {},
        "sample_uuid line_kind line_count distinct_lines total_chars max_chars",
        [("a", "header", 1, 1, 3, 3), ("a", "short_read", 3, 3, 12, 5)]
        + [("a", "unreadable", 1, 0, 0, 0), ("b", "short_read", 1, 1, 8, 8)]
        + [("c", "short_read", 1, 1, 4, 4), ("d", "marker", 5, 4, 10, 4)]
        + [("d", "short_read", 2, 2, 3, 2), ("d", "not_dna", 2, 2, 3, 2)]
        + [("d", "blank", 1, 1, 0, 0)],
    ),
    "fastq_cycle_quality": (
        {},
        "cycle base_count mean_quality low_quality_share gc_share unknown_share",
        [(1, 2, 19.5, 0.5, 0.5, 0), (2, 1, 40, 0, 0, 1)],
    ),
    "kmer_spectrum": (
        {"k": 3},
        "sample_uuid multiplicity distinct_kmers kmers_above",
        [("a", 1, 1, 2), ("a", 2, 1, 1), ("a", 3, 1, 0), ("b", 1, 1, 1), ("b", 2, 1, 0)]
        + [("c", 2, 1, 0)],
    ),
    "top_kmers_per_sample": (
        {"k": 3, "top": 3},
        "sample_uuid kmer_rank kmer kmer_count read_count",
        [
            ("a", 1, "AAA", 2, 1),
            ("a", 2, "CCC", 2, 1),
            ("a", 3, "AAC", 1, 1),
            ("b", 1, "GGG", 2, 1),
        ]
        + [("b", 2, "AAA", 1, 1), ("c", 1, "ACG", 1, 1), ("c", 2, "CGT", 1, 1)],
    ),
    "case_control_kmers": (
        {"k": 3, "min_chi_square": 3},
        "kmer case_samples control_samples chi_square enriched_in",
        [
            ("AAA", 2, 0, 3, "case"),
            ("CCC", 2, 0, 3, "case"),
            ("ACG", 0, 1, 3, "control"),
        ],
    ),
    "novel_sample_kmers": (
        {"k": 3},
        "sample_uuid kmer kmer_count sample_count",
        [("a", "CCC", 2, 2), ("b", "CCC", 2, 2)],
    ),
    "screen_contaminant_reads": (
        {"k": 3, "min_hits": 2},
        "sample_uuid contaminant read_count read_share",
        [("a", "y", 1, 1 / 3), ("b", "y", 1, 1), ("c", "x", 1, 1)],
    ),
    "reference_kmer_uniqueness": (
        {"k": 3, "window_size": 3},
        "chrom window_start kmer_count unique_count max_multiplicity",
        [("chr1", 1, 2, 0, 2), ("chr1", 4, 1, 1, 1), ("chr2", 1, 1, 1, 1)],
    ),
    "peak_kmer_enrichment": (
        {"k": 3},
        "kmer inside_count outside_count enrichment",
        [("AAA", 1, 1, 2), ("AAC", 0, 1, 1), ("ACG", 0, 1, 1)],
    ),
}


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_job_output_matches_expected_rows(spark, study, name):
    options, columns, expected = WORKED_EXAMPLES[name]
    actual = rows(JOBS[name](spark, study, **options), *columns.split())
    assert actual == [pytest.approx(row) for row in sorted(expected)]
