"""Tests for the interval jobs on a small study with hand-computed expected rows.

The study covers shared endpoints, adjacent non-overlapping intervals, ties, duplicates, a target
without fragments, a sample without a file, and invalid fragment lines.
"""

import math
import statistics

import pytest

from strandwork.catalog import discover_jobs
from tests.support import bed_line, fasta_lines, make_study, rows

JOBS = discover_jobs()


def chr1(*fields) -> str:
    return bed_line("chr1", *fields)


@pytest.fixture(scope="module")
def study(spark):
    return make_study(
        spark,
        manifest=[
            ("s", "a.bed", "donor", "b02", "case"),
            ("s", "a.bed", "donor", "b01", "case"),
            ("t", "b.bed", "donor", "b01", "control"),
            ("u", "absent.bed", "donor", "b02", "control"),
        ],
        bed_lines={
            "a.bed": [chr1(1, 10), chr1(10, 20), chr1(21, 24, "n", 0, "-"), None],
            "b.bed": [
                *[chr1(1, 10)] * 2,
                chr1(28, 35),
                bed_line("chrM", 1, 4),
                chr1(9, 5),
            ],
        },
        track_lines={
            "targets.bed": [chr1(10, 12, "t1"), chr1(26, 27, "t2")],
            "exclusions.bed": [chr1(11, 11)],
            "genes.bed": [
                chr1(1, 20, "g1"),
                chr1(1, 10, "g2"),
                chr1(25, 27, "g3", 0, "-"),
            ],
        },
        reference_lines={
            "chr1.fa": fasta_lines("x", "ACGTACGTAC" "GGGGGNcccc" "TTTTTTTTTT", 7)
        },
    )


def test_peaks_cluster_transitively_at_half_reciprocal_overlap(spark):
    peaks = {
        "peaks_a.bed": [chr1(1, 10), chr1(11, 20), chr1(17, 26)],
        "peaks_b.bed": [chr1(6, 15), chr1(1, 4), chr1(1, 4)],
    }
    clusters_df = JOBS["cluster_replicate_peaks"](
        spark, make_study(spark, track_lines=peaks)
    )
    expected = [(1, 4, 2, 1), (1, 20, 3, 2), (17, 26, 1, 1)]
    assert (
        rows(clusters_df, "start_pos", "end_pos", "peak_count", "track_count")
        == expected
    )
