"""Tests for IntervalIndex against a brute-force comparison of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from strandwork.operators.overlaps import IntervalIndex
from tests.support import make_dataframe, rows

INT32_MAX = 2**31 - 1


def random_intervals(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    intervals = [
        ("wide", -INT32_MAX - 1, INT32_MAX),
        ("wide", INT32_MAX, INT32_MAX),
        ("a", 10, 20),
        ("a", 10, 20),
    ]
    for _ in range(count):
        start = rng.randrange(-300, rng.choice([300, 5000, 10**7]))
        length = rng.randrange(-2, rng.choice([3, 30, 30, 300, 3000, 10**5]))
        intervals.append((rng.choice(["a", "A", f"only{seed}"]), start, start + length))
    return [(interval_id, *interval) for interval_id, interval in enumerate(intervals)]


PROBES = random_intervals(1, 400)
INDEXED = random_intervals(2, 40)
EXPECTED_PAIRS = sorted(
    (probe, other)
    for probe, chrom, start, end in PROBES
    for other, other_chrom, other_start, other_end in INDEXED
    if chrom == other_chrom and max(start, other_start) <= min(end, other_end)
)


def make_intervals_df(spark, id_col, records):
    return make_dataframe(
        spark, f"{id_col} int, chrom string, start_pos int, end_pos int", records
    )


@pytest.mark.parametrize("grid_size", [1, 7, 512, 10**12])
def test_returns_each_overlapping_pair_once(spark, grid_size):
    index = IntervalIndex(
        make_intervals_df(spark, "other", INDEXED), grid_size=grid_size
    )
    assert (
        rows(index.pairs(make_intervals_df(spark, "probe", PROBES)), "probe", "other")
        == EXPECTED_PAIRS
    )


@pytest.mark.parametrize("grid_size", [1, 100, 10**6])
def test_outline_separates_matched_and_unmatched_probes(spark, grid_size):
    index = IntervalIndex.outline_of(
        make_intervals_df(spark, "other", INDEXED), grid_size
    )
    probes_df = make_intervals_df(spark, "probe", PROBES)
    matched_ids = {probe for probe, _ in EXPECTED_PAIRS}
    assert rows(index.hits(probes_df)) == [
        row for row in PROBES if row[0] in matched_ids
    ]
    assert rows(index.misses(probes_df)) == [
        row for row in PROBES if row[0] not in matched_ids
    ]


def test_summary_keeps_unmatched_probes(spark, without_broadcast):
    index = IntervalIndex(make_intervals_df(spark, "other", INDEXED))
    summary_df = index.summarize(
        make_intervals_df(spark, "probe", PROBES), F.count("other").alias("found")
    )
    expected = [
        (probe, sum(pair[0] == probe for pair in EXPECTED_PAIRS))
        for probe, *_ in PROBES
    ]
    assert rows(summary_df, "probe", "found") == expected


def test_empty_index_leaves_all_probes_unmatched(spark):
    index = IntervalIndex.outline_of(make_intervals_df(spark, "other", []))
    assert rows(index.misses(make_intervals_df(spark, "probe", PROBES))) == PROBES


def test_grid_size_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        IntervalIndex(make_intervals_df(spark, "other", INDEXED), grid_size=0)
