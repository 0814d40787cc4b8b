"""Tests for the nearest-feature lookup against a brute-force comparison of all pairs."""

import random

import pytest

from strandwork.functions.intervals import MAX_POSITION
from strandwork.operators.nearest import find_nearest_features
from tests.support import make_dataframe, get_physical_plan, rows

SCHEMA = "line_id long, chrom string, start_pos int, end_pos int"


def random_intervals(seed: int, ids: list[int], chroms: list[str]) -> list[tuple]:
    """Generate intervals: dense at low positions so many nest, touch or tie; sparse elsewhere."""
    rng, intervals = random.Random(seed), []
    for line_id in rng.sample(ids, len(ids)):
        start = rng.randrange(1, rng.choice([60, 400, 10**6]))
        length = rng.randrange(rng.choice([2, 8, 40]) if start < 400 else 200_000)
        intervals.append((line_id, rng.choice(chroms), start, start + length))
    return intervals


FEATURE_IDS = [-(2**63), *range(-20, 40), 2**40, 2**63 - 1]
FEATURES = random_intervals(1, FEATURE_IDS, ["a", "A"]) + [
    (100, "ends", MAX_POSITION, MAX_POSITION),
    (101, "ends", 1, 1),
    (102, "ends", 1, 1),
]
INTERVALS = random_intervals(2, list(range(1500)), ["a", "A", "ends", "bare"]) + [
    (-1, "a", 1, MAX_POSITION),
    (-2, "ends", 1, MAX_POSITION),
    (-3, "ends", 2, MAX_POSITION - 1),
    (-4, "bare", 1, MAX_POSITION),
    (-4, "bare", 1, MAX_POSITION),
]


def brute_force_nearest(interval: tuple, features: list[tuple]) -> tuple:
    line_id, chrom, start, end = interval
    candidates = [
        (max(max(start, feature_start) - min(end, feature_end), 0), feature_id)
        for feature_id, feature_chrom, feature_start, feature_end in features
        if feature_chrom == chrom
    ]
    return line_id, *min(candidates, default=(None, None))


@pytest.mark.parametrize("features", [FEATURES, []], ids=["crowded", "no_features"])
def test_each_interval_gets_its_nearest_feature_without_a_shuffle(spark, features):
    nearest_df = find_nearest_features(
        make_dataframe(spark, SCHEMA, INTERVALS),
        make_dataframe(spark, SCHEMA, features),
    )
    assert "hashpartitioning" not in get_physical_plan(nearest_df)
    expected = sorted(brute_force_nearest(interval, features) for interval in INTERVALS)
    assert rows(nearest_df, "line_id", "distance", "feature_id") == expected
