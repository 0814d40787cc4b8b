"""Test blockwise sweep-line operators against per-position counts, using a block size of 16."""

import random
from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from strandwork.functions.intervals import MAX_POSITION
from strandwork.operators import intervals
from tests.support import connected_components, make_dataframe, rows

_rng = random.Random(3)
SPANS = [(1, 1), (15, 15), (16, 16), (500, 580), (500, 580), (581, 591), (592, 607)] + [
    (start, start + _rng.choice([0, 1, 4, 9, 20]))
    for start in _rng.choices(range(20, 450), k=50)
]
DEPTH = Counter(position for start, end in SPANS for position in range(start, end + 1))
RUNS = [(depth, list(run)) for depth, run in groupby(range(1, 608), DEPTH.__getitem__)]


@pytest.fixture
def spans(spark, monkeypatch):
    monkeypatch.setattr(intervals, "BLOCK_BITS", 4)
    records = [(line_id, "c", *span, 1) for line_id, span in enumerate(SPANS)]
    return make_dataframe(
        spark, "line_id long, chrom string, start_pos int, end_pos int, n int", records
    )


@pytest.mark.parametrize("touching", [False, True])
def test_merged_intervals_match_connected_components(spans, touching):
    edges = [
        (a, b)
        for (a, span_a), (b, span_b) in combinations(enumerate(SPANS), 2)
        if max(span_a[0], span_b[0]) <= min(span_a[1], span_b[1]) + touching
    ]
    expected = sorted(
        (
            min(SPANS[i][0] for i in component),
            max(SPANS[i][1] for i in component),
            len(component),
        )
        for component in connected_components(range(len(SPANS)), edges)
    )
    merged_df = intervals.merge_intervals(spans, ["chrom"], touching, n=F.sum)
    assert rows(merged_df, "start_pos", "end_pos", "n") == expected


def test_depth_runs_are_maximal(spans):
    actual = rows(
        intervals.depth_runs(spans, ["chrom"]), "start_pos", "end_pos", "depth"
    )
    assert actual == [(run[0], run[-1], depth) for depth, run in RUNS if depth]


def test_disjoint_intervals_cover_each_position_once(spans):
    actual = rows(
        intervals.disjoint_intervals(spans, ["chrom"]), "start_pos", "end_pos"
    )
    assert [pos for start, end in actual for pos in range(start, end + 1)] == sorted(
        DEPTH
    )


def test_gaps_include_flanking_line_ids(spans):
    def find_first_line_id(endpoint: int, position: int) -> int | None:
        return next(
            (
                line_id
                for line_id, span in enumerate(SPANS)
                if span[endpoint] == position
            ),
            None,
        )

    gaps = [(run[0], run[-1]) for depth, run in RUNS if not depth] + [
        (608, MAX_POSITION)
    ]
    expected = [
        ("c", a, b, find_first_line_id(1, a - 1), find_first_line_id(0, b + 1))
        for a, b in gaps
    ]
    assert rows(intervals.find_gaps(spans, spans)) == expected
