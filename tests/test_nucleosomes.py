"""Tests for nucleosome calling against a naive per-position implementation."""

import random
from itertools import groupby
from statistics import median

import pytest

from strandwork.jobs import nucleosomes
from tests.support import bed_line, fasta_lines, make_study, rows, written_lines

LENGTH = 3000


def naive_nucleosome_calls(fragments: list[tuple[int, int]]) -> list[tuple]:
    size_selected = [
        (start, end) for start, end in fragments if 120 <= end - start + 1 <= 180
    ]
    positions = range(1, LENGTH + 1)
    spanning = {
        p: sum(a <= p - 60 and p + 59 <= b for a, b in size_selected) for p in positions
    }
    overlapping = {
        p: sum(a <= p + 59 and p - 60 <= b for a, b in size_selected) for p in positions
    }
    protection_scores = {
        p: spanning[p] - (overlapping[p] - spanning[p]) for p in positions
    }

    def is_protected(p: int) -> bool:
        window = (
            protection_scores[q]
            for q in range(p - 500, p + 501)
            if q in protection_scores
        )
        return spanning[p] > 0 and protection_scores[p] > median(window)

    calls = []
    for protected, run in groupby(positions, is_protected):
        if protected and 50 <= len(run := list(run)) <= 150:
            summit = max(run, key=protection_scores.get)
            spacing = summit - calls[-1][3] if calls else None
            calls.append(
                ("chr1", run[0], run[-1], summit, protection_scores[summit], spacing)
            )
    return calls


@pytest.mark.parametrize("block_bases", [97, nucleosomes.BLOCK_BASES])
def test_calls_are_independent_of_block_size(spark, output, monkeypatch, block_bases):
    monkeypatch.setattr(nucleosomes, "BLOCK_BASES", block_bases)
    rng = random.Random(0)
    midpoints = rng.choices(range(85, LENGTH + 200, 193), k=150) + [1050] * 60
    flanks = range(59, 96)
    fragments = [
        (max(1, mid - rng.choice(flanks)), mid + rng.choice(flanks))
        for mid in midpoints
    ]
    lines = [
        bed_line(chrom, *fragment)
        for fragment in fragments
        for chrom in ("chr1", "chrM")
    ]
    study = make_study(
        spark,
        bed_lines={"a.bed": [*lines[:100], None], "b.bed": lines[100:]},
        reference_lines={
            "chr1.fa": fasta_lines("x", "N" * LENGTH),
            "chr2.fa": ["ACGT"],
        },
    )
    expected = naive_nucleosome_calls(fragments)
    assert len(expected) > 5
    assert rows(nucleosomes.call_nucleosome_positions(spark, study, output)) == expected
    output_lines = written_lines(f"{output}/nucleosomes.bed")
    assert output_lines == [bed_line(*call[:5], ".") for call in expected]
