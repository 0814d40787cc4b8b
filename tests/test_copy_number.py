"""Test segmentation against an exact recursive reference and GC fitting against NumPy's lstsq."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from strandwork.jobs import copy_number
from tests.support import bed_line, fasta_lines, make_study, random_dna, rows


def make_study_from_counts(spark, counts_by_sample: dict[str, Counter], **tables):
    """Build a study from per-sample fragment counts keyed by (chrom, window index)."""
    files = {
        sample: [
            bed_line(chrom, 1000 * n + 999, 1000 * n + 1002)
            for chrom, n in counts.elements()
        ]
        for sample, counts in counts_by_sample.items()
    }
    files["without"] = [None, bed_line("chr1", 0, 5)]
    return make_study(
        spark, [(name, name) for name in files], bed_lines=files, **tables
    )


def split(windows: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    def chi_squared(split_index: int) -> Fraction:
        sides = windows[:split_index], windows[split_index:]
        a, b, c, d = (
            sum(window[i] for window in side) for side in sides for i in (1, 2)
        )
        denominator = (a + b) * (c + d) * (a + c) * (b + d)
        return Fraction((a + b + c + d) * (a * d - b * c) ** 2, denominator or 1)

    best = max(range(1, len(windows)), key=chi_squared, default=0)
    return (
        split(windows[:best]) + split(windows[best:])
        if chi_squared(best) > 15
        else [windows]
    )


def test_segments_match_recursive_binary_segmentation(spark):
    rng = random.Random(1)
    counts_by_sample = {
        sample: Counter(
            {("chr1", n): rng.randrange(count_limit(n)) for n in range(60) if n != 30}
        )
        for sample, count_limit in (
            ("flat", lambda n: 12),
            ("gain", lambda n: 60 if 20 <= n < 35 else 12),
            ("loss", lambda n: 2 if n > 40 else 25),
        )
    }
    counts_by_sample["flat"].update({("tie", 0): 40, ("tie", 2): 40, ("alone", 7): 3})
    counts_by_sample["gain"].update({("tie", 1): 40})
    pooled = sum(counts_by_sample.values(), Counter())

    expected = []
    for sample, counts in counts_by_sample.items():
        for chrom in ("alone", "chr1", "tie"):
            windows = [
                (w[1], counts[w], pooled[w] - counts[w])
                for w in sorted(pooled)
                if w[0] == chrom
            ]
            for indices, observed, background in (
                zip(*segment) for segment in split(windows)
            ):
                bounds = 1000 * indices[0] + 1, 1000 * indices[-1] + 1000
                expected.append(
                    (
                        sample,
                        chrom,
                        *bounds,
                        len(indices),
                        sum(observed),
                        sum(background),
                    )
                )
    assert (
        rows(
            copy_number.segment_copy_number(
                spark, make_study_from_counts(spark, counts_by_sample)
            )
        )
        == expected
    )


@pytest.mark.parametrize("distinct_windows", [1, 2, 12])
def test_gc_fit_matches_least_squares_even_when_rank_deficient(
    spark, output, distinct_windows
):
    sequences = [
        random_dna(1000, n, "ATat" + "Cg" * n) for n in range(distinct_windows)
    ]
    windows = sequences * (12 // distinct_windows)
    genome = {"chr1.fa": fasta_lines("chr1", "".join(windows) + "A" * 899 + "N" * 101)}
    rng = random.Random(2)
    counts_by_sample = {
        "a": Counter({("chr1", n): rng.randrange(9) for n in range(13)})
    }
    counts_by_sample["off the genome"] = Counter({("chrM", 0): 1})
    study = make_study_from_counts(spark, counts_by_sample, reference_lines=genome)
    actual = rows(copy_number.fit_gc_bias(spark, study, output))

    gc = np.array(
        [(window.count("C") + window.count("g")) / 1000 for window in windows]
    )
    design = np.vander(gc, 3, increasing=True)
    coefficients = {
        sample: values for sample, *values in rows(spark.read.parquet(output))
    }
    for sample, counts in counts_by_sample.items():
        observed = np.array([counts["chr1", n] for n in range(12)])
        bias = np.exp(design @ np.linalg.lstsq(design, np.log1p(observed))[0])
        expected = np.column_stack([gc, observed, bias, (1 + observed) / bias])
        np.testing.assert_allclose(
            [row[3:] for row in actual if row[0] == sample], expected
        )
        np.testing.assert_allclose(np.exp(design @ coefficients[sample]), bias)
