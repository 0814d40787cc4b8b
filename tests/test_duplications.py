"""Test maximal exact matches against a brute-force scan of every alignment diagonal."""

from itertools import groupby, product

import pytest

from strandwork.jobs import duplications
from tests.support import fasta_lines, make_study, mirror, random_dna, rows

COPY = random_dna(130, "copy")
ARM = random_dna(60, "arm")
GENOME = {
    "chr1": COPY + "CA" * 40 + "N" + ARM + mirror(ARM) + "g" + mirror(COPY),
    "chr10": "A" * 70
    + COPY[:70]
    + COPY[70].lower()
    + COPY[71:]
    + ARM
    + "C"
    + mirror(ARM),
    "chr2": COPY[10:60] + "N" + COPY[10:59] + "n" + "AT" * 30 + "T" * 55,
    "chrY": "ACG",
}


def naive_matches(min_length: int) -> list[tuple]:
    matches = []
    for (chrom_a, seq_a), (chrom_b, seq_b), strand in product(
        GENOME.items(), GENOME.items(), "+-"
    ):
        target = seq_b if strand == "+" else mirror(seq_b)
        for shift in range(-len(seq_a), len(target)):
            positions = range(max(0, -shift), min(len(seq_a), len(target) - shift))
            for is_match, run in groupby(
                positions, lambda i: seq_a[i] == target[i + shift] in "ACGT"
            ):
                if is_match and len(run := list(run)) >= min_length:
                    start_b = (
                        run[0] + shift + 1
                        if strand == "+"
                        else len(target) - run[-1] - shift
                    )
                    matches.append(
                        (chrom_a, run[0] + 1, chrom_b, start_b, strand, len(run))
                    )
    return sorted(match for match in matches if match[:2] < match[2:4])


@pytest.mark.parametrize("min_length, tile_bases", [(50, 1000), (50, 37), (7, 5)])
def test_duplicated_segments_match_brute_force(
    spark, monkeypatch, min_length, tile_bases
):
    monkeypatch.setattr(duplications, "TILE_BASES", tile_bases)
    files = {
        f"{chrom}.fa": fasta_lines(chrom, bases, 61) for chrom, bases in GENOME.items()
    }
    study = make_study(spark, reference_lines=files | {"chrM.fa": [COPY]})
    segments_df = duplications.find_duplicated_segments(
        spark, study, min_length=min_length
    )
    assert rows(segments_df) == naive_matches(min_length) != []
