"""Test contig assembly over multiple pruning passes. All sequences and errors are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from strandwork.jobs.assembly import assemble_contigs
from tests.support import valid_kmers, make_study, mirror, random_dna, rows
from tests.test_assembly import walk_unitigs, inject_sequencing_error
from tests.test_data_movement import measured


def naive_contigs(reads: list[str], k: int, max_nodes: int) -> tuple[list[tuple], int]:
    """Prune tips and bubbles from the full graph on every pass; return contigs and pass count."""
    kmers = [kmer for read in reads for kmer in valid_kmers(read, k)]
    for num_passes in range(len(kmers)):
        unitigs = walk_unitigs(kmers, k, 1)
        support, outgoing, incoming = {}, defaultdict(list), defaultdict(list)
        for _, bases, _, mean_count in unitigs:
            for path in {bases, mirror(bases)}:
                support[path] = mean_count, min(valid_kmers(bases, k))
                outgoing[path[: k - 1]].append(path)
                incoming[path[1 - k :]].append(path)
        short_paths = [path for path in support if len(path) - k < max_nodes]
        tips = {
            path
            for path in short_paths
            if not (incoming[path[: k - 1]] and outgoing[path[1 - k :]])
        }
        pruned_kmers = set()
        for path in short_paths:
            same_start = set(outgoing[path[: k - 1]])
            same_end = set(incoming[path[1 - k :]])
            branches = same_start | same_end if path in tips else same_start & same_end
            if max(map(support.get, branches)) > support[path] or (
                path in tips and branches - tips
            ):
                pruned_kmers.update(valid_kmers(path, k))
        if not pruned_kmers:
            break
        kmers = [kmer for kmer in kmers if kmer not in pruned_kmers]
    return unitigs, num_passes


@pytest.mark.parametrize("paths_per_edit", [0, 4], ids=["edits kept", "edits merged"])
def test_incremental_pruning_matches_full_graph_pruning(
    spark, monkeypatch, paths_per_edit
):
    monkeypatch.setattr(
        "strandwork.operators.graph_edits.PATHS_PER_EDIT", paths_per_edit
    )
    rng = random.Random(0)
    reads = [random_dna(200, "tangle")] * 9
    for _ in range(300):
        read = rng.choice(reads)
        end = rng.randrange(12, len(read) + 1)
        reads.append(
            inject_sequencing_error(read[:end][-20:], rng.randrange(12))
            + random_dna(3, len(reads))
        )
    expected, num_passes = naive_contigs(reads, 9, 18)
    study = make_study(spark, read_lines={"a.fa": reads})
    contigs_df = assemble_contigs(spark, study, k=9, min_count=1, max_artefact_nodes=18)
    assert num_passes >= 3 and rows(contigs_df) == expected


def test_extra_passes_do_not_reshuffle_unaffected_paths(spark):
    sources = [random_dna(300, "trunk"), *(random_dna(40, n) for n in range(3000))]

    def measure_shuffle_bytes(depth: int) -> int:
        branches = (
            [base + random_dna(7, (level, base)) for base in "AC"]
            for level in range(depth)
        )
        tip_reads = [
            inject_sequencing_error(sources[0], 99)[:105] + "".join(path)
            for path in product(*branches)
        ]
        study = make_study(spark, read_lines={"a.fa": (sources + tip_reads) * 3})
        with measured(spark) as metrics:
            actual = rows(assemble_contigs(spark, study), "bases")
        expected = sorted(min(bases, mirror(bases)) for bases in sources)
        assert sorted(min(bases, mirror(bases)) for (bases,) in actual) == expected
        return metrics["bytes"]

    assert measure_shuffle_bytes(2) < 1.1 * measure_shuffle_bytes(0)
