"""Test the graph jobs against pure-Python reference traversals."""

import random
from collections import Counter, defaultdict

import pytest

from strandwork.jobs import assembly
from strandwork.operators import components as component_operator
from strandwork.operators import kmer_graph
from tests.support import (
    canonical_kmers,
    valid_kmers,
    connected_components,
    make_dataframe,
    make_study,
    mirror,
    random_dna,
    rows,
    written_lines,
)


def walk_unitigs(reads: list[str], k: int, min_count: int) -> list[tuple]:
    counts = Counter(
        kmer for read in reads for kmer in valid_kmers(f"{read}N{mirror(read)}", k)
    )
    nodes = {kmer for kmer, count in counts.items() if count >= min_count}
    next_node = {}
    for node in nodes:
        successors = {node[1:] + base for base in "ACGT"} & nodes
        if len(successors) == len({base + node[1:] for base in "ACGT"} & nodes) == 1:
            next_node[node] = successors.pop()

    unitigs, unvisited = [], set(nodes)
    for node in [*(nodes - set(next_node.values())), *sorted(nodes)]:
        path = []
        while node in unvisited:
            unvisited.remove(node)
            path.append(node)
            node = next_node.get(node)
        if path and min(path) <= min(map(mirror, path)):
            bases = path[0] + "".join(kmer[-1] for kmer in path[1:])
            unitigs.append(
                (path[0], bases, len(path), sum(map(counts.get, path)) / len(path))
            )
    return sorted(unitigs)


def inject_sequencing_error(bases: str, pos: int) -> str:
    """Simulate a substitution error by complementing the base at ``pos``."""
    return bases[:pos] + mirror(bases[pos]) + bases[pos + 1 :]


@pytest.mark.parametrize("k, paths_per_task", [(5, 250_000), (31, 60)])
def test_unitigs_with_cycles_hairpins_and_branches(
    spark, output, monkeypatch, k, paths_per_task
):
    monkeypatch.setattr(kmer_graph, "PATHS_PER_TASK", paths_per_task)
    source = random_dna(40 * k, 1)
    hairpin_arm = random_dna(40, 2)
    sequences = [
        source,
        inject_sequencing_error(source, 90),
        "A" * 40,
        "AT" * 20,
        random_dna(45, 3) * 3,
    ]
    reads = [
        *sequences,
        hairpin_arm + mirror(hairpin_arm),
        f"{random_dna(35, 4)}n".lower(),
    ] * 3 + [random_dna(50, 5)]
    study = make_study(
        spark, read_lines={"a.fa": [None, *reads[::2]], "b.fa": reads[1::2]}
    )
    expected = walk_unitigs(reads, k, 3)
    assert rows(assembly.assemble_unitigs(spark, study, output, k=k)) == expected
    expected_lines = [
        line for first_kmer, bases, *_ in expected for line in (f">{first_kmer}", bases)
    ]
    assert written_lines(f"{output}/unitigs.fa") == expected_lines


def test_contigs_reconstruct_sequence_despite_bubbles_and_tips(spark, output):
    source = random_dna(900, 6)
    isolated = random_dna(40, 7)
    bubble = inject_sequencing_error(source, 300)[200:400]
    tip = inject_sequencing_error(source, 600)[500:610]
    reads = [source] * 8 + [bubble, mirror(tip), isolated] * 3
    study = make_study(spark, read_lines={"a.fa": reads})
    contigs_df = assembly.assemble_contigs(spark, study, output)
    actual = sorted(min(bases, mirror(bases)) for (bases,) in rows(contigs_df, "bases"))
    assert actual == sorted(min(bases, mirror(bases)) for bases in (source, isolated))
    assert len(written_lines(f"{output}/contigs.fa")) == 4


def test_connected_components_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(component_operator, "EDGES_PER_SHARE", 100)
    ids = random.Random(8).sample(range(-(2**40), 2**40), 700)
    chain = list(zip(ids[:400], ids[1:400]))
    star = [(ids[400], leaf) for leaf in ids[400:650]]
    edges = chain + star + list(zip(ids[650::2], ids[651::2])) * 2
    components = defaultdict(list)
    labels_df = component_operator.connected_components(
        make_dataframe(spark, "a long, b long", edges)
    )
    for vertex, component_id in rows(labels_df):
        components[component_id].append(vertex)
    assert sorted(components.values()) == sorted(
        map(sorted, connected_components(ids, edges))
    )


def test_read_clustering_is_transitive_within_each_sample(spark):
    source = random_dna(3000, 9)
    tiled = [
        source[start : start + 80]
        for start in random.Random(9).choices(range(2900), k=90)
    ]
    reads = [
        *tiled[::2],
        *map(mirror, tiled[1::2]),
        *["G" * 40] * 20,
        "ACGT",
        "N" * 50,
        None,
    ]
    study = make_study(
        spark, read_lines={"a.fa": reads, "b.fa": [source[:1500], *reads[::3]]}
    )

    kmer_index, sample_by_read = defaultdict(list), {}
    for line_id, sample, bases in rows(
        study.reads(), "line_id", "sample_uuid", "bases"
    ):
        for kmer in canonical_kmers(bases, 31):
            kmer_index[sample, kmer].append(line_id)
            sample_by_read[line_id] = sample
    edges = [(ids[0], other_id) for ids in kmer_index.values() for other_id in ids]
    assert rows(assembly.cluster_reads_by_kmers(spark, study)) == sorted(
        (line_id, sample_by_read[line_id], min(cluster), len(cluster))
        for cluster in connected_components(sample_by_read, edges)
        for line_id in cluster
    )
