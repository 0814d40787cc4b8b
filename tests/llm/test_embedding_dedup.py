from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from strandwork.llm import linking
from strandwork.llm.embedding_dedup import find_near_duplicate_vectors
from strandwork.llm.lattice import LatticeTables, nearest_points, shortest_vectors
from strandwork.llm.sign_sketches import (
    max_hamming_distance,
    compute_sign_sketches,
    sketch_test,
)
from tests.llm.corpus_rows import with_conflicting_columns
from tests.support import connected_components, make_dataframe, rows

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vectors_with_cosine(
    vectors: np.ndarray, cosine: float | np.ndarray, seed: int
) -> np.ndarray:
    """For each unit vector, generate a random unit vector with the given cosine similarity."""
    orthogonal = np.random.default_rng(seed).normal(size=vectors.shape)
    orthogonal = units(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - np.square(cosine)) * orthogonal


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    lattice_points = nearest_points(points)
    assert (
        len(shortest_vectors()) == 240 and (lattice_points.sum(axis=1) % 2 == 0).all()
    )
    assert (lattice_points % 1 == lattice_points[:, :1] % 1).all() and (
        2 * lattice_points % 1 == 0
    ).all()
    assert ((points - lattice_points) @ shortest_vectors().T <= 1 + 1e-12).all()


@pytest.mark.parametrize("size", [10, 10**4, 10**7])
def test_lattice_tables_meet_target_recall_at_threshold_across_sizes(size):
    tables = LatticeTables.plan(size, 0.93, 0.99)
    base_vectors = units(np.random.default_rng(1).normal(size=(1000, 64)))
    cells = tables.cells(base_vectors), tables.cells(
        make_vectors_with_cosine(base_vectors, 0.93, 2)
    )
    assert np.mean([not set(a).isdisjoint(b) for a, b in zip(*cells)]) >= 0.98
    unrelated_pairs = zip(cells[0], np.roll(cells[1], 1, axis=0))
    assert (
        np.mean([not set(a).isdisjoint(b) for a, b in unrelated_pairs])
        <= 30 / size + 0.002
    )


@pytest.mark.parametrize(("cosine", "passing"), [(1.0, 2000), (0.93, 2000), (0.3, 0)])
def test_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs(
    cosine, passing
):
    base_vectors = units(np.random.default_rng(6).normal(size=(2000, 64)))
    sketches = [
        compute_sign_sketches(vectors, seed=0)
        for vectors in (base_vectors, make_vectors_with_cosine(base_vectors, cosine, 7))
    ]
    is_similar = sketch_test(
        pa.chunked_array(sketches), max_hamming_distance(0.93, 1e-5)
    )
    indices = np.arange(2000)[:, None]
    assert is_similar(indices, indices + 2000).sum() == passing


def test_finds_pairs_just_above_threshold_and_none_just_below(spark):
    base_vectors = units(np.random.default_rng(8).normal(size=(2000, 64)))
    paired_vectors = make_vectors_with_cosine(
        base_vectors, np.repeat([[0.9301], [0.9299]], 1000, axis=0), 9
    )
    input_rows = [
        (n, vector, 1)
        for n, vector in enumerate(np.vstack([base_vectors, paired_vectors]).tolist())
    ]
    duplicates_df = find_near_duplicate_vectors(
        make_dataframe(spark, SCHEMA, input_rows)
    ).filter("NOT kept")
    pairs = set(rows(duplicates_df, "component_id", "vec_id"))
    assert pairs <= {(n, n + 2000) for n in range(1000)} and len(pairs) >= 996


def test_links_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 9)
    base_vectors = units(np.random.default_rng(3).normal(size=(80, 24)))
    paired_vectors = make_vectors_with_cosine(
        base_vectors, np.linspace(0.9, 0.99, 80)[:, None], 4
    )
    dense_cluster = make_vectors_with_cosine(base_vectors[[0] * 50], 0.965, 5)
    vectors = np.vstack(
        [base_vectors, 7 * paired_vectors, dense_cluster, base_vectors[[1] * 20]]
    ).astype(np.float32)
    labels = [int(vec_id % 7 == 3) for vec_id in range(len(vectors))]

    cosines = units(vectors.astype(float)) @ units(vectors.astype(float)).T
    pairs = combinations(range(len(vectors)), 2)
    links = [
        (a, b) for a, b in pairs if labels[a] == labels[b] and cosines[a, b] >= 0.93
    ]
    expected = sorted(
        (
            vec_id,
            sum(vec_id in link for link in links),
            min(component),
            vec_id == min(component),
        )
        for component in connected_components(range(len(vectors)), links)
        for vec_id in component
    )
    vectors_df = make_dataframe(
        spark, SCHEMA, zip(range(len(vectors)), vectors.tolist(), labels)
    )
    assert (
        rows(find_near_duplicate_vectors(with_conflicting_columns(vectors_df)))
        == expected
    )


def test_invalid_vectors_have_no_links(spark, without_broadcast):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    unlinked_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unlinked_rows += [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
        (14, [1.0, 0.0, 0.0], 1),
    ]
    linked_rows = [(20, [3e38, 0.0], 1), (20, [3e38, 0.0], 1), (None, [1e-40, 0.0], 1)]
    assert rows(
        find_near_duplicate_vectors(
            make_dataframe(spark, SCHEMA, unlinked_rows + linked_rows)
        )
    ) == [
        (None, 2, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(15)),
        *[(20, 2, 20, True)] * 2,
    ]
