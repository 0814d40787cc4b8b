"""Tests for the ML jobs: held-out accuracy, label leakage and model persistence."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from strandwork import Study
from strandwork.models import (
    diagnosis,
    genome_states,
    profile_components,
    tumor_fraction,
)
from strandwork.models.genome_states import learn_genome_states
from strandwork.models.hidden_markov import HiddenMarkovModel, Segments
from strandwork.models.peak_prediction import predict_peaks_from_sequence
from strandwork.models.profile_components import compute_kmer_profile_pca
from strandwork.models.window_clusters import cluster_reference_windows
from tests.support import (
    bed_line,
    canonical_kmers,
    valid_kmers,
    fasta_lines,
    make_study,
    random_dna,
    rows,
)


def area_under_curve(labelled_scores: list[tuple[bool, float]]) -> float:
    labels, scores = map(np.array, zip(*labelled_scores))
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def compute_kmer_profile(bases: str, k: int) -> np.ndarray:
    counts = Counter(valid_kmers(bases, k))
    return (
        np.array([counts["".join(kmer)] for kmer in product("ACGT", repeat=k)])
        / counts.total()
    )


def test_classifier_separates_cases_from_controls(spark, data_folder):
    scored_df = diagnosis.classify_samples_by_kmers(spark, f"{data_folder}/sf0.1")
    labelled_df = scored_df.filter("diagnosis IN ('case', 'control')")
    labelled_scores = rows(
        labelled_df.selectExpr("diagnosis = 'case'", "case_probability")
    )
    assert area_under_curve(labelled_scores) > 0.75


def test_donor_labels_do_not_leak_into_own_scores(spark, output):
    reads = {
        f"s{n}.fa": [random_dna(900, n) + "GATTACA" * 30 * (n % 2)] for n in range(20)
    }

    def score_samples(first_donor_labels: list[str], output=None) -> dict[str, float]:
        labels = first_donor_labels + ["control", "case"] * 9
        manifest = [
            (f"s{n}", None, f"donor{n // 2}", None, labels[n]) for n in range(20)
        ]
        study = make_study(
            spark, manifest, read_lines={**reads, "unclean.fa": ["NN", None]}
        )
        scored_df = diagnosis.classify_samples_by_kmers(spark, study, output)
        return dict(rows(scored_df, "sample_uuid", "case_probability"))

    scores = score_samples(["control", "case"], output)
    flipped = score_samples(["case", "control"])
    assert (
        scores["s0"]
        == flipped["s0"]
        < scores["unclean"]
        < scores["s1"]
        == flipped["s1"]
    )
    assert scores != flipped
    new_reads = {
        "a.fa": [random_dna(900, "a")],
        "b.fa": [random_dna(900, "b") + "GATTACA" * 30],
    }
    new_study = make_study(spark, read_lines=new_reads)
    (_, low), (_, high) = rows(diagnosis.classify_new_samples(spark, new_study, output))
    assert low < 0.5 < high


def test_tumor_fraction_beats_mean_baseline_without_label_leakage(
    spark, data_folder, output
):
    study = Study.of(spark, f"{data_folder}/sf0.01")
    results = rows(tumor_fraction.predict_tumor_fraction(spark, study, output).dropna())
    samples, measured, predicted = map(np.array, zip(*results))
    baseline_mae = np.abs(measured - measured.mean()).mean()
    assert np.abs(predicted - measured).mean() <= 0.7 * baseline_mae
    rescored = dict(
        rows(tumor_fraction.predict_new_tumor_fractions(spark, study, output))
    )
    assert (
        np.abs([rescored[sample] for sample in samples] - measured).mean()
        <= 0.7 * baseline_mae
    )

    label = when(col("sample_uuid") == results[0][0], 0.99).otherwise(
        col("tumor_fraction")
    )
    relabelled_study = Study.from_frames(
        bed_lines=study.table("bed_lines"),
        sample_manifest=study.manifest().withColumn("tumor_fraction", label),
    )
    new_results = rows(
        tumor_fraction.predict_tumor_fraction(spark, relabelled_study).dropna()
    )
    assert new_results[0] == (results[0][0], 0.99, results[0][2])


@pytest.mark.parametrize("sample_count, components", [(1, 0), (3, 2), (70, 3)])
def test_pca_matches_numpy_svd(spark, sample_count, components):
    alphabets = ["ACGT", "AAAACGT", "ACCCGT", "ACGGT"]
    reads = {
        f"{n:02}.fa": [random_dna(2000, n, alphabets[n % 4])]
        for n in range(sample_count)
    }
    study = make_study(spark, read_lines={**reads, "unclean.fa": ["NNNNNN", None]})
    actual = np.array(rows(compute_kmer_profile_pca(spark, study, k=3))).reshape(-1, 4)
    scores, variance_ratios = (
        actual[:, 2:].astype(float).T.reshape(2, sample_count, components)
    )

    profiles = np.array([compute_kmer_profile(bases, 3) for (bases,) in reads.values()])
    u, sigma, _ = np.linalg.svd(profiles - profiles.mean(axis=0), full_matrices=False)
    expected = (u * sigma)[:, :components]
    np.testing.assert_allclose(
        scores, expected * np.sign(scores[0] * expected[0]), atol=1e-7
    )
    np.testing.assert_allclose(
        variance_ratios[0] * (sigma**2).sum(), sigma[:components] ** 2
    )


def test_window_clusters_converge_with_inertia_near_or_below_gc_baseline(spark, output):
    alphabets = ["ACGT", "AACGTT", "ACCGGT", "aaacgt", "ACGTTT", "ACGGGT"]
    windows = [random_dna(1000, n, alphabets[n % 6]) for n in range(60)]
    genome = {"chr1.fa": fasta_lines("chr1", "".join(windows) + "N" * 600 + "A" * 400)}
    study = make_study(spark, reference_lines=genome)
    actual = rows(cluster_reference_windows(spark, study, output))
    _, starts, labels, distances = map(np.array, zip(*actual))
    assert list(starts) == list(range(1, 60_000, 1000))

    profiles = np.array([compute_kmer_profile(window, 3) for window in windows])
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    squared_distances = np.square(profiles[:, None] - centroids).sum(axis=2)
    assignments = np.unique(labels, return_inverse=True)[1]
    np.testing.assert_allclose(
        distances, squared_distances[np.arange(60), assignments], atol=1e-10
    )
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.95
    gc_order = np.argsort([sum(map(window.upper().count, "CG")) for window in windows])
    assert (
        distances.sum()
        <= 1.1 * 12 * profiles[gc_order].reshape(5, 12, 64).var(axis=1).sum()
    )
    saved_centroids = rows(spark.read.parquet(output), "cluster_no", "mean")
    np.testing.assert_allclose(
        [centroid for _, centroid in saved_centroids], centroids, atol=1e-10
    )


def test_peaks_are_predicted_on_held_out_chromosomes(spark, data_folder, output):
    study = Study.of(spark, f"{data_folder}/sf0.1")
    predictions = rows(predict_peaks_from_sequence(spark, study, output))
    assert not {"chr1", "chr3"} & {chrom for chrom, *_ in predictions}
    assert area_under_curve([row[2:] for row in predictions]) >= 0.7

    chrom, start, _, probability = max(predictions, key=lambda row: row[3])
    window = (
        study.genome.tiles(200)
        .filter(f"chrom = '{chrom}' AND tile_start = {start}")
        .first()
    )
    weights = dict(rows(spark.read.parquet(output)))
    logit = sum(
        weights.get(kmer, 0) for kmer in {"", *canonical_kmers(window.bases, 6)}
    )
    assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


def test_held_out_peaks_do_not_leak_into_predictions(spark):
    def make_chromosome(name: str) -> list[str]:
        # The background has no C or G, so it cannot contain parts of the motif by chance.
        suffixes = enumerate(["GATTACAGGC", "N" * 10] * 45)
        windows = (random_dna(190, (name, n), "AT") + suffix for n, suffix in suffixes)
        return fasta_lines(name, "".join(windows) + "ACGT")

    def predict_probabilities(*chroms: str) -> list[tuple]:
        peaks = [
            bed_line(chrom, pos, pos + 9)
            for chrom in chroms
            for pos in range(1, 18_000, 400)
        ]
        study = make_study(
            spark,
            reference_lines={
                f"{name}.fa": make_chromosome(name) for name in ("chr1", "chrX")
            },
            track_lines={"peaks_b.bed": [*peaks, None]},
        )
        return rows(
            predict_peaks_from_sequence(spark, study),
            "window_start",
            "peak_probability",
        )

    predictions = predict_probabilities("chr1")
    assert [probability > 0.5 for _, probability in predictions] == [True, False] * 45
    assert predict_probabilities("chr1", "chrX") == predictions


@pytest.mark.parametrize("shape", [(1, 5), (4, 1), (2, 3)])
def test_hmm_posterior_matches_brute_force_for_any_segmentation(shape):
    transitions = np.array([[0.9, 0.1], [0.4, 0.6]])
    emissions = np.array([[0.2], [0.7]])
    model = HiddenMarkovModel(np.array([0.3, 0.7]), transitions, emissions)
    marks = [1, 0, 0, 1]
    weights = np.zeros((4, 2))
    pair_weights = np.zeros((2, 2))
    for path in product(range(2), repeat=4):
        p_emit = np.where(marks, emissions[path, 0], 1 - emissions[path, 0]).prod()
        p_trans = transitions[path[:-1], path[1:]].prod()
        weights[range(4), path] += model.initial[path[0]] * p_trans * p_emit
        np.add.at(
            pair_weights,
            (path[:-1], path[1:]),
            model.initial[path[0]] * p_trans * p_emit,
        )
    mask = np.arange(np.prod(shape)).reshape(shape) < 4
    segments = Segments(np.resize(marks, (*shape, 1)).astype(bool), mask)
    context = model.surroundings(model.transfers(segments))
    np.testing.assert_allclose(
        model.posterior(segments, context)[mask], weights / weights[0].sum()
    )
    counts = model.expected_counts(segments, context)
    np.testing.assert_allclose(counts[:, :2], pair_weights / weights[0].sum())
    assert counts[:, -1].sum() == pytest.approx(np.log(weights[0].sum()))


def test_genome_states_are_independent_of_segment_length_with_many_tracks(
    spark, monkeypatch
):
    study = make_study(
        spark,
        reference_lines={
            "chr1.fa": fasta_lines("chr1", random_dna(40_000, 3, "ACGTacgt"), 500)
        },
        track_lines={
            f"{n}.bed": [bed_line("chr1", 500 * n + 1, 500 * n + 90)] for n in range(70)
        },
        bed_lines={"a.bed": [bed_line("chr1", n * n, n * n) for n in range(1, 200)]},
    )
    baseline = rows(learn_genome_states(spark, study, states=3))
    monkeypatch.setattr(genome_states, "WINDOWS_PER_STRETCH", 3)
    assert (
        rows(learn_genome_states(spark, study, states=3)) == baseline
        and len(baseline) > 20
    )
    with pytest.raises(RuntimeError, match="not converged"):
        learn_genome_states(spark, study, states=3, max_passes=1)


def test_pca_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(profile_components, "MAX_PASSES", 1)
    study = make_study(
        spark, read_lines={f"{n}.fa": [random_dna(200, n)] for n in range(5)}
    )
    with pytest.raises(RuntimeError, match="not converged"):
        compute_kmer_profile_pca(spark, study)


def test_genome_states_recover_simulated_regions(spark, output):
    bases = (
        random_dna(30_000, 1, "AATTCG") + "N" * 20_000 + random_dna(10_000, 2, "CCGGAT")
    ) * 2
    genes = [
        bed_line("chr1", offset + 1, offset + 10_000) for offset in (50_000, 110_000)
    ]
    study = make_study(
        spark,
        reference_lines={"chr1.fa": fasta_lines("chr1", bases[:-50], 500)},
        track_lines={"genes.bed": genes},
        bed_lines={"a.bed": [None, bed_line("chrM", 1, 9)]},
    )
    states_df = learn_genome_states(spark, study, output, states=3)
    bounds = pairwise([0, 30_000, 50_000, 60_000, 90_000, 110_000, 119_950])
    labels = ["none", "gap", "gc_rich+genes.bed"] * 2
    expected = [(start + 1, end, label) for (start, end), label in zip(bounds, labels)]
    assert rows(states_df, "start_pos", "end_pos", "state_marks") == expected
    assert spark.read.parquet(output).count() == 3
