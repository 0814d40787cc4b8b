import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from strandwork.llm import pseudo_likelihood
from strandwork.llm.corpus import is_held_out, read_corpus_table
from strandwork.llm.pseudo_likelihood import score_documents, train_masked_model
from strandwork.llm.window_network import NO_TARGET, NetworkShape, WindowNetwork
from tests.llm.corpus_rows import EDGE_CASE_TEXTS, documents
from tests.support import rows

WORDS = [f"{prefix}{index}" for prefix in ("open", "close") for index in range(10)]


def generate_paired_text(num_pairs: int, seed: object) -> str:
    """Generate synthetic text in which each ``openN`` is followed by the matching ``closeN``."""
    pair_ids = random.Random(str(seed)).choices(range(10), k=num_pairs)
    return " ".join(f"open{pair_id} close{pair_id}" for pair_id in pair_ids)


def word_scores(model, *texts: str) -> list[np.ndarray]:
    scores, offsets = model.word_scores(pa.chunked_array([texts]))
    return np.split(scores, offsets[1:-1])


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *(generate_paired_text(800, n) for n in range(200)),
        None,
        "",
        "rare seldom",
    ]
    train_df = documents(spark, enumerate(texts)).repartition(2)
    return train_masked_model(train_df, vocabulary_size=len(WORDS), portions=2)


def test_gradient_matches_finite_differences():
    shape = NetworkShape(9, 4, 2, 3, 5)
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, shape.size)
    inputs = rng.integers(0, 9, 12)
    targets = np.append(rng.integers(0, 4, 7), NO_TARGET)

    def loss(perturbed: np.ndarray) -> float:
        return (
            -WindowNetwork(shape, perturbed).log_probabilities(inputs, targets).sum()
            / 7
        )

    steps = 0.01 * np.eye(shape.size)
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 0.02 for step in steps
    ]
    gradient = WindowNetwork(shape, weights).gradient(inputs, targets)
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-3)


def test_predictions_use_bidirectional_context(model):
    matched, mismatched = word_scores(
        model,
        *(f"open1 close1 open3 {word} open2 close2" for word in ("close3", "close4")),
    )
    assert (np.exp(matched[2:4]) > 0.8).all() and (np.exp(mismatched[2:4]) < 0.05).all()


def test_probabilities_at_masked_position_sum_to_one(model):
    texts = [f"close1 {word} close3" for word in [*WORDS, "rare", "seldom", "unseen"]]
    assert sum(
        np.exp(scores[1]) for scores in word_scores(model, *texts)
    ) == pytest.approx(1)


def test_scores_are_independent_of_adjacent_texts_and_batch_size(model, monkeypatch):
    (expected,) = word_scores(model, generate_paired_text(30, 1))
    monkeypatch.setattr(pseudo_likelihood, "BATCH_WORDS", 7)
    actual = word_scores(model, "open1", "", generate_paired_text(30, 1), "close2")[2]
    np.testing.assert_allclose(actual, expected, atol=1e-5)


def test_shuffle_preserves_targets_and_context_windows(model):
    def get_examples(stream):
        positions = np.flatnonzero(stream.targets != NO_TARGET)
        return [
            (stream.targets[pos], *stream.inputs[pos - 2 : pos + 3])
            for pos in positions
        ]

    stream = model.vocabulary.encode(
        pa.chunked_array([[generate_paired_text(n, n) for n in range(30)]])
    ).stream
    shuffled = get_examples(stream.shuffled(np.random.default_rng(0)))
    assert shuffled != get_examples(stream) and sorted(shuffled) == sorted(
        get_examples(stream)
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_folder):
    corpus_df = read_corpus_table(spark, str(data_folder / "sf0.01"), "documents")
    trained_model = train_masked_model(corpus_df.filter(~is_held_out()))
    initial_weights = trained_model.shape.initial_weights(
        trained_model.vocabulary.class_shares, 0
    )
    held_out_texts = corpus_df.filter(is_held_out()).toArrow()["text"]
    unigram_scores, _ = replace(trained_model, weights=initial_weights).word_scores(
        held_out_texts
    )
    assert (
        trained_model.word_scores(held_out_texts)[0].mean()
        > unigram_scores.mean() + 0.1
    )


def test_unseen_text_outscores_shuffled_text_and_edge_cases_are_scored(spark, model):
    text = generate_paired_text(20_000, "unseen")
    shuffled_text = " ".join(random.Random(0).sample(text.split(), 40_000))
    input_df = documents(spark, enumerate([text, shuffled_text, *EDGE_CASE_TEXTS]))
    original, shuffled, *edge_cases = rows(score_documents(input_df, model))
    assert (
        original[1] == shuffled[1] == 40_000 and original[4] < 1.3 and shuffled[4] > 20
    )
    assert original[2] == pytest.approx(word_scores(model, text)[0].sum(), rel=1e-4)
    assert [row[1:] for row in edge_cases[:3]] == [(0, 0.0, None, None)] * 3
    assert all(
        word_count > 0 > total_score
        for _, word_count, total_score, *_ in edge_cases[3:]
    )


def test_words_outside_broadcast_vocabulary_are_scored_by_frequency(spark):
    counts = Counter(
        {"the": 40, "of": 30, "tied": 30, "often": 9, "twice": 2, "once": 1}
    )
    corpus_df = documents(spark, [(0, " ".join(counts.elements()))])
    trained_model = train_masked_model(corpus_df, vocabulary_size=2, portions=1)
    word_rows = rows(
        score_documents(documents(spark, enumerate([*counts, "unseen"])), trained_model)
    )
    probabilities = np.exp([row[2] for row in word_rows])
    assert probabilities[3:] / probabilities[-1] == pytest.approx(
        [9, 2, 1, 1], rel=1e-4
    )
    assert probabilities.sum() == pytest.approx(1, rel=1e-4)

    text = "often the twice often unseen once"
    input_rows = [(None, text), (1, None), (1, "the"), (1, text), (1, text), (2, "")]
    (word_score,) = word_scores(trained_model, "the")[0]
    total = word_scores(trained_model, text)[0].sum() + np.log(9 * 2 * 9)
    actual = rows(score_documents(documents(spark, input_rows), trained_model))
    assert [row[:2] for row in actual] == [
        (None, 6),
        (1, 0),
        (1, 1),
        (1, 6),
        (1, 6),
        (2, 0),
    ]
    assert [row[2] for row in actual] == pytest.approx(
        [total, 0, word_score, total, total, 0], 1e-4
    )
