import numpy as np
import pytest

from strandwork.llm.quality import (
    STATISTICS,
    fit_quality_rules,
    score_quality,
    compute_text_statistics,
)
from strandwork.llm.rule_fitting import fit_rule_ensemble
from tests.llm.corpus_rows import EDGE_CASE_TEXTS, documents, random_text
from tests.support import make_dataframe, rows

LABEL_SCHEMA = "doc_id long, quality int"
# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "## "),
    lambda text: " ".join(text.split()[:2] * 30),
]


def test_text_statistics_for_short_and_null_text(spark):
    input_df = documents(spark, [(1, "Go go go\n#42, long\nGo go go"), (2, None)])
    text_stats, null_stats = sorted(
        compute_text_statistics(input_df, "doc_id").collect()
    )
    expected = {
        "upper_share": 2 / 27,
        "symbol_share": 1 / 27,
        "words": 8,
        "bytes_per_word": 2.5,
        "short_word_share": 6 / 8,
        "distinct_word_share": 4 / 8,
        "top_word_share": 4 / 8,
        "distinct_pair_share": 6 / 8,
        "stutter_share": 2 / 8,
        "distinct_line_share": 2 / 3,
    }
    assert {name: text_stats[name] for name in expected} == pytest.approx(expected)
    assert [null_stats[name] for name in STATISTICS] == [0] * len(STATISTICS)


def test_sparse_rule_ensemble_captures_interaction_and_compiles_to_columns(spark):
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.6) & (features[:, 1] <= 0.4)).astype(float)
    model = fit_rule_ensemble(
        features[:2000], ["a", "b", "c"], labels[:2000], penalty=0.01
    )
    assert 0 < len(model.weights) <= 12 and " and " in str(model)
    held_out_df = make_dataframe(
        spark, "a double, b double, c double", features[2000:].tolist()
    )
    scores = held_out_df.select(model.probability()).toPandas().to_numpy().ravel()
    assert np.mean((scores >= 0.5) == labels[2000:]) >= 0.98


def test_model_trained_on_bounded_sample_classifies_unlabelled_documents(spark):
    texts = [random_text(30 + n % 50, n) for n in range(400)]
    texts = [
        TEXT_CORRUPTIONS[n % 3](text) if n % 4 == 0 else text
        for n, text in enumerate(texts)
    ]
    input_df = documents(spark, enumerate(texts + EDGE_CASE_TEXTS))
    labels = [(n, int(n % 4 > 0)) for n in range(250)] * 2 + [
        (None, 0),
        (300, None),
        (301, 7),
    ]
    model = fit_quality_rules(
        input_df, make_dataframe(spark, LABEL_SCHEMA, labels), max_rows=200
    )
    actual = rows(score_quality(input_df, model))
    assert [predicted for *_, predicted in actual[250:400]] == [
        n % 4 > 0 for n in range(250, 400)
    ]
    assert len(actual) == 400 + len(EDGE_CASE_TEXTS) and all(
        0 < score < 1 for _, score, _ in actual
    )
    reordered_inputs = input_df.repartition(3), make_dataframe(
        spark, LABEL_SCHEMA, labels[::-1]
    )
    assert fit_quality_rules(*reordered_inputs, max_rows=200) == model


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_scores_are_constant_for_empty_or_single_class_labels(spark, labels, score):
    input_df = documents(spark, [(1, "a"), (2, "B"), (2, "B")])
    model = fit_quality_rules(input_df, make_dataframe(spark, LABEL_SCHEMA, labels))
    assert (
        rows(score_quality(input_df, model), "score") == [(pytest.approx(score),)] * 3
    )
