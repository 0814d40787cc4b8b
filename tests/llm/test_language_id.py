import random
import string

import numpy as np
import pytest

from strandwork.llm import language_id
from tests.llm.corpus_rows import EDGE_CASE_TEXTS, documents, random_text
from tests.support import get_physical_plan, rows

LANGUAGES = ["de", "en", "es"]


@pytest.fixture(scope="module")
def profiles(spark):
    training_rows = [
        (n, random_text(80, n, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(30)
    ]
    invalid_rows = [
        (None, random_text(80, 1, "ru"), None),
        (None, None, "fr"),
        (None, "12", "fr"),
    ]
    return language_id.learn_profiles(documents(spark, training_rows + invalid_rows))


def test_permuted_trigrams_have_nearly_orthogonal_vectors():
    packed_trigrams = [
        a << 42 | b << 21 | c for a, b, c in (b"abc", b"cba", b"abd", b"aab", b"baa")
    ]
    vectors = language_id.trigram_vectors(np.array(packed_trigrams), 4096)
    np.testing.assert_allclose(vectors @ vectors.T / 4096, np.eye(5), atol=0.06)


def test_identifies_language_of_unseen_texts_regardless_of_label(spark, profiles):
    unseen_rows = [
        (n, random_text(4 + n, ("new", n), LANGUAGES[n % 3]).title(), "xx")
        for n in range(150)
    ]
    predictions = rows(
        language_id.identify_languages(documents(spark, unseen_rows), profiles)
    )
    assert profiles.languages == LANGUAGES
    assert [lang for _, lang, *_ in predictions] == LANGUAGES * 50
    assert all(
        profiles.noise_level < score <= 1 and fit > 0.6
        for *_, score, fit in predictions
    )


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    predictions = rows(
        language_id.identify_languages(
            documents(spark, enumerate(EDGE_CASE_TEXTS)), profiles
        )
    )
    assert [row[1:] for row in predictions[:4]] == [("und", 0, 0)] * 4
    assert all(
        lang in LANGUAGES and 0 <= score <= 1 for _, lang, score, _ in predictions[4:]
    )


def test_filter_rejects_unknown_scripts_and_gibberish_and_preserves_columns(
    spark, profiles
):
    valid_rows = [
        (1, random_text(20_000, "long")),
        (None, random_text(9, 1, "es")),
        (None, random_text(9, 1, "es")),
    ]
    gibberish = "".join(
        random.Random(0).choices(string.ascii_lowercase + "    ", k=2000)
    )
    invalid_texts = [random_text(300, 1, "ru"), gibberish, "the " * 500, None, "7 + 7"]
    filtered_df = language_id.filter_known_languages(
        documents(spark, [*valid_rows, *enumerate(invalid_texts)]), profiles
    )
    assert get_physical_plan(filtered_df).count("predict(") == 1
    assert rows(filtered_df) == rows(documents(spark, valid_rows))


def test_empty_profiles_predict_undetermined_and_drop_only_texts_without_letters(spark):
    docs_df = documents(spark, [(1, "words"), (2, "12")])
    empty_profiles = language_id.learn_profiles(docs_df)
    assert (
        rows(language_id.identify_languages(docs_df, empty_profiles), "lang_pred")
        == [("und",)] * 2
    )
    assert rows(
        language_id.filter_known_languages(docs_df, empty_profiles), "doc_id"
    ) == [(1,)]


def test_noise_threshold_applies_only_to_texts_long_enough_to_exceed_it(spark):
    # A synthetic language with so many trigrams that a single word carries little signal.
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abcdefghijkl", k=rng.randint(1, 8))) for _ in range(9000)
    ]
    learned_profiles = language_id.learn_profiles(
        documents(spark, [(0, " ".join(words), "xx")])
    )
    short_docs_df = documents(
        spark, enumerate(f"{word.title()}." for word in words[:60])
    )
    predictions = rows(language_id.identify_languages(short_docs_df, learned_profiles))
    good_fit_scores = {
        doc_id: score
        for doc_id, _, score, fit in predictions
        if fit >= language_id.MIN_FIT
    }
    assert min(good_fit_scores.values()) < learned_profiles.noise_level
    filtered_df = language_id.filter_known_languages(short_docs_df, learned_profiles)
    assert rows(filtered_df, "doc_id") == [(doc_id,) for doc_id in good_fit_scores]

    unknown_lang_texts = [
        random_text(300, 1, "ru"),
        *(random_text(1, n, "ru") for n in range(100)),
    ]
    unknown_lang_df = documents(spark, enumerate([*unknown_lang_texts, "12", None]))
    assert not rows(
        language_id.filter_known_languages(unknown_lang_df, learned_profiles, min_fit=0)
    )
