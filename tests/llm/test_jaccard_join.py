import re
from itertools import combinations

import pytest

from strandwork.llm import chosen_paths, jaccard_join, linking
from strandwork.llm.chosen_paths import RecallModel
from strandwork.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus_rows import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
)
from tests.support import connected_components, rows


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    shingle_sets = list(map(shingles, texts))
    links = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if shingle_sets[a]
        and 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return sorted(
        (
            doc_id,
            min(component),
            sum(doc_id in link for link in links),
            doc_id == min(component),
        )
        for component in connected_components(range(len(texts)), links)
        for doc_id in component
    )


def test_clusters_and_links_match_brute_force_with_forced_splits(spark, monkeypatch):
    monkeypatch.setattr(chosen_paths, "SMALL_BUCKET", 25)
    monkeypatch.setattr(linking, "BLOCK_ROWS", 7)
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_PRODUCT", 100)
    unique_words = [f"w{n}" for n in range(200)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[random_text(80, "copied")] * 40,
        *(
            replace_random_words(random_text(200, "dense"), 1 + n % 3, n)
            for n in range(60)
        ),
        *(f"{random_text(20, 'footer')} {random_text(80, n)}" for n in range(70)),
        *(
            replace_random_words(random_text(100, ("pair", n // 2)), n % 2 * (n % 5), n)
            for n in range(40)
        ),
        # A chain where only adjacent documents match, exactly at the Jaccard threshold.
        *(" ".join(unique_words[start : start + 94]) for start in range(0, 50, 10)),
        *(
            "Few words",
            "few  WORDS",
            "few words more",
            random_text(20_000, 1),
            random_text(19_000, 1),
        ),
    ]
    expected = brute_force_clusters(texts)
    assert len({num_links for _, _, num_links, _ in expected}) > 8
    assert rows(cluster_near_duplicates(documents(spark, enumerate(texts)))) == expected


def test_keeps_one_row_per_cluster_and_preserves_columns(spark, without_broadcast):
    text = random_text(100, 1)
    other_text = random_text(100, 2)
    docs_df = documents(
        spark,
        [
            (5, text, "en", "a"),
            (5, text, "en", "a"),
            (5, replace_random_words(text, 1, 1)),
            (9, text),
        ]
        + [
            (None, text),
            (None, other_text),
            (None, other_text),
            (5, random_text(100, 3)),
            (7, None),
            (8, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = rows(deduplicated_df)
    assert [row[0] for row in actual] == [None, 5, 5, 7, 8] and set(actual) <= set(
        rows(docs_df)
    )


@pytest.mark.parametrize("depth", [1, 4, 12])
def test_adds_runs_until_target_recall_is_met(depth):
    model = RecallModel(0.8, 0.999)
    num_runs = 1 + model.further_runs([depth])
    assert (
        model.missed([depth] * num_runs)
        <= 0.001
        < model.missed([depth] * (num_runs - 1))
    )
    assert model.further_runs([depth] * num_runs) == 0
