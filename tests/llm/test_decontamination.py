import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandwork.llm import decontamination
from strandwork.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    substring_distance,
)
from tests.llm.corpus_rows import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
)
from tests.support import make_dataframe, get_physical_plan, rows

ITEM_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        previous_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (pattern_token != text_token),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


def test_contamination_matches_brute_force_across_shards(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 700)
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", 16)
    rng = random.Random(0)

    def generate_text(num_words: int) -> str:
        return " ".join(rng.choices(["a", "B", "é,"], k=num_words))

    long_item = random_text(100, "item")
    items = [
        *enumerate([None, "", "a b", long_item, *map(generate_text, range(5, 17))]),
        (3, long_item),
    ]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(num_words) for num_words in range(60))]
    texts += [
        f"{random_text(30, n)} {replace_random_words(long_item, n, n).upper()}"
        for n in (0, 7, 20, 21)
    ]
    texts += [" ".join(long_item.split()[start:]) for start in (20, 21)]

    expected = []
    for doc_id, text in enumerate(texts):
        distances = {
            item_id: distance
            for item_id, item in items
            if len(words(item)) >= 5
            and (distance := reference_edit_distance(words(item), words(text)))
            <= len(words(item)) // 5
        }
        min_distance = min(distances.values(), default=None)
        expected.append(
            (doc_id, bool(distances), len(distances), sorted(distances), min_distance)
        )
    assert [row[-1] for row in expected[-6:]] == [0, 7, 20, None, 20, None]
    contamination_df = find_contamination(
        documents(spark, enumerate(texts)), make_dataframe(spark, ITEM_SCHEMA, items)
    )
    assert rows(contamination_df) == expected


@pytest.mark.parametrize("shard_bytes", [100, decontamination.SHARD_BYTES])
def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(
    spark, without_broadcast, monkeypatch, shard_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    item = random_text(20, "item")
    contaminated_text = f"{random_text(30_000, 1)} {item}"
    docs_df = documents(
        spark,
        [
            (1, contaminated_text),
            *[(1, "clean")] * 2,
            (None, contaminated_text),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, make_dataframe(spark, ITEM_SCHEMA, [(None, item)])
    )
    assert rows(clean_df) == [
        row for row in rows(docs_df) if row[1] != contaminated_text
    ]
    assert rows(
        drop_contaminated(docs_df, make_dataframe(spark, ITEM_SCHEMA, []))
    ) == rows(docs_df)


def test_single_shard_drops_contaminated_rows_without_shuffle_or_join(
    spark, without_broadcast
):
    item = random_text(20, "item")
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{random_text(9, n)} {replace_random_words(item, 4, n)}" for n in range(30)),
    ]
    clean_df = drop_contaminated(
        documents(spark, enumerate(texts)),
        make_dataframe(spark, ITEM_SCHEMA, [(1, item)]),
    )
    assert not re.search("Exchange|Join", get_physical_plan(clean_df))
    assert rows(clean_df, "doc_id", "text") == list(enumerate(EDGE_CASE_TEXTS))


def test_detects_items_with_few_long_words_or_no_spaces(spark):
    # The questions and their edited copies are synthetic.
    items = [
        "Define mitochondrial phosphorylation.",
        "小明有三个苹果，又买了五个，一共有几个？",
        "ひがしのそらにのぼるほしはなんですか",
        "แมวของฉันชอบกินอะไร",
        "Déjà évité, répété?",
    ]
    texts = [
        "First DEFINE mitochondrial, phosphorylation here",
        "题目说小明有三个苹果又买了五个一共有几个请回答",
        "quiz小红有三个苹果，又买了六个，一共有几个end",
        f"では{items[2]}ね",
        f"ถามว่า{items[3]}นะ",
        "define mitochondrial respiration",
        "小明今天去学校，没有买苹果。",
        items[4],
    ]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = make_dataframe(spark, ITEM_SCHEMA, enumerate(items))
    actual = rows(find_contamination(docs_df, benchmark_df))
    expected_matches = [([0], 0), ([1], 0), ([1], 2), ([2], 0), ([3], 0)]
    assert [row[3:] for row in actual] == expected_matches + [([], None)] * 3
    assert rows(drop_contaminated(docs_df, benchmark_df), "doc_id") == [
        (5,),
        (6,),
        (7,),
    ]
    assert rows(drop_contaminated(docs_df, benchmark_df, min_chars=1), "doc_id") == [
        (5,),
        (6,),
    ]
