from collections import Counter
from fractions import Fraction

from strandwork.llm.mixing import (
    SourceMix,
    make_cyclic_weights,
    allocate_source_budgets,
)
from strandwork.llm.queries import standard_mix
from tests.llm.corpus_rows import EDGE_CASE_TEXTS, documents, random_text
from tests.support import rows

SOURCES = ["hot"] * 6 + ["B", "a", "é", None]
ROWS = [
    (n, f" {random_text(1 + n % 40, n)}\n", None, SOURCES[n % 10]) for n in range(400)
]
ROWS += [(400 + n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
ROWS += [(500, "", None, "nil")]


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last():
    weights = make_cyclic_weights([5, 2, 1])([None, "é", "a", "B", "😀", "\uffff"])
    assert weights == {"B": 5, "a": 2, "é": 1, "\uffff": 5, "😀": 2, None: 1}


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, "c": 500, "d": 390}
    weights = {"a": 5, "b": 1, "c": 2, "d": 1}
    budgets = allocate_source_budgets(sizes, weights, 1.5, 2)
    assert budgets == {
        "a": 20,
        "b": 200,
        "c": Fraction(2560, 3),
        "d": Fraction(1280, 3),
    }
    assert allocate_source_budgets(sizes, {"a": 1}, 1.5, 2) == {
        "a": 20,
        "b": 0,
        "c": 0,
        "d": 0,
    }


def test_sources_are_truncated_to_budget_and_documents_match_allocation(spark):
    docs_df = documents(spark, ROWS)
    mix = standard_mix(docs_df)
    allocation = mix.allocation().collect()
    sizes = {row.doc_id: row["size"] for row in allocation}
    assert len(allocation) == len(ROWS) and sizes[39] == 40
    assert [sizes[400 + n] for n in range(len(EDGE_CASE_TEXTS))] == [
        0,
        0,
        0,
        2,
        1,
        2,
        1,
    ]
    budgets = {row.source: row.target for row in allocation}
    assert abs(sum(budgets.values()) - 1.5 * sum(sizes.values())) < 1e-6
    for source, budget in budgets.items():
        source_rows = [row for row in allocation if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        assert sum(row.taken for row in source_rows) == round(budget)
        assert all(row.taken <= 2 * row["size"] for row in source_rows)
        assert sum(row.taken % max(row["size"], 1) > 0 for row in source_rows) <= 1

    mixed_df, word_counts = mix.documents(), Counter()
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    for doc_id, text in rows(mixed_df.filter("doc_id < 400"), "doc_id", "text"):
        assert ROWS[doc_id][1].startswith(text)
        word_counts[doc_id] += len(text.split())
    assert word_counts == Counter(
        {row.doc_id: row.taken for row in allocation if row.doc_id < 400}
    )
    reordered_allocation_df = standard_mix(
        documents(spark, ROWS[::-1]).repartition(3)
    ).allocation()
    assert rows(reordered_allocation_df) == sorted(map(tuple, allocation))


def test_duplicate_rows_at_cutoff_split_remaining_budget_evenly(
    spark, without_broadcast
):
    docs_df = documents(spark, [(None, random_text(10, 1))] * 4)
    mix = SourceMix(docs_df, {None: 1}, share=2.25, max_epochs=3)
    assert rows(mix.allocation(), "target", "taken") == [(90.0, 22)] * 4
