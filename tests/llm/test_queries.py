"""Test the queries and pipeline on real, edge-case and empty Parquet corpora."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from strandwork.llm import queries
from strandwork.llm.__main__ import main
from strandwork.llm.corpus import is_held_out, read_corpus_table
from strandwork.plans.scratch import materialize
from tests.llm.corpus_rows import documents, replace_random_words, random_text
from tests.support import make_dataframe, rows

TABLES = ("documents", "labels", "benchmark", "conversations", "embeddings")


@pytest.fixture(scope="module")
def corpus(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="module")
def misleading(spark, corpus, tmp_path_factory) -> str:
    """Write a corpus with incorrect languages and quality labels on all held-out rows."""
    corpus_dir = tmp_path_factory.mktemp("misleading")
    overrides = {
        "documents": ("lang", lit("xx")),
        "labels": ("quality", 1 - col("quality")),
    }
    for table, (column_name, wrong_value) in overrides.items():
        value = when(is_held_out(), wrong_value).otherwise(col(column_name))
        mislabelled_df = read_corpus_table(spark, corpus, table).withColumn(
            column_name, value
        )
        mislabelled_df.write.parquet(f"{corpus_dir}/{table}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query, table, is_right",
    [
        (queries.document_languages, "documents", "lang_pred = lang"),
        (queries.document_quality, "labels", "predicted = quality"),
    ],
)
def test_held_out_rows_are_predicted_without_label_leakage(
    spark, corpus, misleading, query, table, is_right
):
    held_out_df = query(spark, misleading).filter("held_out")
    joined_df = held_out_df.join(read_corpus_table(spark, corpus, table), "doc_id")
    count, accuracy = joined_df.selectExpr("count(*)", f"avg(int({is_right}))").first()
    assert count > 100 and accuracy >= 0.98


def test_cli_writes_one_row_per_document(spark, corpus, output, monkeypatch):
    monkeypatch.setattr("strandwork.llm.__main__.start_session", lambda _: spark)
    main(["benchmark_leaks", corpus, output])
    input_df = read_corpus_table(spark, corpus, "documents")
    assert rows(spark.read.parquet(output), "doc_id") == rows(input_df, "doc_id")


def test_empty_tables_give_empty_results(spark, corpus, tmp_path):
    for table in TABLES:
        empty_table = pq.read_schema(f"{corpus}/{table}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{table}.parquet")
    jobs = [
        corpus_pipeline.run,
        queries.near_duplicate_documents,
        queries.document_likelihoods,
        queries.source_mix_allocation,
        queries.benchmark_leaks,
        queries.personal_data_report,
        queries.document_token_counts,
        queries.document_quality,
        queries.near_duplicate_embeddings,
        queries.document_languages,
        lambda *args: queries.compute_conversation_digests(
            read_corpus_table(*args, "conversations")
        ),
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs))


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    benchmark_text = random_text(25, "item")
    make_dataframe(
        spark, "item_id long, text string", [(1, benchmark_text)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    clean_rows = [(n, random_text(100, n), "en", "ab"[n % 2]) for n in range(12)]
    edge_case_rows = [
        (None, random_text(20_000, "long"), None, None),
        (20, None, "en", "a"),
        (21, "12 34", "en", "a"),
        clean_rows[0],
        (22, replace_random_words(clean_rows[1][1], 1, 0), "en", "a"),
        (
            23,
            f"{random_text(50, 23)} {replace_random_words(benchmark_text, 3, 0)}",
            "en",
            "a",
        ),
        # Synthetic email address.
        (24, f"{random_text(50, 24)} someone@example.org", "en", "a"),
    ]
    docs_df = input_df = documents(spark, clean_rows + edge_case_rows)
    valid_ids = [None, *range(12)]
    ids_by_stage = [
        [None, 0, *range(12), 22, 23, 24],
        [*valid_ids, 23, 24],
        [*valid_ids, 24],
        [*valid_ids, 24],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.PIPELINE_STAGES, ids_by_stage):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        assert [doc_id for (doc_id,) in rows(docs_df, "doc_id")] == expected_ids

    mixed_rows = rows(
        corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs_df, str(tmp_path)),
        "doc_id",
        "text",
    )
    assert [text for doc_id, text in mixed_rows if doc_id == 24] == [
        f"{random_text(50, 24)} [EMAIL]"
    ] * 2
    assert sum(len(text.split()) for _, text in mixed_rows) == pytest.approx(
        1.5 * 21_251, abs=1
    )
