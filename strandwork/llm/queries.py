"""Queries that run each operator over the full corpus tables with production settings."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from strandwork.llm import (
    chat_windows,
    decontamination,
    embedding_dedup,
    jaccard_join,
    language_id,
    mixing,
    personal_data,
    pseudo_likelihood,
    quality,
    token_counts,
)
from strandwork.llm.corpus import is_held_out, read_corpus_table
from strandwork.llm.personal_mentions import SEED_KINDS

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def standard_mix(documents: DataFrame) -> mixing.SourceMix:
    """Build a source mix with cyclic weights 5, 2, 1, a 150% word budget and at most two epochs."""
    return mixing.SourceMix(
        documents, mixing.make_cyclic_weights([5, 2, 1]), share=1.5, max_epochs=2
    )


def standard_profiles(documents: DataFrame) -> language_id.LanguageProfiles:
    """Learn language profiles, excluding held-out documents."""
    return language_id.learn_profiles(documents.filter(~is_held_out()))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and links at 0.8 Jaccard similarity on five-word shingles."""
    return jaccard_join.cluster_near_duplicates(
        read_corpus_table(spark, folder, "documents")
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Train a masked model on the full corpus and return each document's pseudo-log-likelihood."""
    documents = read_corpus_table(spark, folder, "documents")
    model = pseudo_likelihood.train_masked_model(documents)
    return pseudo_likelihood.score_documents(documents, model)


def source_mix_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return standard_mix(read_corpus_table(spark, folder, "documents")).allocation()


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items in each document, allowing up to 20% word-level edit distance."""
    documents = read_corpus_table(spark, folder, "documents")
    return decontamination.find_contamination(
        documents, read_corpus_table(spark, folder, "benchmark")
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's seed counts by kind, seed digest and spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    seed_spans = filter_spans(*SEED_KINDS)
    return personal_data.find_personal_data(
        read_corpus_table(spark, folder, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("bigint").alias("n_spans"),
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte count, token count and ``over_limit`` flag."""
    documents = read_corpus_table(spark, folder, "documents")
    tokenizer_path = token_counts.tokenizer_path(TOKENIZER, tokenizer_folder)
    counts = token_counts.count_tokens(documents, tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def compute_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations into windows, parse them back, and hash all turns and loss text.

    This is a round-trip check of the formatting. Partial SHA-256 digests cannot be merged, so
    unlike the windowing itself, this requires each conversation's text to fit in a single row.
    """
    parsed_windows = map(
        chat_windows.read_windows, chat_windows.format_windows_by_size(conversations)
    )
    return reduce(DataFrame.union, map(_compute_digests, parsed_windows))


def _compute_digests(windows: DataFrame) -> DataFrame:
    transcript = (
        r"array_join(transform(new_turns, t -> t.role || '\n' || t.text || '\n'), '')"
    )
    window_struct = expr(f"struct(first_turn, {transcript} AS transcript, loss_text)")
    return (
        windows.groupBy("conv_id")
        .agg(
            sort_array(collect_list(window_struct)).alias("parts"),
            F.sum(size("new_turns")).alias("n_turns"),
            F.sum(length("loss_text")).alias("loss_chars"),
            F.sum(length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha2(array_join("parts.transcript", ""), 256).alias("turns_sha256"),
            "loss_chars",
            sha2(array_join("parts.loss_text", ""), 256).alias("loss_sha256"),
            "formatted_chars",
            "n_windows",
        )
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality using rules fitted to labels that are not ``held_out``."""
    documents = read_corpus_table(spark, folder, "documents")
    train_labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    scores = quality.score_quality(
        documents, quality.fit_quality_rules(documents, train_labels)
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links and component within its label at 0.93 cosine similarity."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, folder, "embeddings")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles learned without ``held_out`` documents."""
    documents = read_corpus_table(spark, folder, "documents")
    predictions = language_id.identify_languages(
        documents, standard_profiles(documents)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "fit"
    )
