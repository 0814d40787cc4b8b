"""An interpretable quality classifier: a sparse set of weighted rules over text statistics.

The rules are fitted to a bounded sample of labelled documents and compiled into one column
expression, so scoring is a scan with no shuffle. ``print(model)`` lists the rules.

Edge cases: null text is treated as empty, and all its statistics are 0. Labels other than 0 and 1,
including null, are ignored; duplicate labels count once, and conflicting labels are both kept.
With no labels every score is 0.5, and with a single class it is the smoothed prior. Each input row
produces one output row.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from strandwork.llm.corpus import map_texts
from strandwork.llm.hashing import GOLDEN_RATIO_64
from strandwork.llm.rule_fitting import RuleEnsemble, fit_rule_ensemble
from strandwork.llm.text_arrays import TextArray, group_sums, offsets_to_group_ids

MAX_TRAINING_ROWS = 20_000
PENALTY = 5e-4

CHARACTER_CLASSES = ("lower", "upper", "digit", "space", "punctuation", "symbol")
# Standard prose punctuation. All other special characters are classified as symbols.
PUNCTUATION_CHARS = ".,;:?'\"()-"
# Lowercase and whitespace ratios are omitted: they are redundant and would obscure the rules.
STATISTICS = (
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "words",
    "bytes_per_word",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "stutter_share",
    "words_per_line",
    "distinct_line_share",
)


def compute_text_statistics(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the passthrough columns and the ``STATISTICS`` computed over each full text."""

    def extract_features(chunk: pa.Table) -> pa.Table:
        features = _compute_statistics(TextArray(chunk["text"]))
        passthrough = {name: chunk[name] for name in passthrough_cols}
        return pa.table(
            passthrough | {name: features[name].astype(float) for name in STATISTICS}
        )

    fields = [
        *documents.select(*passthrough_cols).dtypes,
        *((name, "double") for name in STATISTICS),
    ]
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in fields)
    return map_texts(documents, extract_features, schema, *passthrough_cols)


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    penalty: float = PENALTY,
) -> RuleEnsemble:
    """Fit rules to the labels (``doc_id``, ``quality``) of at most ``max_rows`` documents.

    The sample takes the lowest ID hashes, so the model is independent of partitioning and order.
    """
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("double").alias("label"))
        .distinct()
        .orderBy(xxhash64("doc_id"), "label")
        .limit(max_rows)
    )
    examples = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = (
        compute_text_statistics(examples, "doc_id", "label")
        .distinct()
        .orderBy(xxhash64("doc_id"), "label", *STATISTICS)
        .limit(max_rows)
        .toArrow()
    )
    features = np.column_stack([sample[name].to_numpy() for name in STATISTICS])
    return fit_rule_ensemble(features, STATISTICS, sample["label"].to_numpy(), penalty)


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id``, ``score`` (probability of label 1) and ``predicted``, using only text."""
    scored = compute_text_statistics(documents, "doc_id").select(
        "doc_id", model.probability().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _kind_of(character: str) -> int:
    checks = {
        "upper": character.isupper(),
        "lower": character.isalpha(),
        "digit": character.isdigit(),
        "space": character.isspace(),
        "punctuation": character in PUNCTUATION_CHARS,
    }
    return CHARACTER_CLASSES.index(
        next((name for name, is_match in checks.items() if is_match), "symbol")
    )


def _compute_statistics(texts: TextArray) -> dict[str, np.ndarray]:
    n_texts = len(texts.bounds) - 1
    n_classes = len(CHARACTER_CLASSES)
    bin_ids = offsets_to_group_ids(texts.bounds) * n_classes + texts.classify(_kind_of)
    class_bytes = np.bincount(bin_ids, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )
    ratios = class_bytes / np.maximum(np.diff(texts.bounds), 1)[:, None]

    spans = texts.words()
    words = texts.hashes(spans)
    word_lengths = spans.ends - spans.starts
    n_words = np.diff(spans.bounds)
    per_word = 1 / np.maximum(n_words, 1)
    prev_words = np.roll(words, 1)
    prev_words[spans.bounds[:-1][n_words > 0]] = 0
    n_distinct_words, top_word_count = _repetition_counts(words, spans.bounds)

    lines = texts.runs(texts.data != ord("\n"))
    per_line = 1 / np.maximum(np.diff(lines.bounds), 1)
    return {
        **{
            f"{name}_share": ratios[:, index]
            for index, name in enumerate(CHARACTER_CLASSES)
        },
        "words": n_words,
        "bytes_per_word": group_sums(word_lengths, spans.bounds) * per_word,
        "short_word_share": group_sums(word_lengths <= 3, spans.bounds) * per_word,
        "distinct_word_share": n_distinct_words * per_word,
        "top_word_share": top_word_count * per_word,
        "distinct_pair_share": _repetition_counts(
            prev_words * GOLDEN_RATIO_64 + words, spans.bounds
        )[0]
        * per_word,
        "stutter_share": group_sums(words == prev_words, spans.bounds) * per_word,
        "words_per_line": n_words * per_line,
        "distinct_line_share": _repetition_counts(texts.hashes(lines), lines.bounds)[0]
        * per_line,
    }


def _repetition_counts(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the highest hash frequency for each text."""
    n_texts = len(offsets) - 1
    text_id_bits = n_texts.bit_length()
    packed_keys = hashes << text_id_bits | offsets_to_group_ids(offsets).view(np.uint64)
    unique_keys, counts = np.unique(packed_keys, return_counts=True)
    text_ids = unique_keys.view(np.int64) & (1 << text_id_bits) - 1
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, text_ids, counts)
    return np.bincount(text_ids, minlength=n_texts), max_counts
