"""Mix sources to target weights, sampling each source to an exact word budget.

Each document gets a pseudo-random hash key, which defines a deterministic order within its source.
A budget larger than the source is filled with full epochs first, and the remainder is a prefix of
that order. The cutoff is found with prefix sums over key ranges, then over the sorted keys of the
range that contains it. This distributes a source of any size across many ranges. The result is a
single cutoff key per source, so the texts themselves are never shuffled.

Edge cases: a null text has size 0 and contributes nothing. A null source is treated like any other
source. Rows with the same ``doc_id`` and text share a key. If the cutoff falls on that key, they
split the remaining words evenly, and the shortfall in words is less than the number of such rows.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    least,
    lit,
    regexp_count,
    shiftright,
    split,
    when,
    xxhash64,
)

from strandwork.llm.corpus import wrap_rows, unwrap_rows, sanitize_text
from strandwork.plans.joins import materialize_lookup
from strandwork.plans.names import collect_per_name
from strandwork.plans.projection import with_columns_once
from strandwork.plans.scratch import MaterializedTable, materialize, store

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Zero-width match between a word and the whitespace that follows it.
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

# Target rows per key range, assuming the worst case where all rows come from one source.
ROWS_PER_RANGE = 1 << 16
MIN_RANGE_BITS = 6


def make_cyclic_weights(pattern: Sequence[float]) -> Weights:
    """Return a weight function cycling ``pattern`` over sources in code-point order, nulls last."""

    def assign_weights(sources: list[Source]) -> dict[Source, float]:
        sorted_sources = sorted(sources, key=lambda source: (source is None, source))
        return dict(zip(sorted_sources, cycle(pattern)))

    return assign_weights


def allocate_source_budgets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    share: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate ``share`` times the total word count across sources by weight.

    Each source is capped at ``max_epochs`` times its size, and any excess is redistributed to the
    other sources by weight. A source with a missing or zero weight gets 0.
    """
    if min([share, max_epochs, *weights.values()]) < 0:
        raise ValueError("Weights, share and max_epochs must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_words = Fraction(share) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        fair_share = remaining_words * active_weights[source] / remaining_weight
        targets[source] = min(fair_share, Fraction(max_epochs) * sizes[source])
        remaining_words -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


class SourceMix:
    """A mixture of documents (``doc_id``, ``text``, ``source``) sampled by source weight."""

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        share: float = 1.0,
        max_epochs: float = 1.0,
        seed: int = 0,
    ):
        self._documents = documents
        self._measures = {
            "source": col("source").cast("string"),
            "size": regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("bigint"),
            "key": xxhash64(lit(seed), "doc_id", sanitize_text()),
        }
        self._sized = store(
            documents.select(
                "doc_id", *(expr.alias(name) for name, expr in self._measures.items())
            )
        )
        self._cuts = materialize_lookup(
            _compute_epoch_cutoffs(self._sized, weights, share, max_epochs)
        )

    def allocation(self) -> DataFrame:
        """Return the word allocation for each document.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        ``taken`` is the number of words the document contributes across all epochs.
        """
        return self._with_taken(self._sized.rows).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the sampled documents, with one row per document and zero-based ``epoch``.

        The document at a source's cutoff is truncated after the last word within the budget.
        All columns are preserved, except that an existing ``epoch`` column is overwritten.
        """
        column_exprs = dict(self._measures)
        size = column_exprs.pop("size")
        rows = wrap_rows(self._documents, **column_exprs, text=col("text"))
        rows = self._with_taken(with_columns_once(rows, size=size).drop("text")).filter(
            "taken > 0"
        )
        exploded = rows.withColumn(
            "epoch", F.expr("explode(sequence(0L, (taken - 1) div size))")
        )
        remaining_words = col("taken") - col("epoch") * col("size")
        truncated = array_join(
            F.slice(
                split("row.text", _WORD_END_PATTERN), 1, remaining_words.cast("int")
            ),
            "",
        )
        text = when(remaining_words < col("size"), truncated).otherwise(col("row.text"))
        return unwrap_rows(exploded, text, epoch=col("epoch"))

    def _with_taken(self, df: DataFrame) -> DataFrame:
        partial_epoch_words = (
            when(col("key") < col("cut_key"), col("size"))
            .when(col("key") == col("cut_key"), least("size", "cut_words"))
            .otherwise(0)
        )
        sampled_words = col("size") * col("epochs") + partial_epoch_words
        return _join_on_source(df, self._cuts).withColumn("taken", sampled_words)


def _compute_epoch_cutoffs(
    doc_sizes: MaterializedTable, weights: Weights, share: float, max_epochs: float
) -> DataFrame:
    """Return each source's budget, its final epoch's cutoff key, and the word limit at that key."""
    range_bits = max(
        MIN_RANGE_BITS, (doc_sizes.row_count // ROWS_PER_RANGE).bit_length()
    )
    docs_with_range = doc_sizes.rows.withColumn(
        "range", shiftright("key", 64 - range_bits)
    )
    range_totals = materialize(
        docs_with_range.groupBy("source", "range")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", _words_before("range"))
    )
    budgets = _budgets(range_totals, weights, share, max_epochs)

    contains_cutoff = "before < rest AND rest <= before + words"
    cutoff_ranges = (
        _join_on_source(range_totals, budgets)
        .filter(contains_cutoff)
        .selectExpr("source", "range AS cut_range", "rest - before AS rest")
    )
    cutoff_keys = (
        _join_on_source(docs_with_range, materialize_lookup(cutoff_ranges))
        .filter("range = cut_range")
        .groupBy("source", "key", "rest")
        .agg(F.sum("size").alias("words"), count("*").alias("copies"))
        .withColumn("before", _words_before("key"))
        .filter(contains_cutoff)
        .selectExpr(
            "source", "key AS cut_key", "(rest - before) div copies AS cut_words"
        )
    )
    return _join_on_source(budgets, cutoff_keys, "left")


def _budgets(
    range_totals: DataFrame, weights: Weights, share: float, max_epochs: float
) -> DataFrame:
    """Return each source's word budget, split into full ``epochs`` and a remainder (``rest``)."""
    sizes = dict(collect_per_name(range_totals.groupBy("source").agg(F.sum("words"))))
    resolved_weights = weights(list(sizes)) if callable(weights) else weights
    targets = allocate_source_budgets(sizes, resolved_weights, share, max_epochs)
    splits = [
        divmod(round(targets[source]), max(size, 1)) for source, size in sizes.items()
    ]
    columns = {
        "source": pa.array(list(sizes), pa.string()),
        "source_size": pa.array(sizes.values(), pa.int64()),
        "target": pa.array([float(targets[source]) for source in sizes], pa.float64()),
        "epochs": pa.array([epochs for epochs, _ in splits], pa.int64()),
        "rest": pa.array([remainder for _, remainder in splits], pa.int64()),
    }
    return range_totals.sparkSession.createDataFrame(pa.table(columns))


def _words_before(order_by: str) -> Column:
    return F.sum("words").over(Window.partitionBy("source").orderBy(order_by)) - col(
        "words"
    )


def _join_on_source(
    df: DataFrame, per_source: DataFrame, how: str = "inner"
) -> DataFrame:
    lookup = per_source.withColumnRenamed("source", "of_source")
    return df.join(lookup, F.expr("source <=> of_source"), how).drop("of_source")
