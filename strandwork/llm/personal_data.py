"""Finding personal data by bootstrapping from what is certain, with built-in functions only.

The words around each mention form lexical patterns such as ``call me _`` and ``_ is my``. Patterns
and the distinct values that fill them make a graph, which is scored repeatedly, in the manner of
Snowball (Agichtein and Gravano, 2000):

- a pattern's confidence is the share of its values that are known to be personal data;
- a candidate value that fills a confident pattern becomes known, and counts for further patterns.

Only specific phrases take part: ``the`` precedes many phone numbers, but so many other things
that it says nothing, so every phrase's occurrences are counted over the whole corpus. A discovered
value is then marked wherever it stands, as kind ``identifier``. Seeds always stay.

Odd rows: a null text is empty, has no spans, and stays null when redacted. Copies of a text get
the same spans and add no evidence. Spans of different seed kinds may overlap; redaction replaces
them together. Every input row gives one output row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    format_string,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
)

from strandwork.llm.corpus import wrap_rows, fingerprint, unwrap_rows, sanitize_text
from strandwork.llm.personal_mentions import (
    CANDIDATE_KIND,
    tokenize_context,
    find_mentions,
)
from strandwork.plans.joins import broadcast_limit, with_join_hint, materialize_lookup
from strandwork.plans.partitions import ensure_parallelism
from strandwork.plans.projection import with_columns_once
from strandwork.plans.scratch import (
    MaterializedTable,
    keeping_last_table,
    materialize,
    store,
)


@dataclass(frozen=True)
class BootstrapConfig:
    """How readily patterns are trusted. Each further iteration finds more and drifts more."""

    iterations: int = 3
    # Known values that a pattern must have.
    min_support: int = 3
    min_confidence: float = 0.5
    # The share of a phrase's occurrences that must stand next to a mention.
    min_specificity: float = 0.2

    def __post_init__(self):
        if self.iterations < 1:
            raise ValueError("Bootstrapping takes at least one iteration")


def find_personal_data(
    documents: DataFrame, settings: BootstrapConfig | None = None
) -> DataFrame:
    """``doc_id`` and ``spans`` of every document, ordered by start and then by kind.

    A span has ``start`` and ``end`` in code points from 0, the end excluded, its ``kind``, the seed
    kind that it ``resembles``, and a ``confidence``, which is 1 for seeds.
    """
    span = struct("start", "rank", "end", "kind", "resembles", "confidence")
    ordered = transform(
        sort_array(collect_list(span)), lambda one: one.dropFields("rank")
    )
    with keeping_last_table():
        spans = _find_pii_spans(documents, settings)
        per_text = materialize_lookup(
            spans.groupBy("fingerprint").agg(ordered.alias("spans"))
        )
    return (
        documents.select("doc_id", fingerprint().alias("fingerprint"))
        .join(per_text, "fingerprint", "left")
        .select("doc_id", coalesce("spans", array()).alias("spans"))
    )


def redact_personal_data(
    documents: DataFrame, settings: BootstrapConfig | None = None
) -> DataFrame:
    """The documents with each span replaced by its kind, such as ``[EMAIL]``."""
    earlier = Window.partitionBy("fingerprint").orderBy("start", "rank")
    covered = F.max("end_byte").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    cut = expr(
        "CASE WHEN covered <= start_byte THEN struct(start_byte, covered, kind) END"
    )
    with keeping_last_table():
        per_text = materialize_lookup(
            _find_pii_spans(documents, settings)
            .withColumn("covered", coalesce(covered, lit(0)))
            .groupBy("fingerprint")
            .agg(
                sort_array(collect_list(cut)).alias("cuts"),
                F.max("end_byte").alias("rest"),
            )
        )

    # Bytes can be cut at any offset at once, whereas a string is walked from its start each time.
    def between(start: Column, end: Column) -> Column:
        kept = substring("utf8", (start + 1).cast("int"), (end - start).cast("int"))
        return kept.cast("string")

    def up_to_span(cut: Column) -> Column:
        mark = format_string("[%s]", upper(cut["kind"]))
        return concat(between(cut["covered"], cut["start_byte"]), mark)

    rows = wrap_rows(documents, fingerprint=fingerprint()).join(
        per_text, "fingerprint", "left"
    )
    rows = with_columns_once(rows, utf8=sanitize_text("row.text").cast("binary"))
    front = array_join(transform("cuts", up_to_span), "")
    redacted = concat(front, between(col("rest"), length("utf8")))
    return unwrap_rows(rows, coalesce(redacted, col("row.text")))


def _find_pii_spans(
    documents: DataFrame, settings: BootstrapConfig | None
) -> DataFrame:
    """The mentions that are seeds or have a discovered value."""
    settings = settings or BootstrapConfig()
    mentions = materialize(find_mentions(documents))
    discovered = _discover_pii_values(
        _build_pattern_graph(documents, mentions, settings), settings
    )
    is_seed = col("kind") != CANDIDATE_KIND
    certain = {"resembles": col("kind"), "confidence": lit(1.0)}
    found = mentions.filter(~is_seed).join(with_join_hint(discovered), "value")
    return mentions.filter(is_seed).withColumns(certain).unionByName(found)


def _build_pattern_graph(
    documents: DataFrame, mentions: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """An edge for each specific pattern (``side``, ``phrase``) and ``value`` that fills it."""
    edges = materialize(
        mentions.selectExpr(
            "value",
            "copies",
            f"nullif(kind, '{CANDIDATE_KIND}') AS seed_kind",
            "stack(4, 'before', try_element_at(before, -1), 'after', get(after, 0),"
            " 'before', get(before, 0) || ' ' || get(before, 1),"
            " 'after', get(after, 0) || ' ' || get(after, 1)) AS (side, phrase)",
        )
        .filter("phrase IS NOT NULL")
        .groupBy("side", "phrase", "value")
        .agg(F.min("seed_kind").alias("seed_kind"), F.sum("copies").alias("filled"))
    )
    shortlist = store(
        edges.groupBy("side", "phrase")
        .agg(count("*").alias("values"), F.sum("filled").alias("filled"))
        .filter(col("values") >= settings.min_support)
    )
    # A list too long to broadcast is joined only after counting, when no phrase is hot any more.
    phrases = _extract_phrases(documents)
    if shortlist.memory_bytes <= broadcast_limit(documents.sparkSession):
        phrases = phrases.join(with_join_hint(shortlist), "phrase", "left_semi")
    specific = (
        phrases.groupBy("phrase")
        .count()
        .join(with_join_hint(shortlist), "phrase")
        .filter(col("filled") >= settings.min_specificity * col("count"))
    )
    return materialize(
        edges.join(materialize_lookup(specific), ["side", "phrase"], "left_semi")
    )


def _extract_phrases(documents: DataFrame) -> DataFrame:
    """Every occurrence of a word and of two successive words."""
    words = with_columns_once(
        ensure_parallelism(documents.select("text")),
        word=tokenize_context(sanitize_text()),
    )
    return (
        words.withColumn("next", F.slice("word", 2, size("word")))
        .selectExpr("inline(arrays_zip(word, next))")
        .selectExpr("stack(2, word, word || ' ' || next) AS phrase")
    )


def _discover_pii_values(
    graph: DataFrame, settings: BootstrapConfig
) -> MaterializedTable:
    """``value``, ``resembles`` and ``confidence`` of the candidates that trusted patterns hold."""
    nothing_yet = {"resembles": lit(None).cast("string"), "confidence": lit(0.0)}
    edges, known = graph.withColumns(nothing_yet), 0
    for _ in range(settings.iterations):
        discovered = store(
            graph.filter("seed_kind IS NULL")
            .join(_select_trusted_patterns(edges, settings), ["side", "phrase"])
            .groupBy("value")
            .agg(
                expr("max(struct(trust, kind)).kind AS resembles"),
                expr("round(1 - exp(sum(log1p(-trust))), 6) AS confidence"),
            )
        )
        if discovered.row_count == known:
            break
        edges = graph.join(with_join_hint(discovered), "value", "left")
        known = discovered.row_count
    return discovered


def _select_trusted_patterns(edges: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Patterns with their commonest ``kind`` and ``trust``. An imagined miss tempers it."""
    return (
        edges.groupBy(
            "side", "phrase", coalesce("seed_kind", "resembles").alias("kind")
        )
        .agg(
            expr("sum(if(seed_kind IS NULL, coalesce(confidence, 0), 1)) AS support"),
            count("*").alias("values"),
        )
        .groupBy("side", "phrase")
        .agg(
            expr("max(struct(support, kind)).kind AS kind"),
            expr("sum(support) AS support"),
            expr("sum(support) / (sum(values) + 1) AS trust"),
        )
        .filter(col("support") >= settings.min_support)
        .filter(col("trust") >= settings.min_confidence)
    )
