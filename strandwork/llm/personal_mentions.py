"""Where texts mention something that is, or might be, personal data. Built-in functions only.

*Seeds* are what a strict pattern and a check recognise: e-mail addresses, IPv4 addresses, card
numbers and international phone numbers. Per kind they are the leftmost matches that do not overlap;
a match that fails its check is dropped, and nothing shorter is tried. *Candidates* are all other
tokens that look like an identifier of any sort.

Every repetition in the patterns is possessive and every match starts at the start of its run. That
finds the same matches as the plain spelling, in linear time and without recursion on long texts.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    desc,
    forall,
    inline,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from strandwork.llm.corpus import fingerprint, sanitize_text
from strandwork.plans.partitions import ensure_parallelism
from strandwork.plans.projection import with_columns_once

CANDIDATE_KIND = "identifier"
MIN_CANDIDATE_LENGTH = 6
# The words around a mention are looked for within so many characters.
CONTEXT_CHARS = 64


class MentionKind(NamedTuple):
    """How to find one kind of mention, and which of the matches count."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(_extract_digits(value)).between(12, 19), passes)


MENTION_KINDS = (
    MentionKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    MentionKind(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    MentionKind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    MentionKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
    # Letters and digits with a digit or @ among them, joined by signs or, between digits, blanks.
    MentionKind(
        CANDIDATE_KIND,
        r"(?<![\p{L}\p{N}._%+@-])[+(]?(?=[A-Za-z._%+-]*+[0-9@])[A-Za-z0-9]++"
        r"(?:(?:[._%+@:-]{1,2}|(?<=[0-9])\)?\x20?\(?(?=[0-9]))[A-Za-z0-9]++)*+",
        lambda value: length(value) >= MIN_CANDIDATE_LENGTH,
    ),
)
SEED_KINDS = tuple(kind.name for kind in MENTION_KINDS if kind.name != CANDIDATE_KIND)


def tokenize_context(text: Column) -> Column:
    """The words that patterns are made of: runs of letters, in lower case."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def find_mentions(documents: DataFrame) -> DataFrame:
    """The seeds and candidates of each distinct text, by its ``fingerprint``.

    A mention has ``kind`` and its ``rank`` in ``KINDS``, ``value``, ``start`` and ``end`` in code
    points from 0 with the end excluded, the same in bytes, up to two words ``before`` and
    ``after``, and the number of ``copies`` of its text. No candidate overlaps a seed.
    """
    in_kind = Window.partitionBy("fingerprint", "rank").orderBy("ordinal")
    is_valid = lit(False)
    for kind in MENTION_KINDS:
        is_valid = when(
            col("kind") == kind.name, kind.is_valid(col("value"))
        ).otherwise(is_valid)
    located = (
        _find_matches(documents)
        .withColumns(
            {
                "end": F.sum("chars").over(in_kind),
                "end_byte": F.sum("bytes").over(in_kind),
            }
        )
        .filter(is_valid)
        .withColumn("start", col("end") - length("value"))
        .withColumn("start_byte", col("end_byte") - octet_length("value"))
    )

    is_seed = col("kind") != CANDIDATE_KIND
    in_text = Window.partitionBy("fingerprint")
    last_end = F.max(when(is_seed, col("end"))).over(in_text.orderBy("start"))
    next_start = F.min(when(is_seed, col("start"))).over(in_text.orderBy(desc("start")))
    overlaps_seed = ((last_end > col("start")) | (next_start < col("end"))).eqNullSafe(
        True
    )
    return (
        located.withColumn("counts", is_seed | ~overlaps_seed)
        .filter("counts")
        .drop("counts", "ordinal", "chars", "bytes")
    )


def _find_matches(documents: DataFrame) -> DataFrame:
    """All matches, each with the ``chars`` and ``bytes`` from the previous end to its own."""
    texts = ensure_parallelism(
        documents.select("text").filter(col("text").rlike("[0-9@]"))
    )
    texts = with_columns_once(texts, whole=sanitize_text(), fingerprint=fingerprint())
    values = {
        kind.name: regexp_extract_all("whole", lit(kind.pattern), 0)
        for kind in MENTION_KINDS
    }
    per_kind = (
        struct(
            lit(kind.name).alias("kind"),
            lit(rank).alias("rank"),
            col(kind.name).alias("value"),
            when(size(kind.name) > 0, split("whole", kind.pattern)).alias("gap"),
        )
        for rank, kind in enumerate(MENTION_KINDS)
    )
    before = tokenize_context(right(col("match.gap"), lit(CONTEXT_CHARS)))
    after = tokenize_context(left(col("match.next_gap"), lit(CONTEXT_CHARS)))
    matches = (
        with_columns_once(texts, **values)
        .select("fingerprint", inline(array(*per_kind)))
        .withColumn("next_gap", F.slice("gap", 2, size("value")))
        .selectExpr(
            "fingerprint",
            "kind",
            "rank",
            "posexplode(arrays_zip(value, gap, next_gap)) AS (ordinal, match)",
        )
        .filter("match.value IS NOT NULL")
        .select(
            "fingerprint",
            "kind",
            "rank",
            "ordinal",
            "match.value",
            (length("match.gap") + length("match.value")).alias("chars"),
            (octet_length("match.gap") + octet_length("match.value")).alias("bytes"),
            reverse(F.slice(reverse(before), 1, 2)).alias("before"),
            F.slice(after, 1, 2).alias("after"),
        )
    )
    return matches.groupBy(*matches.columns).agg(count("*").alias("copies"))
