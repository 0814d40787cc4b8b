"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "1234 !?",
    "é",
    "a\x00b\xa0c\u2028d 😀",
    "x" * 70_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row fingerprint item bucket size key range taken target score found class_id n_links "
    "kind value spans cuts utf8 rest count id copies words block tokens before place"
).split()

SYLLABLES = {
    "en": "th an er in on re ed ing tion ble the of".split(),
    "de": "sch ung keit ein ä ö ü ß der und pf tz".split(),
    "es": "ción ñ ll rr que ado os as í ó mente ez".split(),
    "ru": "ст но ен то на ов ни ра во ко ый ет".split(),
}


def random_text(num_words: int, seed: object, lang: str = "en") -> str:
    """Generate space-separated pseudo-words from the given language's syllables."""
    rng = random.Random(str(seed))
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text with new ones."""
    words = text.split()
    for index in random.Random(str(seed)).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with extra columns to test for name collisions.

    Each row holds an ID and text, optionally followed by language, source and character count.
    """
    return with_conflicting_columns(make_dataframe(spark, DOCUMENT_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd name"]}
    )
