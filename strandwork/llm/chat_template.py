"""Column expressions for rendering and parsing the chat template.

A turn is ``<|im_start|>ROLE``, a newline, its text, ``<|im_end|>`` and a newline. Within the text,
``<|`` is escaped by inserting a backslash between the two characters, in addition to any already
there. Escaped text therefore never contains a special token, and removing one backslash restores
the original. Roles are percent-encoded.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Escape special tokens in the text."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``, restoring the original text."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def turn_header(role: Column) -> Column:
    """Build the header that precedes a turn's escaped text."""
    return concat(lit(TURN_START), url_encode(role), lit("\n"))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        header_length = length(role) + 1
        text = substring(
            turn, header_length + 1, length(turn) - header_length - len(TURN_END)
        )
        return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

    turns = F.filter(
        split(formatted, re.escape(TURN_START)), lambda _, index: index > 0
    )
    return transform(turns, parse_turn)
