"""Column expressions for slicing and counting in potentially very long strings.

Spark finds a character offset by scanning from the start of the string, so taking many substrings
of a long string takes quadratic time. ``split_into_chunks`` and ``cut`` avoid that.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    when,
)

from strandwork.functions.arithmetic import ColumnOrName, column


def split_into_chunks(text: ColumnOrName, step: int, overlap: int = 0) -> Column:
    """Split a string, in one pass, into an array of chunks that start every ``step`` characters.

    Chunks overlap by ``overlap`` characters, so every substring of ``overlap + 1`` characters
    falls in exactly one chunk. A short or empty string is returned as a single chunk.
    """
    pattern = rf"(?s)(?=(.{{{overlap + 1},{step + overlap}}})).{{1,{step}}}"
    chunks = regexp_extract_all(
        text, lit(pattern if overlap else rf"(?s)(.{{1,{step}}})"), 1
    )
    is_long = (octet_length(text) > step + overlap) & (F.length(text) > step + overlap)
    return when(is_long, chunks).otherwise(array(text))


def is_ascii(text: ColumnOrName) -> Column:
    """Check whether a string contains only single-byte characters."""
    return octet_length(text) == F.length(text)


def cut(
    text: ColumnOrName, start: Column, length: Column | int, is_ascii_col: str
) -> Column:
    """Take a substring, using direct byte offsets where ``is_ascii_col`` is true."""
    byte_slice = substring(column(text).cast("binary"), start, length).cast("string")
    return when(col(is_ascii_col), byte_slice).otherwise(substring(text, start, length))


def count_characters(text: ColumnOrName, character_class: str) -> Column:
    """Count the characters that match a regex character class such as ``a-z``."""
    return F.length(regexp_replace(text, f"[^{character_class}]+", ""))


def concat_in_order(position: ColumnOrName, text: ColumnOrName) -> Column:
    """Aggregate a group's non-null strings by concatenating them in ascending position order."""
    parts = collect_list(
        struct(column(position).alias("at"), column(text).alias("text"))
    )
    return array_join(sort_array(parts)["text"], "")


def format_tsv_line(*fields: ColumnOrName) -> Column:
    """Format the fields as one unquoted, tab-separated line."""
    return concat_ws("\t", *(column(field).cast("string") for field in fields))
