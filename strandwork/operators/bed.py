"""Parse BED lines into typed rows.

* A *region* has three or more tab-separated fields; the second and third are 32-bit integers.
* A *record* is a region with six or more fields; the fifth is also an integer.
* A *placed* record has ``1 <= start_pos <= end_pos``. It is called a *fragment* in a sample's file
  and a *feature* in an annotation track.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, split, when

from strandwork.functions.dna import CHROMOSOMES
from strandwork.functions.text import format_tsv_line
from strandwork.plans.projection import with_columns_once

REGION_COLUMNS = ["chrom", "start_pos", "end_pos"]
RECORD_COLUMNS = [*REGION_COLUMNS, "name", "score", "strand"]
INTEGER_COLUMNS = ["start_pos", "end_pos", "score"]

# Line prefixes that mark comments and browser settings in BED files.
COMMENT_PATTERN = r"\A(#|track |browser )"

BedFormat = Literal["region", "record"]

_IS_VALID_INTERVAL = "1 <= start_pos AND start_pos <= end_pos"


class MalformedLineError(ValueError):
    """Raised when a job in strict mode cannot parse a line."""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``field_count`` and the six BED columns, with nulls for missing or unparseable fields."""
    int_exprs = {
        name: f"CASE WHEN {_is_unpadded(name)} THEN try_cast({_field_expr(name)} AS int) END"
        for name in INTEGER_COLUMNS
    }
    split_lines = _with_split_fields(lines, "record")
    return _with_parsed_columns(
        split_lines, "record", field_count="array_size(_fields)", **int_exprs
    )


def parse_valid_lines(lines: DataFrame, bed_format: BedFormat) -> DataFrame:
    """Return the lines that match ``bed_format``, with its columns added.

    This is faster than filtering ``parse_lines``, since it checks all of a line's integers at once.
    """
    int_columns = [
        name for name in _format_columns(bed_format) if name in INTEGER_COLUMNS
    ]
    validated_fields = expr(f"if({_is_unpadded(*int_columns)}, _fields, null)")
    int_exprs = {name: f"try_cast({_field_expr(name)} AS int)" for name in int_columns}
    split_lines = _with_split_fields(lines, bed_format).withColumn(
        "_fields", validated_fields
    )
    return _with_parsed_columns(split_lines, bed_format, **int_exprs).filter(
        matches_format(bed_format)
    )


def matches_format(bed_format: BedFormat) -> Column:
    """Return whether a parsed line has all the fields required by ``bed_format``."""
    return expr(
        " AND ".join(f"{name} IS NOT NULL" for name in _format_columns(bed_format))
    )


def is_placed() -> Column:
    """Return whether a parsed line is a record with a valid interval."""
    return matches_format("record") & expr(_IS_VALID_INTERVAL)


def parse_regions(lines: DataFrame) -> DataFrame:
    """Parse the regions in a line table, keeping ``line_id`` and ``file_path``."""
    return parse_valid_lines(lines, "region").select(
        "line_id", "file_path", *REGION_COLUMNS
    )


def records(lines: DataFrame) -> DataFrame:
    """Parse the records in a line table, keeping ``line_id`` and ``file_path``."""
    return parse_valid_lines(lines, "record").select(
        "line_id", "file_path", *RECORD_COLUMNS
    )


def parse_placed_records(lines: DataFrame) -> DataFrame:
    """Parse the records that have a valid interval, keeping ``line_id`` and ``file_path``."""
    return records(lines).filter(_IS_VALID_INTERVAL)


def may_be_malformed(bed_format: BedFormat) -> Column:
    """Return a cheap raw-line prefilter that matches all malformed lines and few valid ones."""
    int_pattern = "[0-9]{1,9}+"
    text_pattern = "[^\t]*+"
    field_patterns = (
        int_pattern if name in INTEGER_COLUMNS else text_pattern
        for name in _format_columns(bed_format)
    )
    is_known_valid = col("line_text").rlike(
        r"\A" + "\t".join(field_patterns) + r"(?:\t|\z)"
    )
    return ~is_known_valid.eqNullSafe(True)


def get_rejected_lines(lines: DataFrame, bed_format: BedFormat) -> DataFrame:
    """Return the raw lines that do not match ``bed_format``, with a rejection ``reason``."""
    reason = coalesce(_region_reject_reason(), _record_reject_reason()).alias("reason")
    rejected = parse_lines(lines.filter(may_be_malformed(bed_format))).filter(
        ~matches_format(bed_format)
    )
    return rejected.select(*lines.columns, reason)


def validate_format(lines: DataFrame, bed_format: BedFormat) -> None:
    """Raise ``MalformedLineError`` with an offending line unless all lines match ``bed_format``."""
    for line in (
        get_rejected_lines(lines, bed_format)
        .select("file_path", "line_text", "reason")
        .take(1)
    ):
        raise MalformedLineError(
            f"{line.file_path}: {line.reason}: {line.line_text!r:.200}"
        )


def verdict() -> Column:
    """Return the first validation error for a parsed line, or ``ok``."""
    position_error = (
        when(col("end_pos") < col("start_pos"), "inverted")
        .when(col("start_pos") < 1, "start_below_one")
        .when(~col("chrom").isin(*CHROMOSOMES), "unknown_chrom")
    )
    return coalesce(
        _region_reject_reason(), position_error, _record_reject_reason(), lit("ok")
    )


def record_line() -> Column:
    """Format a record as a six-column BED line."""
    return format_tsv_line(*RECORD_COLUMNS)


def _format_columns(bed_format: BedFormat) -> list[str]:
    return REGION_COLUMNS if bed_format == "region" else RECORD_COLUMNS


def _field_expr(name: str) -> str:
    return f"get(_fields, {RECORD_COLUMNS.index(name)})"


def _is_unpadded(*names: str) -> str:
    """Check that fields contain only digits and signs; a cast also accepts whitespace padding."""
    return f"concat({', '.join(map(_field_expr, names))}) NOT RLIKE '[^0-9+-]'"


def _with_split_fields(lines: DataFrame, bed_format: BedFormat) -> DataFrame:
    return lines.withColumn(
        "_fields", split("line_text", "\t", len(_format_columns(bed_format)) + 1)
    )


def _with_parsed_columns(
    split_lines: DataFrame, bed_format: BedFormat, **expressions: str
) -> DataFrame:
    columns = {
        name: _field_expr(name) for name in _format_columns(bed_format)
    } | expressions
    return with_columns_once(split_lines, **columns).drop("_fields")


def _region_reject_reason() -> Column:
    text = col("line_text")
    return (
        when(text.isNull(), "unreadable")
        .when(text == "", "blank")
        .when(text.rlike(COMMENT_PATTERN), "comment")
        .when(col("field_count") < len(REGION_COLUMNS), "too_few_fields")
        .when(~matches_format("region"), "bad_position")
    )


def _record_reject_reason() -> Column:
    too_few_fields = col("field_count") < len(RECORD_COLUMNS)
    return when(too_few_fields, "region_only").when(col("score").isNull(), "bad_score")
