"""Quarantine invalid BED lines so that they are not silently dropped."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from strandwork.operators import bed
from strandwork.plans.ordering import with_line_number
from strandwork.sources.storage import Storage

# The leading underscore hides this directory from readers of the parent output directory.
QUARANTINE_FOLDER = "_quarantine"


def write_quarantine(
    output: str, bed_format: bed.BedFormat, *input_dfs: DataFrame
) -> None:
    """Write ``file_path``, ``line_no``, ``line_text`` and ``reason`` for each invalid line."""
    rejected_df = reduce(
        DataFrame.union, (_numbered_rejects(df, bed_format) for df in input_dfs)
    )
    rejected_df.write.parquet(
        Storage(rejected_df.sparkSession).resolve(f"{output}/{QUARANTINE_FOLDER}")
    )


def _numbered_rejects(lines_df: DataFrame, bed_format: bed.BedFormat) -> DataFrame:
    """Return rejected lines with their line numbers.

    Numbering is skipped if all lines are valid. Otherwise, known-valid lines still count toward
    the numbering, but their text is set to null first.
    """
    if bed.get_rejected_lines(lines_df, bed_format).isEmpty():
        lines_df = lines_df.limit(0)
    flagged_df = lines_df.withColumn("is_doubtful", bed.may_be_malformed(bed_format))
    suspect_text = when(col("is_doubtful"), col("line_text"))
    numbered_df = with_line_number(
        flagged_df.withColumn("line_text", suspect_text)
    ).filter("is_doubtful")
    return bed.get_rejected_lines(numbered_df, bed_format).select(
        "file_path", "line_no", "line_text", "reason"
    )
