"""Parse multi-record FASTA files without loading a whole file into one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct, when

from strandwork.functions.dna import is_header, extract_name_after
from strandwork.plans.ordering import with_running_totals


def parse_sequence_lines(lines: DataFrame) -> DataFrame:
    """Return the ``bases`` of each line after a header, with its record's ``entry`` and ``name``.

    Comment lines are skipped. ``start_pos`` gives a record's lines contiguous positions.
    """
    header = when(is_header(), struct("line_id", extract_name_after(">").alias("name")))
    non_comment_lines = lines.filter(~col("line_text").startswith(";"))
    with_offsets = with_running_totals(
        non_comment_lines.select("line_id", "file_path", "line_text"),
        ["file_path"],
        ["line_id"],
        header=(F.max, header),
        characters=(F.sum, length("line_text")),
    )
    return with_offsets.filter(~is_header() & col("header").isNotNull()).select(
        col("header.line_id").alias("entry"),
        "header.name",
        (col("characters") + 1).alias("start_pos"),
        col("line_text").alias("bases"),
    )
