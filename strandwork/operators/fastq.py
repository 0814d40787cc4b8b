"""Parse four-line FASTQ records without loading a whole file into one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, octet_length

from strandwork.plans.ordering import with_line_number

LINES_PER_RECORD = 4
LINES_PER_BLOCK = 4000
# A Phred score is the ASCII code minus the offset; scores below the threshold are low quality.
QUALITY_OFFSET = 33
LOW_QUALITY_THRESHOLD = 20


def fastq_entries(lines: DataFrame) -> DataFrame:
    """Return the header line of each valid record, with its ``sequence`` and ``quality``.

    Every line is tested as a record start, so a malformed record does not affect later ones.
    """
    return _with_next_lines(lines).filter(
        col("line_text").startswith("@")
        & col("separator").startswith("+")
        & (octet_length("quality") == octet_length("sequence"))
        & col("sequence").rlike(r"\A[A-Za-z]+\z")
        & col("quality").rlike(r"\A[!-~]+\z")
    )


def _with_next_lines(lines: DataFrame) -> DataFrame:
    """Add the three lines that follow each line in its file.

    The first three lines of a block are replicated to the previous block. Those copies have fewer
    than three following lines, so they produce no duplicate records.
    """
    first_block = f"greatest(line_no - {LINES_PER_RECORD}, 0) div {LINES_PER_BLOCK}"
    blocks = f"explode(sequence({first_block}, (line_no - 1) div {LINES_PER_BLOCK})) AS block"
    block_window = Window.partitionBy("block", "file_path").orderBy("line_no")
    lead_columns = {
        name: lead("line_text", offset).over(block_window)
        for offset, name in enumerate(("sequence", "separator", "quality"), start=1)
    }
    return with_line_number(lines).selectExpr("*", blocks).withColumns(lead_columns)
