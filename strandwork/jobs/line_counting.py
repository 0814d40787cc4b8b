"""Jobs that count the lines of text containing given letters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit, replace, split

from strandwork.sources.storage import Storage
from strandwork.study import Study, StudySource

COUNT_PREFIX = "lines_with_"


def count_lines_in_files(
    spark: SparkSession, path: str, *, letters: tuple[str, ...] = ("a", "b")
) -> str:
    """Return ``Lines with a: X, Lines with b: Y`` for a text file, directory or glob pattern."""
    lines = spark.read.text(Storage(spark).resolve(path)).toDF("line_text")
    counts = count_lines_containing(lines, letters).first()
    return ", ".join(
        f"Lines with {letter}: {count}" for letter, count in zip(letters, counts)
    )


def count_lines_with_letters(
    spark: SparkSession, study: StudySource, *, letters: tuple[str, ...] = ("a", "b")
) -> DataFrame:
    """Count the lines containing each letter across all stored documents."""
    # CRLF becomes two newlines; the extra empty line does not affect the counts.
    text = replace("text", lit("\r"), lit("\n"))
    documents = Study.of(spark, study).table("documents")
    lines = documents.select(explode(split(text, "\n")).alias("line_text"))
    return count_lines_containing(lines, letters)


def count_lines_containing(lines: DataFrame, letters: tuple[str, ...]) -> DataFrame:
    """Return one row with a case-sensitive line count per letter, computed in a single pass."""
    text = col("line_text")
    return lines.agg(
        *(
            count_if(text.contains(letter)).alias(COUNT_PREFIX + letter)
            for letter in letters
        )
    )
