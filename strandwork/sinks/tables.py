"""Parquet output. As with the text writers, writing fails if the output path already exists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strandwork.sources.storage import Storage


def write_table(
    df: DataFrame, output: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a scan of it to avoid recomputing the input."""
    spark = df.sparkSession
    storage = Storage(spark)
    storage.refuse_existing(output)
    df.write.partitionBy(*partition_by).parquet(storage.resolve(output))
    return (
        spark.read.schema(df.schema)
        .parquet(storage.literal(output))
        .select(*df.columns)
    )
