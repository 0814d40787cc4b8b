"""Collect file and sample names to the driver so jobs can open and publish them individually."""

from pyspark.sql import DataFrame, Row

from strandwork.functions.arithmetic import ColumnOrName

MAX_NAMES = 1_000_000


def distinct_names(df: DataFrame, column: ColumnOrName) -> list[str]:
    """Return the sorted, distinct values of a file or sample name column."""
    return sorted(value for (value,) in collect_per_name(df.select(column).distinct()))


def collect_per_name(df: DataFrame) -> list[Row]:
    """Collect a result with one row per name. Raise above ``MAX_NAMES`` to avoid a driver OOM."""
    rows = df.take(MAX_NAMES + 1)
    if len(rows) > MAX_NAMES:
        raise ValueError(f"More than {MAX_NAMES} files or samples; split the run")
    return rows
