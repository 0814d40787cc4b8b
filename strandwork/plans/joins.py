"""Choose join strategies from measured table sizes instead of optimizer estimates.

Spark estimates sizes from the input files and ignores ``explode``, so it underestimates the k-mer
table of a small file and overestimates the 24-row chromosome table of a large one.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

from strandwork.plans.partitions import full_width
from strandwork.plans.scratch import MaterializedTable, store

BROADCAST_SETTING = "spark.strandwork.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20

# Target number of dense matrix columns per join key.
MATRIX_PANEL_COLUMNS = 1024


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def with_join_hint(table: MaterializedTable) -> DataFrame:
    """Add a broadcast hint if the table is small enough, otherwise a sort-merge join hint.

    A sort-merge join can spill to disk, and since both sides come directly from a shuffle,
    adaptive query execution (AQE) can split skewed partitions.
    """
    return with_join_hint_for_size(table.rows, table.memory_bytes)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a join hint based on its measured size."""
    return with_join_hint(store(rows))


def with_join_hint_for_size(rows: DataFrame, memory_bytes: int) -> DataFrame:
    """Like ``with_join_hint``, for a DataFrame whose size is known without materializing it."""
    can_broadcast = memory_bytes <= broadcast_limit(rows.sparkSession)
    return rows.hint("broadcast" if can_broadcast else "merge")


def with_group_totals(
    rows: DataFrame, keys: list[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group into one task."""
    group_totals = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return rows.join(materialize_lookup(group_totals), keys, "left")


def build_dense_grid(rows: DataFrame, columns: MaterializedTable) -> DataFrame:
    """Cross join ``rows`` and ``columns`` into one row per cell, for inherently dense results.

    Values are computed sparsely and only joined to this grid at the end, to fill in the zeros.
    Columns are hash-partitioned into panels, so one matrix row can be generated by several tasks.
    """
    num_panels = max(1, math.ceil(columns.row_count / MATRIX_PANEL_COLUMNS))
    panel_id = pmod(F.hash(*columns.rows.columns), lit(num_panels))
    return (
        rows.withColumn("panel", explode(sequence(lit(0), lit(num_panels - 1))))
        .repartition(full_width(rows))
        .join(with_join_hint(columns).withColumn("panel", panel_id), "panel")
        .drop("panel")
    )
