"""Estimate input sizes and choose partition counts where Spark's defaults would be too low."""

from pyspark.sql import DataFrame

# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 << 20
# Minimum input size that justifies a separate task.
MIN_TASK_BYTES = 64 << 10
# Upper limit on shuffle partitions, unless the session is configured with more.
MAX_SHUFFLE_PARTITIONS = 4096
# The size Spark reports for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Return the total stored size of a plan's sources, or None if unknown. Runs no Spark job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    total = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return total if total < _UNKNOWN_BYTES else None


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits to use all cores, before expensive per-row work."""
    input_bytes = estimate_input_bytes(df) or 0
    num_splits = input_bytes // MIN_SPLIT_BYTES + 1
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, input_bytes // MIN_TASK_BYTES)
    return df.repartition(num_partitions) if num_partitions >= 2 * num_splits else df


def full_width(df: DataFrame) -> int:
    """Return the partition count for a small shuffle that feeds a compute-heavy stage.

    An explicit count prevents AQE from coalescing the shuffle into a few partitions.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_useful_partitions = (
        estimate_input_bytes(df) or _UNKNOWN_BYTES
    ) // MIN_SPLIT_BYTES
    return max(
        spark.sparkContext.defaultParallelism,
        min(shuffle_partitions, max_useful_partitions),
    )


def estimate_num_partitions(df: DataFrame, bytes_per_partition: int) -> int:
    """Return a partition count that scales with input size so each partition fits in memory."""
    return max(
        full_width(df),
        min(
            (estimate_input_bytes(df) or 0) // bytes_per_partition,
            MAX_SHUFFLE_PARTITIONS,
        ),
    )
