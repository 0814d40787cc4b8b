"""Colocate equal k-mers by shuffling packed runs and unpacking them after the shuffle.

Rows keep their partition ID in ``SHARD_COLUMN``. Aggregations and joins that include it in their
keys need no further shuffle, so Spark avoids shuffling one row per k-mer.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)

from strandwork.functions.kmer_codes import INVALID_CODE, Strand
from strandwork.plans.partitions import MAX_SHUFFLE_PARTITIONS, full_width
from strandwork.plans.projection import with_columns_once
from strandwork.plans.scratch import store

SHARD_COLUMN = "_shard"
# Target rows per task, applied separately to the runs and to the other side of the join.
ROWS_PER_TASK = 1_000_000


def repartition_by_shard(df: DataFrame, num_shards: int, key: Column) -> DataFrame:
    """Repartition by integer ``key`` modulo ``num_shards``, stored in ``SHARD_COLUMN``."""
    with_shard = df.withColumn(SHARD_COLUMN, pmod(key, lit(num_shards)).cast("int"))
    return with_shard.repartitionById(num_shards, SHARD_COLUMN)


def copartition_by_minimizer(
    runs: DataFrame, other: DataFrame, other_row_count: int
) -> tuple[DataFrame, DataFrame]:
    """Co-partition two DataFrames for a k-mer join, replacing ``minimizer`` with ``SHARD_COLUMN``.

    ``other_row_count`` is the number of rows ``other`` contributes to the join, used to size
    partitions for a hash join. A skewed minimizer with several tasks' worth of runs is salted
    across that many tasks, because adaptive query execution cannot split a join that does not
    directly follow its shuffles.
    """
    run_counts = store(runs.groupBy("minimizer").count(), total=F.sum("count"))
    total = run_counts.metrics["total"] or 1
    shards_for_runs = min(total // ROWS_PER_TASK, MAX_SHUFFLE_PARTITIONS)
    num_shards = max(
        full_width(runs), shards_for_runs, math.ceil(other_row_count / ROWS_PER_TASK)
    )
    salt_counts = run_counts.rows.selectExpr(
        "minimizer", f"int(round(count / {total} * {num_shards})) AS _salts"
    )
    num_salts = coalesce("_salts", lit(1))

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            broadcast(salt_counts.filter("_salts > 1")), "minimizer", "left"
        )
        partitioned = repartition_by_shard(
            joined.withColumn("_salt", salt), num_shards, expr("minimizer + _salt")
        )
        return partitioned.drop("minimizer", "_salts", "_salt")

    row_salt = pmod(F.hash(*runs.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return repartition_with_salt(runs, row_salt), repartition_with_salt(
        other, all_salts
    )


def explode_runs(runs: DataFrame, k: int, strand: Strand = "canonical") -> DataFrame:
    """Explode ``head`` and ``tail`` into one ``code`` per k-mer, or a null code if they are null.

    If an ``offset`` column is present, it is updated to each k-mer's offset.
    """
    tail_bits = "(tail >> (2 * (_last - _at))) & ((1L << (2 * _at)) - 1)"
    reversed_bases = (
        f"(((_forward >> {2 * i}) & 3) << {2 * (k - 1 - i)})" for i in range(k)
    )
    strand_exprs = {
        "forward": "_forward",
        "canonical": "least(_forward, _mirror)",
        "oriented": "2 * least(_forward, _mirror) + int(_mirror < _forward)",
    }
    # A tail of n bases lies between 4^n and 2 * 4^n, so its logarithm can safely be rounded down.
    codes = (
        runs.withColumn("_last", expr("int(log(4, tail) + 0.25)"))
        .withColumn("_at", expr("explode_outer(sequence(0, _last))"))
        .withColumn(
            "_forward", expr(f"((head << (2 * _at)) | ({tail_bits})) & {4**k - 1}L")
        )
        .withColumn("_mirror", expr(f"({' | '.join(reversed_bases)}) ^ {4**k - 1}L"))
    )
    codes = with_columns_once(
        codes, code=f"if(head = {INVALID_CODE}, head, {strand_exprs[strand]})"
    )
    if "offset" in runs.columns:
        codes = codes.withColumn("offset", expr("offset + _at"))
    return codes.drop("head", "tail", "_last", "_at", "_forward", "_mirror")
