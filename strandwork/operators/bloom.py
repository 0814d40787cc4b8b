"""A split-block Bloom filter of canonical k-mers, stored as a table.

Each row is a block of eight 64-bit words. A code hashes to one block and one bit in each of its
words, so building the filter takes one aggregation and probing it takes one equi-join. Blocks are
grouped into shards keyed by minimizer, so both steps shuffle whole runs of k-mers.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from strandwork.operators.kmer_runs import (
    SHARD_COLUMN,
    explode_runs,
    repartition_by_shard,
    copartition_by_minimizer,
)
from strandwork.operators.kmers import kmer_runs
from strandwork.plans.scratch import store

WORD_INDICES = range(8)
BLOCK_BITS = 64 * len(WORD_INDICES)
# Gives a false positive rate of about 1 in 4,000.
BITS_PER_CODE = 20
# Shards of this size contain enough minimizers to be roughly balanced.
CODES_PER_SECTION = 4 << 20


class BloomTable:
    """A Bloom filter of the k-mers in the ``bases`` column."""

    def __init__(self, sequences: DataFrame, k: int, expected_codes: int):
        self._k = k
        self._sections = max(1, math.ceil(expected_codes / CODES_PER_SECTION))
        self._block_count = _block_count(math.ceil(expected_codes / self._sections))
        runs = repartition_by_shard(
            kmer_runs(sequences, k), self._sections, col("minimizer")
        )
        word_aggs = (
            expr(f"bit_or({_bit_mask_expr(word)}) AS _word{word}")
            for word in WORD_INDICES
        )
        blocks = (
            self._located(runs, SHARD_COLUMN)
            .groupBy(SHARD_COLUMN, "_block")
            .agg(*word_aggs)
        )
        self._blocks = store(blocks.withColumnRenamed(SHARD_COLUMN, "minimizer"))

    def with_membership(self, sequences: DataFrame, name: str) -> DataFrame:
        """Replace ``bases`` with a membership flag per k-mer. Rare false positives are possible."""
        passthrough_columns = sequences.drop("bases").columns
        shard = col("minimizer") % self._sections
        runs = kmer_runs(sequences, self._k)
        runs = runs.withColumns({"minimizer": shard, "_section": shard})
        runs, blocks = copartition_by_minimizer(
            runs, self._blocks.rows, self._blocks.row_count
        )
        all_bits_set = " AND ".join(
            f"(_word{word} & {_bit_mask_expr(word)}) != 0" for word in WORD_INDICES
        )
        return (
            self._located(runs, "_section")
            .join(blocks.hint("shuffle_hash"), [SHARD_COLUMN, "_block"], "left")
            .select(
                *passthrough_columns,
                expr(f"coalesce({all_bits_set}, false)").alias(name),
            )
        )

    def _located(self, runs: DataFrame, shard_column: str) -> DataFrame:
        blocks_per_shard = self._block_count
        return explode_runs(runs, self._k).selectExpr(
            "*",
            f"{shard_column} * {blocks_per_shard}L + pmod(xxhash64(code), {blocks_per_shard}) AS _block",
            "xxhash64(code, 1) AS _bits",
        )


def _block_count(expected_codes: int) -> int:
    return max(1, math.ceil(expected_codes * BITS_PER_CODE / BLOCK_BITS))


def _bit_mask_expr(word: int) -> str:
    return f"(1L << int((_bits >> {6 * word}) & 63))"
