"""Recursive bucket splitting for the chosen-path join (Christiani, Pagh and Sivertsen, 2018).

Sets are represented as MinHash signatures, so all have the same number of tokens, and the fraction
that two sets share approximates their Jaccard similarity. A run starts with all sets in one bucket.
Each bucket samples ``1 / threshold`` token positions on average and assigns each set to one child
bucket per sampled token. A pair at the threshold therefore collides in one child on average, while
less similar pairs are eventually separated. Splitting stops when a bucket is small, or when its
members are too similar for it to help.

Runs are repeated until, given the depths reached, a pair at the threshold is found with the target
recall. Only narrow rows are shuffled, and an oversized bucket is never collected into one task.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from strandwork.llm.linking import drop_singleton_buckets
from strandwork.plans.joins import with_join_hint, materialize_lookup
from strandwork.plans.scratch import MaterializedTable, store

TOKENS = 128
TOKEN_BYTES = 4
# Number of tokens that also contribute one bit each to estimate a bucket's mean similarity.
COHESION_BITS = 32

SMALL_BUCKET = 1024
# An oversized bucket is dense if its mean similarity is at least this fraction of the threshold.
DENSE_THRESHOLD_RATIO = 0.75
# Depth assumed for the first runs; later runs assume the maximum depth observed so far.
INITIAL_DEPTH = 3


class LeafBuckets(NamedTuple):
    """Small buckets as (``bucket``, ``size``, ``item``), and dense ones as (``item``, ``root``)."""

    small: DataFrame
    dense: DataFrame


class RecallModel:
    """Miss probability for a pair exactly at the threshold. It is lower for more similar pairs."""

    def __init__(self, threshold: float, recall: float):
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        self.threshold = threshold
        self._allowed = 1 - recall
        n_shared = np.arange(TOKENS + 1)
        binomial_coeffs = np.array(
            [float(math.comb(TOKENS, count)) for count in n_shared]
        )
        self._chances = (
            binomial_coeffs
            * threshold**n_shared
            * (1 - threshold) ** (TOKENS - n_shared)
        )
        # Pairs sharing fewer tokens are pruned, which uses up to half of the false-negative budget.
        self.fewest_shared = int(
            np.searchsorted(np.cumsum(self._chances), self._allowed / 2)
        )

    def missed(self, depths: Sequence[int]) -> float:
        """Return the miss probability after runs of the given depths."""
        miss_probs = reduce(
            np.multiply, map(self._separated, depths), np.ones(TOKENS + 1)
        )
        miss_probs[: self.fewest_shared] = 1
        return float(self._chances @ miss_probs)

    def further_runs(self, depths: Sequence[int]) -> int:
        """Return the number of additional runs needed to reach the target recall."""
        expected_depth = max(depths, default=INITIAL_DEPTH)
        n_runs = 0
        while self.missed([*depths, *[expected_depth] * n_runs]) > self._allowed:
            n_runs += 1
        return n_runs

    def _separated(self, depth: int) -> np.ndarray:
        """Return the probability of no bucket collision at ``depth``, by shared token count."""
        min_draws, extra_prob = divmod(1 / self.threshold, 1)
        miss_probs = np.zeros(TOKENS + 1)
        for _ in range(depth):
            child_miss_probs = 1 - np.linspace(0, 1, TOKENS + 1) * (1 - miss_probs)
            miss_probs = child_miss_probs**min_draws * (
                1 - extra_prob + extra_prob * child_miss_probs
            )
        return miss_probs


def split_into_leaves(
    signatures: DataFrame, model: RecallModel, seed: int = 0
) -> LeafBuckets:
    """Return the leaf buckets of all runs over the input (``item``, ``signature``, ``bits``)."""
    depths: dict[int, int] = {}
    levels = []
    while n_runs := model.further_runs(list(depths.values())):
        runs = range(len(depths), len(depths) + n_runs)
        for depth, (active_runs, leaves) in enumerate(
            _split_by_level(signatures, runs, model.threshold, seed), 1
        ):
            depths |= dict.fromkeys(active_runs, depth)
            levels.append(leaves)
    return LeafBuckets(
        *(reduce(DataFrame.union, dfs) for dfs in zip(*levels, strict=True))
    )


def _split_by_level(
    signatures: DataFrame, runs: Sequence[int], threshold: float, seed: int
) -> Iterator[tuple[Sequence[int], LeafBuckets]]:
    """Yield the active runs and their leaf buckets at each level."""
    members = signatures.withColumn("run", explode(lit(list(runs))))
    members = members.withColumn("bucket", xxhash64(lit(seed), "run"))
    is_oversized = col("size") > SMALL_BUCKET
    while runs:
        assignments = store(
            drop_singleton_buckets(_assign_child_buckets(members, threshold)),
            crowded=count_if(is_oversized),
        )
        small = assignments.rows.filter(~is_oversized).select("bucket", "size", "item")
        if not assignments.metrics["crowded"]:
            yield runs, LeafBuckets(
                small, small.selectExpr("item", "item AS root").limit(0)
            )
            return
        oversized = assignments.rows.filter(is_oversized)
        density_flags = _flag_dense_buckets(oversized, threshold)
        flagged = oversized.join(with_join_hint(density_flags), ["run", "bucket"])
        yield runs, LeafBuckets(
            small, flagged.filter("is_dense").select("item", "root")
        )
        if runs := density_flags.metrics["unfinished"]:
            to_split = flagged.filter("NOT is_dense").select("run", "bucket", "item")
            members = signatures.join(materialize_lookup(to_split), "item")


def _assign_child_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Assign child buckets. Draws hash the parent, so all its members sample the same positions."""
    min_draws, extra_prob = divmod(1 / threshold, 1)
    uniform_sample = pmod(xxhash64("bucket"), lit(1 << 20)) / (1 << 20)
    draws = sequence(lit(1), int(min_draws) + (uniform_sample < extra_prob).cast("int"))
    position = pmod(xxhash64("bucket", "draw"), lit(TOKENS)).cast("int")
    token = substring("signature", position * TOKEN_BYTES + 1, TOKEN_BYTES)
    child_bucket = xxhash64("bucket", "draw", token).alias("bucket")
    return members.withColumn("draw", explode(draws)).select(
        "run", child_bucket, "item", "bits"
    )


def _flag_dense_buckets(crowded: DataFrame, threshold: float) -> MaterializedTable:
    """Flag dense buckets, estimating mean similarity from each bit's squared mean sign."""
    bit_estimates = (
        f"pow(avg(2 * getbit(bits, {bit}) - 1), 2)" for bit in range(COHESION_BITS)
    )
    mean_similarity = expr(" + ".join(bit_estimates)) / COHESION_BITS
    density_flags = crowded.groupBy("run", "bucket").agg(
        F.min("item").alias("root"),
        (mean_similarity >= DENSE_THRESHOLD_RATIO * threshold).alias("is_dense"),
    )
    return store(
        density_flags, unfinished=collect_set(when(~col("is_dense"), col("run")))
    )
