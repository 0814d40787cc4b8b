"""De Bruijn graph construction and compaction into unitigs.

Edges connect k-mers that overlap by ``k - 1`` bases. A k-mer and its reverse complement are
separate nodes. A *path* is a row that represents consecutive nodes:

* ``head`` and ``tail``: the codes of its first and last nodes;
* ``letters``: the last base of each node;
* ``count_sum``: the sum of its nodes' counts;
* ``least_node`` and ``least_mirror``: the smallest code among its nodes and among their reverse
  complements. These distinguish a path from its counterpart on the opposite strand.
"""

import math
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    octet_length,
    position,
    repeat,
    shiftright,
    stack,
    substring,
    when,
    xxhash64,
)

from strandwork.functions.kmer_codes import decode_kmer, reverse_complement_code
from strandwork.operators.kmer_counts import count_codes
from strandwork.plans.batches import map_chunks
from strandwork.plans.partitions import full_width
from strandwork.plans.projection import with_columns_once
from strandwork.plans.scratch import MaterializedTable, keeping_last_table, store

PATH_COLUMNS = ["head", "tail", "letters", "count_sum", "least_node", "least_mirror"]
PATHS_PER_TASK = 250_000
BASES_PER_LOAD_UNIT = 256
MINIMIZER_BASES = 11

# A linked path also has ``previous``, its predecessor's tail, and ``hook``, the join key that
# matches its successor's ``previous``. Each is _END at the corresponding end of the unitig.
_END = -1
_LINKED_SCHEMA = (
    "previous bigint, hook bigint, head bigint, tail bigint, letters string, count_sum bigint, "
    "least_node bigint, least_mirror bigint"
)


def build_frequent_nodes(reads: DataFrame, k: int, min_count: int) -> MaterializedTable:
    """Build single-node paths for k-mers seen at least ``min_count`` times across both strands.

    Only the canonical counts are materialized. Each row is read back as two paths, each twice
    the size of the stored row.
    """
    if k % 2 == 0:
        raise ValueError(
            "k must be odd, so that no k-mer is its own reverse complement"
        )
    counts = store(count_codes(reads, k, above=min_count - 1))
    both_strands = counts.rows.withColumn(
        "mirror", reverse_complement_code("code", k)
    ).selectExpr("kmer_count", "stack(2, code, mirror, mirror, code) AS (node, mirror)")
    last_base = decode_kmer(col("node").bitwiseAND(3), 1)
    nodes = both_strands.select(
        "node", "node", last_base, "kmer_count", "node", "mirror"
    )
    size_stats = {
        "row_count": 2 * counts.row_count,
        "memory_bytes": 4 * counts.memory_bytes,
    }
    return replace(counts, rows=nodes.toDF(*PATH_COLUMNS), **size_stats)


def entry_junction() -> Column:
    """Return the code of a path's first ``k - 1`` bases."""
    return shiftright("head", 2)


def exit_junction(k: int) -> Column:
    """Return the code of a path's last ``k - 1`` bases."""
    return col("tail").bitwiseAND(4 ** (k - 1) - 1)


def explode_junctions(paths: DataFrame, k: int) -> DataFrame:
    """Emit a row for each path's entry ``junction`` (``leaves`` is true) and one for its exit.

    At most eight rows share a junction, one per base and direction.
    """
    ends = stack(lit(2), entry_junction(), lit(True), exit_junction(k), lit(False))
    return paths.select("*", ends.alias("junction", "leaves"))


@keeping_last_table()
def join_unbranched(
    paths: MaterializedTable, k: int, may_follow: str = "true"
) -> MaterializedTable:
    """Merge paths across non-branching junctions and flag cycles with ``is_ring``.

    Each iteration shuffles unfinished paths into bounded-size partitions and merges the neighbours
    within each one. The first partitions by minimizer, which long runs of nodes share. Later ones
    partition by a random endpoint, which colocates a third of all neighbours, so the number of
    iterations is logarithmic.

    For a subgraph, the ``may_follow`` predicate must select the paths whose entry junction has all
    its incident paths in the input. Only those paths are merged with a predecessor.
    """
    num_partitions = (
        1
        + (paths.row_count + paths.memory_bytes // BASES_PER_LOAD_UNIT)
        // PATHS_PER_TASK
    )
    if num_partitions > 1:
        num_partitions = max(num_partitions, full_width(paths.rows))
    partitioned = _link_predecessors(
        _partition_ends_by_minimizer(paths.rows, k, num_partitions), expr(may_follow)
    )
    is_finished = col("previous") == col("hook")
    finished = []
    while num_partitions:
        merged = map_chunks(
            partitioned,
            _merge_linked_paths,
            _LINKED_SCHEMA,
            chunk_rows=2 * PATHS_PER_TASK,
        )
        materialized = store(
            merged, load=F.sum(when(~is_finished, _memory_load()).otherwise(0))
        )
        finished.append(materialized.rows.filter(is_finished))
        pending = materialized.rows.filter(~is_finished)
        num_partitions = math.ceil((materialized.metrics["load"] or 0) / PATHS_PER_TASK)
        partitioned = pending.repartition(
            max(num_partitions, 1), _random_end(len(finished))
        )
    is_cycle = (col("hook") != _END).alias("is_ring")
    return store(reduce(DataFrame.union, finished).select(*PATH_COLUMNS, is_cycle))


def decode_single_strand(unitigs: DataFrame, k: int) -> DataFrame:
    """Decode one unitig from each reverse-complement pair.

    Returns ``first_kmer``, ``bases``, ``node_count`` and ``mean_count``. Circular unitigs are
    rotated to start at their smallest node.
    """
    node_count = F.length("letters")

    def decode_path(first_node: str, last_bases: Column) -> Column:
        return concat(substring(decode_kmer(first_node, k), 1, k - 1), last_bases)

    unrotated = decode_path("head", col("letters"))
    cycle_start = position(decode_kmer("least_node", k), unrotated)
    rotated = decode_path(
        "least_node", substring(repeat("letters", 2), cycle_start, node_count)
    )
    return (
        unitigs.filter("least_node <= least_mirror")
        .withColumn("bases", when(col("is_ring"), rotated).otherwise(unrotated))
        .select(
            substring("bases", 1, k).alias("first_kmer"),
            "bases",
            node_count.cast("long").alias("node_count"),
            (col("count_sum") / node_count).alias("mean_count"),
        )
    )


def _partition_ends_by_minimizer(
    paths: DataFrame, k: int, num_partitions: int
) -> DataFrame:
    """Return ``explode_junctions`` rows partitioned by the junction's ``minimizer``.

    A path is shuffled once if both junctions share a minimizer, as they do for most nodes.
    Otherwise, a copy with empty ``letters`` is sent to the partition of its exit junction.
    """
    with_minimizers = with_columns_once(
        paths,
        entry=_minimizer("shiftright(head, 2)", k - 1),
        exit=_minimizer("tail", k - 1),
    )
    replicated = (
        with_minimizers.withColumn(
            "minimizer", explode(array_distinct(array("entry", "exit")))
        )
        .withColumns({end: col(end) == col("minimizer") for end in ("entry", "exit")})
        .withColumn("letters", when(col("entry"), col("letters")).otherwise(""))
    )
    return explode_junctions(
        replicated.repartition(num_partitions, "minimizer"), k
    ).filter("if(leaves, entry, exit)")


def _link_predecessors(ends: DataFrame, may_follow: Column) -> DataFrame:
    """Link each path to its predecessor and terminate each unitig with an empty sentinel path."""
    junction_window = Window.partitionBy("minimizer", "junction")
    is_outgoing = col("leaves")
    is_unbranched = col("unbranched")
    ends = ends.withColumns(
        {
            "unbranched": (
                count_if(is_outgoing & may_follow).over(junction_window) == 1
            )
            & (count_if(~is_outgoing).over(junction_window) == 1)
            & (count("*").over(junction_window) == 2),
            "arriving": F.max(when(~is_outgoing, col("tail"))).over(junction_window),
        }
    )
    previous = (
        when(~is_outgoing, col("tail"))
        .when(is_unbranched, col("arriving"))
        .otherwise(_END)
    )
    return ends.filter(is_outgoing | ~is_unbranched).select(
        previous.alias("previous"),
        when(is_outgoing, col("tail")).otherwise(_END).alias("hook"),
        "head",
        "tail",
        when(is_outgoing, col("letters")).otherwise("").alias("letters"),
        when(is_outgoing, col("count_sum")).otherwise(0).alias("count_sum"),
        "least_node",
        "least_mirror",
    )


def _memory_load() -> Column:
    """Estimate a path's memory footprint, in units of one short path."""
    return 1 + octet_length("letters") / BASES_PER_LOAD_UNIT


def _minimizer(code: str, k: int) -> Column:
    length = min(MINIMIZER_BASES, k)
    shifts = range(0, 2 * (k - length) + 1, 2)
    hash_exprs = (
        f"hash(shiftright({code}, {shift}) & {4**length - 1})" for shift in shifts
    )
    return expr(f"array_min(array({', '.join(hash_exprs)}))")


def _random_end(seed: int) -> Column:
    ends = (col("previous"), col("hook"))
    return least(*(when(end != _END, xxhash64(end, lit(seed))) for end in ends))


def _merge_linked_paths(paths: pa.Table) -> pa.Table:
    """Concatenate each chain of consecutive linked paths within a task."""
    indices = np.arange(paths.num_rows)
    matches = pc.index_in(paths["previous"], paths["hook"]).fill_null(-1).to_numpy()
    predecessors = np.where(
        (matches < 0) | (paths["previous"].to_numpy() == _END), indices, matches
    )
    roots, distances = _rank_along_chains(predecessors)

    order = np.lexsort((distances, roots))
    paths = paths.take(order)
    starts = np.flatnonzero(distances[order] == 0)
    offsets = np.append(starts, paths.num_rows).astype(np.int32)
    letters = pa.ListArray.from_arrays(
        offsets, paths["letters"].combine_chunks().cast(pa.string())
    )
    return pa.table(
        {
            "previous": paths["previous"].take(starts),
            "hook": paths["hook"].take(offsets[1:] - 1),
            "head": paths["head"].take(starts),
            "tail": paths["tail"].take(offsets[1:] - 1),
            "letters": pc.binary_join(letters, ""),
            "count_sum": np.add.reduceat(paths["count_sum"].to_numpy(), starts),
            "least_node": np.minimum.reduceat(paths["least_node"].to_numpy(), starts),
            "least_mirror": np.minimum.reduceat(
                paths["least_mirror"].to_numpy(), starts
            ),
        }
    )


def _rank_along_chains(before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's chain root and distance from it, using pointer doubling.

    ``before`` holds predecessor indices, and a root is its own predecessor. Each cycle is broken
    at its lowest index.
    """
    indices = np.arange(len(before))
    roots = before
    distances = (before != indices).astype(np.int64)
    min_indices = indices
    for _ in range(len(before).bit_length()):
        if np.array_equal(before[roots], roots):
            return roots, distances
        min_indices = np.minimum(min_indices, min_indices[roots])
        roots, distances = roots[roots], distances + distances[roots]
    is_cycle_start = (before[roots] != roots) & (min_indices == indices)
    if not is_cycle_start.any():
        return roots, distances
    return _rank_along_chains(np.where(is_cycle_start, indices, before))
