"""Running totals and row numbers within groups of any size.

A window over a whole file, sample or chromosome would run in a single task. Instead, each window
covers a bounded block, and the totals of the preceding blocks are joined in.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from strandwork.plans.joins import materialize_lookup
from strandwork.plans.scratch import materialize

Aggregate = Callable[[str], Column]

# Rows whose positions differ only in this many low-order bits belong to the same block.
BLOCK_BITS = 16
# Sparse 64-bit positions can produce nearly as many blocks as rows. Grouping the blocks into
# outer blocks limits every window partition to 2^26 rows.
OUTER_BLOCK_BITS = 26


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    are_blocks: bool = False,
    **totals: tuple[Aggregate, Column],
) -> DataFrame:
    """Add a column per named total that aggregates all preceding rows in the group.

    Each total is either ``(F.sum, value)``, which is 0 for the first row, or ``(F.max, value)``,
    which is null for the first row. The last ``order`` column must be an integer that is unique
    within its group; any earlier ones should have low cardinality per group. Set ``are_blocks`` if
    each row is already a block-level aggregate and each group is small enough for one window.
    """
    level_bits = [] if are_blocks else [BLOCK_BITS]
    if level_bits and dict(rows.dtypes)[order[-1]] == "bigint":
        level_bits.append(OUTER_BLOCK_BITS)
    with_values = rows.withColumns({name: value for name, (_, value) in totals.items()})
    aggregates = {name: aggregate for name, (aggregate, _) in totals.items()}
    return _scan(with_values, list(keys), list(order), aggregates, level_bits)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group. See ``with_running_totals`` for ``order`` constraints."""
    counted = with_running_totals(rows, keys, order, **{output_col: (F.sum, lit(1))})
    return counted.withColumn(output_col, col(output_col) + 1)


def with_line_number(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the 1-based line number within each file, if it is missing."""
    if "line_no" in lines.columns:
        return lines
    return with_row_number(lines, ["file_path"], ["line_id"], "line_no")


def with_sorted_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by arbitrary columns, including strings.

    Each range partition is one block. Partition boundaries come from random sampling, so the
    sorted rows are materialized before they are counted.
    """
    sorted_df = materialize(
        rows.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_block": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_block"))
    offsets = (
        sorted_df.groupBy(*keys, "_block")
        .agg(count("*").alias("_rows"), F.max(output_col).alias("_last"))
        .select(*keys, "_block", (running_count - col("_last")).alias("_offset"))
    )
    with_offsets = sorted_df.join(materialize_lookup(offsets), [*keys, "_block"])
    return with_offsets.withColumn(output_col, col(output_col) + col("_offset")).drop(
        "_block", "_offset"
    )


def _scan(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    aggregates: Mapping[str, Aggregate],
    level_bits: Sequence[int],
) -> DataFrame:
    """Replace each value with its exclusive prefix aggregate, recursing once per block level."""
    if not level_bits:
        return _prefix_scan(rows, keys, order, aggregates)
    *leading_cols, position_col = order
    block_col = f"_block{len(level_bits)}"
    block_keys = [block_col, *keys, *leading_cols]
    with_block = rows.withColumn(block_col, shiftright(position_col, level_bits[0]))
    block_totals = with_block.groupBy(*block_keys).agg(
        *(aggregate(name).alias(name) for name, aggregate in aggregates.items())
    )
    carry_totals = _scan(
        block_totals, keys, [*leading_cols, block_col], aggregates, level_bits[1:]
    )
    carry_names = {name: f"_carried_{name}" for name in aggregates}
    return (
        _prefix_scan(with_block, block_keys, [position_col], aggregates)
        .join(carry_totals.withColumnsRenamed(carry_names), block_keys, "left")
        .withColumns(
            {
                name: _combine(aggregate, col(name), col(carry_names[name]))
                for name, aggregate in aggregates.items()
            }
        )
        .drop(block_col, *carry_names.values())
    )


def _prefix_scan(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def running_total(name: str, aggregate: Aggregate) -> Column:
        value = aggregate(name).over(window)
        return coalesce(value, lit(0)) if aggregate is F.sum else value

    return rows.withColumns(
        {name: running_total(name, aggregate) for name, aggregate in aggregates.items()}
    )


def _combine(aggregate: Aggregate, left: Column, right: Column) -> Column:
    if aggregate is F.sum:
        return left + right
    if aggregate is F.max:
        return greatest(left, right)
    raise ValueError("Running totals support F.sum and F.max")
