"""Interval arithmetic on 1-based, closed intervals.

Results are 64-bit, because sums and differences of 32-bit coordinates can overflow.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from strandwork.functions.arithmetic import ColumnOrName, column, div

MAX_POSITION = 2**31 - 1


def interval_length(
    start: ColumnOrName = "start_pos", end: ColumnOrName = "end_pos"
) -> Column:
    """Return the length of a closed interval; zero or negative if the interval is inverted."""
    return column(end).cast("long") - column(start) + 1


def midpoint() -> Column:
    """Return the midpoint of ``start_pos`` and ``end_pos``, rounded down."""
    return expr("(bigint(start_pos) + end_pos) >> 1")


def window_start(position: ColumnOrName, width: int) -> Column:
    """Return the start (1, width + 1, ...) of the window containing a positive position."""
    return div(column(position) - 1, width) * width + 1


def overlap_start() -> Column:
    """Return the start of the row's overlap with ``[other_start, other_end]``."""
    return expr("greatest(start_pos, other_start)")


def overlap_end() -> Column:
    """Return the end of the row's overlap with ``[other_start, other_end]``."""
    return expr("least(end_pos, other_end)")


def overlap_bases() -> Column:
    """Return the length of the row's overlap with ``[other_start, other_end]``."""
    return interval_length(overlap_start(), overlap_end())


def overlaps() -> Column:
    """Check whether the row's two intervals overlap. An inverted interval never overlaps."""
    return overlap_start() <= overlap_end()
