"""Interval overlap joins implemented as equi-joins on grid cells.

Each interval on the *indexed* side is replicated to the cells it overlaps and to the preceding
cell. A *probe* interval no longer than a cell then finds every match exactly once in the cell where
it starts. The probe side, usually the larger one, therefore needs no replication or deduplication,
and Spark's native semi and anti joins apply directly.

Longer probes use coarser grids, up to one cell per chromosome. An indexed interval that would span
too many cells of a grid is only indexed on coarser ones, the finest of which is its *tier*. A probe
looks up one cell per tier in use, and there is rarely more than one tier.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from strandwork.functions.intervals import overlaps
from strandwork.plans.joins import with_join_hint
from strandwork.plans.scratch import store

DEFAULT_GRID_SIZE = 512
# Cell size at each level below the chromosome-wide grid, as a multiple of the grid size.
GRID_FACTORS = (1, 16, 256, 4096)
MAX_CELLS_PER_INTERVAL = 4096

# Offset added to positions so that negative ones are binned the same way as positive ones.
_ORIGIN = 2**44
_CELL_KEYS = ["_cell", "_level", "_tier"]


class IntervalIndex:
    """Grid index for interval overlap joins. Results do not depend on the grid size.

    Both sides need ``start_pos``, ``end_pos`` and the equi-join keys in ``on``. The output gives
    the indexed interval's bounds as ``other_start`` and ``other_end``.
    """

    def __init__(
        self,
        intervals: DataFrame,
        on: Sequence[str] = ("chrom",),
        grid_size: int = DEFAULT_GRID_SIZE,
        outline: bool = False,
        only_for: DataFrame | None = None,
    ):
        """Index the intervals, keeping all their columns.

        With ``outline``, the index only reports whether an overlap exists for each combination of
        the remaining columns. Intervals that no probe can distinguish are merged, which bounds the
        number of entries per cell regardless of pileup depth.

        If given, ``only_for`` must contain every interval that will probe the index. It is scanned
        once so that unused grid levels can be skipped, which helps when the indexed side is also large.
        """
        if grid_size < 1:
            raise ValueError(f"grid_size must be positive, got {grid_size}")
        self._on = list(on)
        self._sizes = [min(grid_size, 2**32) * factor for factor in GRID_FACTORS] + [
            2 * _ORIGIN
        ]
        entries = self._entries(intervals)
        if only_for is not None:
            level_mask = (
                only_for.selectExpr(f"bit_or(1 << {self._finest_level(1)})").first()[0]
                or 0
            )
            entries = entries.filter(
                f"_level = _tier OR getbit({level_mask}, _level) = 1"
            )
        materialized = store(
            self._outlined(entries) if outline else entries,
            tiers=expr("bit_or(1 << _tier)"),
        )
        self._index = with_join_hint(materialized)
        tier_mask = materialized.metrics["tiers"] or 1
        self._tiers = [
            tier for tier in range(len(self._sizes)) if tier_mask >> tier & 1
        ]

    @classmethod
    def outline_of(
        cls, intervals: DataFrame, grid_size: int = DEFAULT_GRID_SIZE
    ) -> Self:
        """Build an index of the covered regions for use with ``hits`` and ``misses``."""
        regions = intervals.select("chrom", "start_pos", "end_pos")
        return cls(regions, grid_size=grid_size, outline=True)

    def pairs(self, probes: DataFrame, keep_misses: bool = False) -> DataFrame:
        """Return one row per overlapping pair of probe and indexed interval.

        With ``keep_misses``, a probe also gets a null-padded row for each tier with no match.
        """
        tier = (
            lit(self._tiers[0]) if len(self._tiers) == 1 else explode(lit(self._tiers))
        )
        return self._join(probes, tier, "left" if keep_misses else "inner")

    def summarize(self, probes: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row per distinct probe, with aggregates over its matching intervals.

        Unmatched probes are kept. The aggregates must ignore rows whose indexed columns are null.
        """
        return (
            self.pairs(probes, keep_misses=True)
            .groupBy(*probes.columns)
            .agg(*aggregates)
        )

    def hits(self, probes: DataFrame) -> DataFrame:
        """Return probes that overlap any indexed interval, preserving duplicates (semi join)."""
        matches = []
        for tier in self._tiers:
            matches.append(self._join(probes, lit(tier), "left_semi"))
            probes = self._join(probes, lit(tier), "left_anti")
        return reduce(DataFrame.unionByName, matches)

    def misses(self, probes: DataFrame) -> DataFrame:
        """Return probes that overlap no indexed interval (anti join)."""
        for tier in self._tiers:
            probes = self._join(probes, lit(tier), "left_anti")
        return probes

    def _join(self, probes: DataFrame, tier: Column, how: str) -> DataFrame:
        """Join probes to the index, matching each pair only on the finest grid that fits both."""
        binned = (
            probes.withColumn("_tier", tier)
            .selectExpr("*", f"greatest({self._finest_level(1)}, _tier) AS _level")
            .selectExpr("*", f"{self._cell_of('start_pos')} AS _cell")
        )
        index_keys = {name: f"_indexed_{name}" for name in [*_CELL_KEYS, *self._on]}
        same_cell = expr(
            " AND ".join(f"{name} = {index_keys[name]}" for name in index_keys)
        )
        index = self._index.withColumnsRenamed(index_keys)
        return binned.join(index, same_cell & overlaps(), how).drop(
            *_CELL_KEYS, *index_keys.values()
        )

    def _entries(self, intervals: DataFrame) -> DataFrame:
        first_cell = f"greatest({self._cell_of('start_pos')} - 1, 0)"
        return (
            intervals.filter("start_pos <= end_pos")
            .selectExpr("*", f"{self._finest_level(MAX_CELLS_PER_INTERVAL)} AS _tier")
            .selectExpr(
                "*", f"explode(sequence(_tier, {len(self._sizes) - 1})) AS _level"
            )
            .selectExpr(
                "*",
                f"explode(sequence({first_cell}, {self._cell_of('end_pos')})) _cell",
            )
            .withColumnsRenamed({"start_pos": "other_start", "end_pos": "other_end"})
        )

    def _outlined(self, entries: DataFrame) -> DataFrame:
        """Merge entries into their bounding interval when no probe in the cell fits between them.

        This applies to entries that all start before the cell, entries that all start after it, and
        entries whose starts differ by less than the grid's minimum probe length.
        """
        cell_size = _level_lookup_expr(self._sizes)
        start_in_cell = f"least(greatest(other_start + {_ORIGIN} - _cell * {cell_size}, 0), {cell_size})"
        cluster = expr(
            f"{start_in_cell} div {_level_lookup_expr([1, *self._sizes[:-1]])} AS _cluster"
        )
        keys = [
            name for name in entries.columns if name not in ("other_start", "other_end")
        ]
        bounds = F.min("other_start").alias("other_start"), F.max("other_end").alias(
            "other_end"
        )
        return entries.groupBy(*keys, cluster).agg(*bounds).drop("_cluster")

    def _finest_level(self, max_cells: int) -> str:
        """Return SQL for the finest level where the interval is at most ``max_cells`` cells long."""
        cases = " ".join(
            f"WHEN bigint(end_pos) - start_pos < {cell_size * max_cells} THEN {level}"
            for level, cell_size in enumerate(self._sizes[:-1])
        )
        return f"CASE {cases} ELSE {len(self._sizes) - 1} END"

    def _cell_of(self, position: str) -> str:
        return f"(({position} + {_ORIGIN}) div {_level_lookup_expr(self._sizes)})"


def _level_lookup_expr(values: Sequence[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})[_level]"
