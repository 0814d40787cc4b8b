"""Remove paths from a k-mer graph at a cost proportional to the change, not the graph size.

Edits are merged on read: the base table is left in place, and a small table of edits overrides its
paths by ``head``. An edit with a null ``tail`` is a tombstone for a deleted path.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from strandwork.operators.kmer_graph import explode_junctions, join_unbranched
from strandwork.plans.joins import with_join_hint_for_size
from strandwork.plans.scratch import (
    FIELD_BYTES,
    ROW_BYTES,
    MaterializedTable,
    keeping_last_table,
    store,
)

# Compact the edits into a new base table once there is more than one edit per this many paths.
PATHS_PER_EDIT = 32

_KEY_BYTES = ROW_BYTES + FIELD_BYTES


@dataclass(frozen=True)
class EditedGraph:
    """A base table of ``join_unbranched`` paths (``written``) plus any later ``edits``."""

    k: int
    written: MaterializedTable
    edits: MaterializedTable | None = None

    def paths(self) -> DataFrame:
        """Return all current paths, with edits applied."""
        if self.edits is None:
            return self.written.rows
        unchanged_paths = self.written.rows.join(
            _heads(self.edits), "head", "left_anti"
        )
        return unchanged_paths.unionByName(self.edits.rows.filter("tail IS NOT NULL"))

    def junctions(self, paths: MaterializedTable) -> DataFrame:
        """Return the ``junction`` at each end of ``paths``, hinted as a semi-join's small side."""
        junctions = explode_junctions(paths.rows, self.k).select("junction")
        return with_join_hint_for_size(junctions, 2 * paths.row_count * _KEY_BYTES)

    def ends_beside(self, paths: MaterializedTable) -> DataFrame:
        """Return ``explode_junctions`` of the current paths, filtered to junctions of ``paths``."""

        def get_adjacent_ends(df: DataFrame) -> DataFrame:
            return explode_junctions(df, self.k).join(
                self.junctions(paths), "junction", "left_semi"
            )

        ends = get_adjacent_ends(self.written.rows)
        if self.edits is None:
            return ends
        unchanged_ends = ends.join(self.edits.rows.hint("merge"), "head", "left_anti")
        return unchanged_ends.unionByName(
            get_adjacent_ends(self.edits.rows.filter("tail IS NOT NULL"))
        )

    def without(
        self, removed: MaterializedTable
    ) -> tuple[EditedGraph, MaterializedTable]:
        """Remove paths identified by ``head`` and ``tail``, then merge those that no longer branch.

        Returns the new graph and the removed paths' neighbours after merging. Releases any of this
        graph's tables that the new graph does not need.
        """
        dedup_condition = col("leaves") == F.max("leaves").over(
            Window.partitionBy("head")
        )
        ends = (
            self.ends_beside(removed).withColumn("once", dedup_condition).filter("once")
        )
        affected = store(
            ends.drop("junction", "once").withColumnRenamed("leaves", "entry_touched")
        )
        neighbours = replace(
            affected, rows=affected.rows.join(_heads(removed), "head", "left_anti")
        )
        merged = join_unbranched(neighbours, self.k, may_follow="entry_touched")

        edits = affected.rows.select("head").join(
            merged.rows.hint("merge"), "head", "left"
        )
        if self.edits is not None:
            edits = edits.unionByName(
                self.edits.rows.join(_heads(affected), "head", "left_anti")
            )
        graph = self._with_edits(edits)
        for table in (affected, self.written, self.edits):
            if table is not None and table is not graph.written:
                table.release()
        return graph, merged

    @keeping_last_table()
    def _with_edits(self, edits: DataFrame) -> EditedGraph:
        graph = replace(self, edits=store(edits))
        if graph.edits.row_count * PATHS_PER_EDIT <= self.written.row_count:
            return graph
        return EditedGraph(self.k, store(graph.paths()))


def _heads(paths: MaterializedTable) -> DataFrame:
    return with_join_hint_for_size(
        paths.rows.select("head"), paths.row_count * _KEY_BYTES
    )
