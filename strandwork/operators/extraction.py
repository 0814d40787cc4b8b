"""Extract the sequences of many regions using an equi-join on genome tiles."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from strandwork.functions.dna import CHROMOSOMES
from strandwork.functions.text import concat_in_order, cut, is_ascii
from strandwork.operators.genome import Genome
from strandwork.plans.joins import with_join_hint
from strandwork.plans.projection import with_columns_once
from strandwork.plans.scratch import store

TILE_BASES = 2048
# A region up to this length fits entirely in the tile where it starts and needs no reassembly.
TILE_OVERLAP_BASES = 512

_IS_SHORT = f"_last - _first < {TILE_OVERLAP_BASES}"


class SequenceIndex:
    """A tiled genome, materialized once and reused across extractions.

    Regions have ``chrom``, ``start_pos`` and ``end_pos``. They are clipped to their chromosome,
    and those that do not overlap a chromosome are dropped.
    """

    def __init__(
        self, genome: Genome, recode: Callable[[Column], Column] | None = None
    ):
        """``recode`` is an optional character mapping, applied per tile instead of per region."""
        tiles = genome.tiles(TILE_BASES, TILE_OVERLAP_BASES)
        if recode is not None:
            tiles = tiles.withColumn("bases", recode(col("bases")))
        tiles = tiles.withColumn("_ascii", is_ascii("bases")).withColumnRenamed(
            "bases", "_tile"
        )
        # Only the last tile of a chromosome has no trailing overlap.
        tile_end = "struct(chrom, tile_start + length(_tile) - 1 AS position)"
        chrom_ends_expr = f"to_json(collect_list(if(length(_tile) <= {TILE_BASES}, {tile_end}, null)))"
        tile_table = store(tiles, ends=expr(chrom_ends_expr))
        self._tiles = with_join_hint(tile_table)

        last_tiles = json.loads(tile_table.metrics["ends"])
        chrom_lengths = dict(
            sorted((tile["chrom"], tile["position"]) for tile in last_tiles)
        )
        map_entries = ", ".join(
            f"'{chrom}', {chrom_lengths.get(chrom, 0)}L" for chrom in CHROMOSOMES
        )
        self._last = f"least(end_pos, coalesce(map({map_entries})[chrom], 0L))"

    def on_genome(self, regions: DataFrame) -> DataFrame:
        """Return the regions that overlap a chromosome, for which ``extract`` produces a row."""
        return regions.filter(f"greatest(start_pos, 1) <= {self._last}")

    def wholly_on_genome(self, regions: DataFrame) -> DataFrame:
        """Return the regions fully within a chromosome, which ``extract`` does not clip."""
        return regions.filter(
            f"1 <= start_pos AND start_pos <= end_pos AND end_pos = {self._last}"
        )

    def extract(self, regions: DataFrame) -> DataFrame:
        """Add ``bases``, preserving the genome's case. ``regions`` must have no duplicate rows."""
        clipped = self._clipped(regions)
        short_regions = self._pieces(clipped.filter(_IS_SHORT)).select(
            *regions.columns, "bases"
        )
        long_region_chunks = self._pieces(clipped.filter(f"NOT {_IS_SHORT}")).groupBy(
            *regions.columns
        )
        return short_regions.union(
            long_region_chunks.agg(concat_in_order("piece_no", "bases"))
        )

    def pieces(self, regions: DataFrame) -> DataFrame:
        """Extract ``bases`` in a single pass, skipping the aggregation that rejoins long regions.

        A region of at most ``TILE_OVERLAP_BASES`` yields one row with ``is_whole`` set. A longer
        one yields a row for each tile it overlaps, with a zero-based ``piece_no``.
        """
        return self._pieces(self._clipped(regions)).drop("_first", "_last")

    def _clipped(self, regions: DataFrame) -> DataFrame:
        clipped = with_columns_once(
            regions, _first="greatest(start_pos, 1L)", _last=self._last
        )
        return clipped.filter("_first <= _last")

    def _pieces(self, clipped: DataFrame) -> DataFrame:
        first_tile = f"(_first - 1) div {TILE_BASES} * {TILE_BASES} + 1"
        tile_starts = (
            f"sequence({first_tile}, if({_IS_SHORT}, _first, _last), {TILE_BASES})"
        )
        offset = "greatest(_first - tile_start, 0)"
        end = f"least(_last - tile_start + 1, if({_IS_SHORT}, null, {TILE_BASES}))"
        bases = cut("_tile", expr(f"{offset} + 1"), expr(f"{end} - {offset}"), "_ascii")
        is_whole = expr(f"{_IS_SHORT} AS is_whole")
        return (
            clipped.selectExpr(
                "*", f"posexplode({tile_starts}) AS (piece_no, tile_start)"
            )
            .join(self._tiles, ["tile_start", "chrom"])
            .select(*clipped.columns, "piece_no", is_whole, bases.alias("bases"))
        )
