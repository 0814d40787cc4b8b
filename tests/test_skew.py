"""Tests for data skew: work stays distributed when one file, locus or k-mer has most rows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from strandwork.jobs import read_screening
from strandwork.operators.extraction import SequenceIndex
from strandwork.operators.kmer_counts import count_codes_per_chunk, count_codes
from strandwork.operators.kmers import lookup_kmers
from strandwork.operators.overlaps import IntervalIndex
from strandwork.plans.ordering import with_line_number
from strandwork.plans.scratch import store
from tests.support import (
    fasta_lines,
    make_dataframe,
    make_study,
    random_dna,
    rows,
    settings,
)

ROWS = 60_000


@pytest.fixture
def small_partitions(spark):
    """Scale AQE partition size thresholds down to the test data and disable coalescing."""
    aqe_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 10_000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 10_000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, aqe_conf):
        yield


@pytest.fixture
def pile_up(spark, small_partitions, without_broadcast):
    columns = (
        "id",
        "'chr1' AS chrom",
        "1 + id % 50 AS start_pos",
        "170 + id % 30 AS end_pos",
    )
    return spark.range(0, ROWS, 1, 8).selectExpr(*columns)


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def test_line_numbering_of_single_file_is_distributed_across_tasks(
    spark, small_partitions
):
    lines_df = spark.range(20 * ROWS).selectExpr("id AS line_id", "'only' AS file_path")
    row_counts = count_rows_per_partition(
        with_line_number(lines_df).filter("line_no = line_id + 1")
    )
    assert sum(row_counts) == 20 * ROWS and max(row_counts) < sum(row_counts) / 3


def test_hot_tile_is_distributed_across_tasks(spark, pile_up):
    study = make_study(
        spark, reference_lines={"chr1.fa": fasta_lines("x", random_dna(5000, 1))}
    )
    bases_df = SequenceIndex(study.genome).extract(pile_up)
    row_counts = count_rows_per_partition(
        bases_df.filter("length(bases) = end_pos - start_pos + 1")
    )
    assert sum(row_counts) == ROWS and max(row_counts) < ROWS / 3


def test_hot_cell_self_join_is_distributed_without_duplicating_rows(pile_up):
    row_counts = count_rows_per_partition(
        IntervalIndex.outline_of(pile_up).hits(pile_up)
    )
    assert sum(row_counts) == ROWS and max(row_counts) < ROWS / 3


@pytest.mark.parametrize("k", [3, 21])
@pytest.mark.parametrize("tasks", [1, 16])
def test_hot_kmer_is_preaggregated_to_one_row_per_chunk(spark, k, tasks):
    reads_df = spark.range(0, 1000 * tasks, 1, tasks).select(
        lit("A" * (99 + k)).alias("bases")
    )
    assert (
        rows(count_codes_per_chunk(reads_df, k, None, "canonical"))
        == [(0, 100_000)] * tasks
    )
    assert rows(count_codes(reads_df, k)) == [(0, 100_000 * tasks)]


def test_hot_kmer_lookup_is_distributed_across_tasks(spark, pile_up):
    lookup_table = store(make_dataframe(spark, "code long, value long", [(0, 7)]))
    matches_df = lookup_kmers(
        pile_up.withColumn("bases", lit("A" * 21)), lookup_table, 21
    )
    row_counts = count_rows_per_partition(matches_df.filter("id + value >= 7"))
    assert sum(row_counts) == ROWS and max(row_counts) < ROWS / 3


def test_reads_are_deduplicated_before_placement(spark, monkeypatch, without_broadcast):
    def spy_voted_places(sequences_df, *args):
        input_counts.append(sequences_df.count())
        return original_voted_places(sequences_df, *args)

    input_counts = []
    original_voted_places = read_screening._voted_places
    monkeypatch.setattr(read_screening, "_voted_places", spy_voted_places)
    genome = random_dna(3000, "genome")
    starts = [*range(2000), *[7] * 1000]
    study = make_study(
        spark,
        reference_lines={"chr1.fa": fasta_lines("x", genome)},
        read_lines={"s.fa": [genome[start : start + 50] for start in starts]},
    )
    placements_df = read_screening.place_reads_on_reference(spark, study)
    assert rows(placements_df, "start_pos", "votes") == sorted(
        (start + 1, 30) for start in starts
    )
    assert input_counts == [2000]
