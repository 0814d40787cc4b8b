"""Structured Streaming jobs.

Each job reads streaming input from ``deliveries`` and static tables from the study. Without
``deliveries``, it streams the study's own line table: in place if the table is a directory (which
may receive new files), otherwise from a copy. Results and checkpoints are both stored in
``output``, which defaults to a scratch directory. Rerunning a job with the same output and source
resumes from its checkpoint with exactly-once semantics. Late data is always accepted, so there are
no watermarks. Each job returns the contents of its output when the stream terminates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hour,
    lower,
    timestamp_add,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from strandwork.functions.intervals import interval_length
from strandwork.jobs.fragments import MOLECULE_COLUMNS
from strandwork.operators import bed
from strandwork.operators.extraction import SequenceIndex
from strandwork.operators.kmers import explode_kmers
from strandwork.operators.overlaps import IntervalIndex
from strandwork.operators.reads import parse_reads
from strandwork.operators.samples import distinct_sample_files
from strandwork.plans.joins import materialize_lookup
from strandwork.plans.names import distinct_names
from strandwork.plans.ordering import with_line_number
from strandwork.plans.scratch import new_scratch_path
from strandwork.sinks.commits import CommittedOutput
from strandwork.sources.storage import Storage
from strandwork.sources.tables import table_path
from strandwork.sources.text import read_lines
from strandwork.streaming.current_table import MergeOnReadTable
from strandwork.streaming.deliveries import Deliveries
from strandwork.study import TARGETS_FILE, Study, StudySource

SEQUENCE_SCHEMA = (
    "sample_uuid string, line_id bigint, chrom string, start_pos int, end_pos int, bases string, "
    "file_path string"
)


def kmer_count_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the ``stream_kmer_counts`` output table, readable while the stream runs."""
    schema = "sample_uuid string, kmer string, kmer_count bigint"
    return MergeOnReadTable(spark, output, schema, ["sample_uuid", "kmer"])


def hourly_yield_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the ``stream_hourly_yield`` output table, readable while the stream runs."""
    schema = (
        "sample_uuid string, hour_start timestamp_ntz, "
        "fragment_count bigint, base_count bigint, rejected_count bigint"
    )
    return MergeOnReadTable(spark, output, schema, ["sample_uuid", "hour_start"])


def saturation_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the ``stream_library_saturation`` output table, readable while the stream runs."""
    schema = "file_path string, fragment_count bigint, molecule_count bigint, singleton_count bigint"
    return MergeOnReadTable(spark, output, schema, ["file_path"])


def stream_kmer_counts(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    deliveries: Deliveries | None = None,
    k: int = 6,
    above: int = 2,
) -> DataFrame:
    """Incrementally update per-sample k-mer counts as read files arrive.

    The output table stores all counts; only those greater than ``above`` are returned.
    """
    output, deliveries = _prepare_stream(spark, study, "read_lines", output, deliveries)
    kmers_df = explode_kmers(
        parse_reads(deliveries.lines(spark)).select("sample_uuid", "bases"), k
    )
    counts_df = kmers_df.groupBy("sample_uuid", "kmer").agg(
        count("*").alias("kmer_count")
    )
    table = kmer_count_table(spark, output)
    deliveries.run(spark, output, counts=_create_update_writer(counts_df, table.update))
    return table.rows().filter(col("kmer_count") > above)


def stream_intersect_targets(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    deliveries: Deliveries | None = None,
    targets: str = TARGETS_FILE,
) -> DataFrame:
    """Emit on-target BED records as they arrive, deduplicated within each file.

    New records are appended to the table ``records``, and malformed lines to ``quarantine``.
    """
    study = Study.of(spark, study)
    output, deliveries = _prepare_stream(spark, study, "bed_lines", output, deliveries)
    lines_df = deliveries.lines(spark)
    target_index = IntervalIndex.outline_of(bed.records(study.track_lines(targets)))
    records_df = target_index.hits(
        bed.records(lines_df).drop("line_id")
    ).dropDuplicates()
    deliveries.run(
        spark,
        output,
        records=_create_append_writer(records_df, f"{output}/records"),
        quarantine=_create_append_writer(
            bed.get_rejected_lines(lines_df, "record"), f"{output}/quarantine"
        ),
    )
    return spark.read.schema(records_df.schema).parquet(
        Storage(spark).literal(f"{output}/records")
    )


def stream_extract_sequences(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    deliveries: Deliveries | None = None,
) -> DataFrame:
    """Extract lowercase sequences for each sample's BED lines as they arrive.

    Each batch is appended as a table partitioned by sample. Lines that are not valid regions go to
    ``quarantine``. The genome is tiled once, when the stream starts. For text sources, ``line_id``
    is the line number within the file, and the result also includes ``file_path``.
    """
    study = Study.of(spark, study)
    output, deliveries = _prepare_stream(spark, study, "bed_lines", output, deliveries)
    is_text = deliveries.file_format == "text"
    index = SequenceIndex(study.genome)
    sample_files_df = materialize_lookup(distinct_sample_files(study.manifest()))
    sink = CommittedOutput(spark, output, SEQUENCE_SCHEMA)

    def append_batch(batch_df: DataFrame, batch_no: int) -> None:
        if not sink.has(batch_no):
            if is_text:
                numbered_df = with_line_number(
                    read_lines(spark, distinct_names(batch_df, "file_path"))
                )
                batch_df = numbered_df.withColumn("line_id", col("line_no"))
            regions_df = bed.parse_regions(batch_df).join(sample_files_df, "file_path")
            sequences_df = index.extract(regions_df).withColumn("bases", lower("bases"))
            rebalanced_df = sequences_df.hint("rebalance", "sample_uuid")
            sink.commit(batch_no, rebalanced_df, partition_by=["sample_uuid"])

    lines_df = deliveries.lines(spark)
    deliveries.run(
        spark,
        output,
        sequences=lines_df.writeStream.foreachBatch(append_batch),
        quarantine=_create_append_writer(
            bed.get_rejected_lines(lines_df, "region"), f"{output}/quarantine"
        ),
    )
    extracted_df = sink.read(sink.commits())
    return extracted_df if is_text else extracted_df.drop("file_path")


def stream_hourly_yield(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    deliveries: Deliveries | None = None,
) -> DataFrame:
    """Count fragments, bases and rejected lines per sample and hour of ``written_at``.

    Late lines update their event-time hour. Lines with a null timestamp are excluded.
    """
    study = Study.of(spark, study)
    output, deliveries = _prepare_stream(spark, study, "bed_lines", output, deliveries)
    # Avoid date_trunc: it converts via the session time zone, where the hour may not exist (DST).
    midnight = col("written_at").cast("date").cast("timestamp_ntz")
    hour_start = timestamp_add("HOUR", hour("written_at"), midnight)
    hourly_df = (
        bed.parse_lines(deliveries.lines(spark).filter(col("written_at").isNotNull()))
        .join(materialize_lookup(distinct_sample_files(study.manifest())), "file_path")
        .groupBy("sample_uuid", hour_start.alias("hour_start"))
        .agg(
            count_if(bed.is_placed()).alias("fragment_count"),
            F.sum(when(bed.is_placed(), interval_length()).otherwise(0)).alias(
                "base_count"
            ),
            count_if(~bed.is_placed()).alias("rejected_count"),
        )
    )
    table = hourly_yield_table(spark, output)
    deliveries.run(spark, output, hours=_create_update_writer(hourly_df, table.update))
    return table.rows()


def stream_library_saturation(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    deliveries: Deliveries | None = None,
) -> DataFrame:
    """Track fragment, distinct molecule and singleton counts per BED file.

    Totals are updated after every batch, using only the deltas for molecules seen in that batch.
    """
    output, deliveries = _prepare_stream(spark, study, "bed_lines", output, deliveries)
    table = saturation_table(spark, output)

    def upsert_totals(batch_df: DataFrame, batch_no: int) -> None:
        totals_df = (
            batch_df.unionByName(table.rows())
            .groupBy("file_path")
            .agg(
                F.max("fragment_count").alias("fragment_count"),
                F.sum("molecule_count").alias("molecule_count"),
                F.sum("singleton_count").alias("singleton_count"),
            )
        )
        table.update(totals_df, batch_no)

    deltas_df = _compute_molecule_deltas(
        bed.parse_placed_records(deliveries.lines(spark))
    )
    deliveries.run(
        spark, output, molecules=_create_update_writer(deltas_df, upsert_totals)
    )
    return table.rows()


def _compute_molecule_deltas(fragments_df: DataFrame) -> DataFrame:
    """Emit the running fragment total for each file and deltas for each molecule in a batch.

    A stateful aggregation counts copies per molecule. Molecule and singleton counts change only at
    the first and second copy, so stateful deduplication emits each of those thresholds once.
    """
    molecule_keys = ["file_path", *MOLECULE_COLUMNS]
    counts_df = fragments_df.groupingSets(
        [molecule_keys, ["file_path"]], *molecule_keys
    ).count()
    thresholds_expr = (
        "explode(if(chrom IS NULL, array(count), sequence(1L, least(count, 2))))"
    )
    thresholds_df = counts_df.select(
        *molecule_keys, expr(thresholds_expr).alias("copies")
    ).dropDuplicates()
    return thresholds_df.selectExpr(
        "file_path",
        "if(chrom IS NULL, copies, NULL) AS fragment_count",
        "if(chrom IS NULL, NULL, if(copies = 1, 1L, 0L)) AS molecule_count",
        "if(chrom IS NULL, NULL, if(copies = 1, 1L, -1L)) AS singleton_count",
    )


def _prepare_stream(
    spark: SparkSession,
    study: StudySource,
    table_name: str,
    output: str | None,
    deliveries: Deliveries | None,
) -> tuple[str, Deliveries]:
    output = output or new_scratch_path(spark, "stream")
    study = Study.of(spark, study)
    if deliveries is None and study.is_stored(table_name):
        path = table_path(study.table_folder, table_name)
        if Storage(spark).is_folder(path):
            deliveries = Deliveries.of_table(spark, path)
    return output, deliveries or Deliveries.of_copy(study.table(table_name), output)


def _create_update_writer(
    aggregated_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    return aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch)


def _create_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    path = Storage(df.sparkSession).resolve(path)
    return df.writeStream.format("parquet").option("path", path)
