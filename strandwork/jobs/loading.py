"""Jobs that load raw text files into typed tables and normalized output files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    length,
    lower,
    upper,
    when,
)

from strandwork.functions.dna import (
    format_fasta_record,
    is_header,
    is_read,
    extract_name_after,
)
from strandwork.functions.paths import file_name, with_suffix
from strandwork.functions.text import concat_in_order, count_characters
from strandwork.operators import bed
from strandwork.operators.fastq import (
    LOW_QUALITY_THRESHOLD,
    QUALITY_OFFSET,
    fastq_entries,
)
from strandwork.plans.ordering import (
    with_line_number,
    with_sorted_row_number,
    with_running_totals,
)
from strandwork.plans.projection import with_columns_once
from strandwork.plans.scratch import materialize
from strandwork.sinks.quarantine import write_quarantine
from strandwork.sinks.tables import write_table
from strandwork.sinks.text import write_parts
from strandwork.sources.tables import SCHEMAS, table_path
from strandwork.study import Study, StudySource


def store_study(spark: SparkSession, study: StudySource, output: str) -> DataFrame:
    """Store a study's text files as Parquet tables for reuse by downstream jobs.

    Returns the ``row_count`` of each table written.
    """
    study = Study.of(spark, study)
    row_counts = []
    for name in filter(study.has, SCHEMAS):
        table = write_table(study.table(name).drop("line_no"), table_path(output, name))
        row_counts.append((name, table.count()))
    return spark.createDataFrame(row_counts, "table_name string, row_count bigint")


def load_bed_records(
    spark: SparkSession, study: StudySource, output: str | None = None
) -> DataFrame:
    """Load the regions from all BED files with their source file and original line number.

    ``name``, ``score`` and ``strand`` are null unless the line is a full record. If ``output`` is
    set, the table is written there and all non-region lines are written to ``_quarantine``.
    """
    lines = Study.of(spark, study).table("bed_lines")
    is_record = bed.matches_format("record")
    regions = bed.parse_lines(with_line_number(lines)).filter(
        bed.matches_format("region")
    )
    records = regions.select(
        "file_path",
        "line_no",
        file_name().alias("file_name"),
        *bed.REGION_COLUMNS,
        *(
            when(is_record, col(name)).alias(name)
            for name in ("name", "score", "strand")
        ),
    )
    if output is not None:
        records = write_table(records, output)
        write_quarantine(output, "region", lines)
    return records


def load_reference_rows(
    spark: SparkSession, study: StudySource, output: str | None = None
) -> DataFrame:
    """Load the chromosome FASTA files as lowercase rows with row numbers and genomic positions.

    If ``output`` is set, the table is written there, partitioned by chromosome. Downstream jobs
    that do not depend on the case of the bases can use it as their ``reference_rows``.
    """
    rows = Study.of(spark, study).genome.rows.withColumn("bases", lower("bases"))
    return rows if output is None else write_table(rows, output, partition_by=["chrom"])


def merge_subject_bed_files(
    spark: SparkSession, study: StudySource, output: str | None = None
) -> DataFrame:
    """Merge, deduplicate and sort the fragments from each subject's samples.

    If ``output`` is set, one ``SUBJECT.bed`` per subject is written there.
    """
    study = Study.of(spark, study)
    sample_subjects = study.labels().select("sample_uuid", "subject_code").dropna()
    fragments = study.sample_fragments().join(sample_subjects, "sample_uuid")
    deduplicated = fragments.select("subject_code", *bed.RECORD_COLUMNS).distinct()
    merged = with_sorted_row_number(
        deduplicated, ["subject_code"], bed.RECORD_COLUMNS, "output_line"
    )
    merged = merged.select("subject_code", "output_line", *bed.RECORD_COLUMNS)
    if output is not None:
        name = with_suffix("subject_code", ".bed")
        write_parts(
            merged, output, name=name, order=["output_line"], line=bed.record_line()
        )
    return merged


def parse_fastq_records(
    spark: SparkSession, study: StudySource, output: str | None = None
) -> DataFrame:
    """Parse the valid four-line FASTQ records in the read files and compute quality metrics.

    Every line is tested as a record start, so a malformed record does not affect later ones. If
    ``output`` is set, each file's records are written there as FASTA, mirroring the input path.
    """
    lines = Study.of(spark, study).table("read_lines")
    ascii_sql = "ascii(string(substring(marks, i, 1)))"
    ascii_sum = expr(
        f"aggregate(sequence(1, length(marks)), 0L, (total, i) -> total + {ascii_sql})"
    )
    low_quality_range = (
        f"{chr(QUALITY_OFFSET)}-{chr(QUALITY_OFFSET + LOW_QUALITY_THRESHOLD - 1)}"
    )
    valid_records = with_columns_once(fastq_entries(lines), marks="binary(quality)")
    records = valid_records.select(
        "line_id",
        "file_path",
        extract_name_after("@").alias("read_name"),
        upper("sequence").alias("bases"),
        (ascii_sum / length("quality") - QUALITY_OFFSET).alias("mean_quality"),
        count_characters("quality", low_quality_range)
        .cast("long")
        .alias("low_quality_bases"),
    )
    return records if output is None else _write_fasta(records, output, "read_name")


def unwrap_fasta_records(
    spark: SparkSession, study: StudySource, output: str | None = None
) -> DataFrame:
    """Concatenate the wrapped sequence lines of each FASTA record in the read files.

    If ``output`` is set, each file is written there with one sequence line per header, mirroring
    the input path.
    """
    lines = (
        Study.of(spark, study)
        .table("read_lines")
        .select("line_id", "file_path", "line_text")
    )
    lines = lines.filter(is_header() | is_read())
    header_line_id = when(is_header(), col("line_id"))
    tagged_lines = with_running_totals(
        lines, ["file_path"], ["line_id"], header_id=(F.max, header_line_id)
    )
    is_sequence = col("line_id") != col("header_id")
    records = (
        tagged_lines.withColumn("header_id", coalesce(header_line_id, "header_id"))
        .filter(col("header_id").isNotNull())
        .groupBy("header_id", "file_path")
        .agg(
            F.max(when(~is_sequence, extract_name_after(">"))).alias("record_name"),
            count_if(is_sequence).alias("line_count"),
            upper(
                concat_in_order("line_id", when(is_sequence, col("line_text")))
            ).alias("bases"),
        )
        .withColumnRenamed("header_id", "line_id")
    )
    return records if output is None else _write_fasta(records, output, "record_name")


def _write_fasta(records: DataFrame, output: str, name_column: str) -> DataFrame:
    records = materialize(records)
    write_parts(
        records,
        output,
        name="file_path",
        order=["line_id"],
        line=format_fasta_record(name_column),
    )
    return records
