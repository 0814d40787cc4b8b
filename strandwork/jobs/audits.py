"""Data quality checks to run on input files before the long-running jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from strandwork.functions.dna import (
    BASES,
    SHORT_READ_LENGTH,
    is_header,
    starts_with_marker,
    extract_name_after,
)
from strandwork.functions.paths import fasta_stem, url_file_name
from strandwork.functions.text import format_tsv_line
from strandwork.operators import bed
from strandwork.operators.fastq import (
    LOW_QUALITY_THRESHOLD,
    QUALITY_OFFSET,
    fastq_entries,
)
from strandwork.operators.genome import is_chromosome_file
from strandwork.plans.joins import with_join_hint, with_group_totals
from strandwork.plans.projection import with_columns_once
from strandwork.plans.scratch import materialize, store
from strandwork.sinks.text import write_files
from strandwork.sources.manifest import BED_PATH_COLUMN
from strandwork.study import Study, StudySource

# The number of bases in a full line of a reference file.
REFERENCE_LINE_WIDTH = 50
CHROMOSOME_LENGTHS_FILE = "chromosome_lengths.tsv"


def validate_bed_files(spark: SparkSession, study: StudySource) -> DataFrame:
    """Report the line count and first line number per validation result in BED and track files.

    Only the first occurrences need a line number, computed by counting the lines up to them, so
    the files are scanned twice but never shuffled.
    """
    study = Study.of(spark, study)
    file_keys = ["source_table", "file_path"]
    sample_lines, track_lines = (
        study.table(name).select(
            lit(name).alias(file_keys[0]), "file_path", "line_id", "line_text"
        )
        for name in ("bed_lines", "track_lines")
    )
    lines = sample_lines.union(track_lines)
    validation_summary = (
        bed.parse_lines(lines)
        .groupBy(*file_keys, bed.verdict().alias("verdict"))
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )
    return (
        lines.join(with_join_hint(store(validation_summary)), file_keys)
        .filter("line_id <= first_line_id")
        .groupBy(*file_keys, "verdict", "line_count")
        .agg(count("*").alias("first_line_no"))
    )


def index_reference_files(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    line_width: int = REFERENCE_LINE_WIDTH,
) -> DataFrame:
    """Index the reference files and check each for one matching header and a uniform line width.

    Writes ``chromosome_lengths.tsv`` to ``output``, if set.
    """
    text = col("line_text")
    width = length("line_text")
    is_sequence = ~text.contains(">")
    first_header = min_by(text, when(~is_sequence, col("line_id")))
    last_width = max_by(width, when(is_sequence, col("line_id")))
    has_short_last_line = coalesce(last_width.between(1, line_width - 1), lit(False))
    irregular_count = count_if(
        is_sequence & (width != line_width)
    ) - has_short_last_line.cast("int")
    index = (
        Study.of(spark, study)
        .table("reference_lines")
        .groupBy("file_path")
        .agg(
            fasta_stem().alias("chrom"),
            is_chromosome_file().alias("is_known"),
            count_if(~is_sequence).alias("header_lines"),
            count_if(is_sequence).alias("sequence_lines"),
            F.sum(when(is_sequence, width).otherwise(0)).alias("total_bases"),
            extract_name_after(">", first_header).alias("header_name"),
            irregular_count.alias("irregular_lines"),
        )
        .selectExpr(
            "*",
            "header_lines = 1 AND header_name = chrom AND total_bases > 0 AND irregular_lines = 0"
            " AS is_valid",
        )
    )
    if output is not None:
        index = materialize(index)
        chromosome_files = index.filter("is_known AND total_bases > 0")
        lengths = chromosome_files.groupBy("chrom").agg(
            F.sum("total_bases").alias("length")
        )
        name = lit(CHROMOSOME_LENGTHS_FILE)
        line = format_tsv_line("chrom", "length")
        write_files(lengths, output, name=name, order=["chrom"], line=line)
    return index


def audit_sample_manifest(spark: SparkSession, study: StudySource) -> DataFrame:
    """Check the manifest for missing, unlisted or shared BED files and file name collisions."""
    study = Study.of(spark, study)
    manifest_files = (
        study.manifest()
        .filter(col(BED_PATH_COLUMN).isNotNull())
        .groupBy(col(BED_PATH_COLUMN).alias("file_path"))
        .agg(
            count("*").alias("manifest_rows"),
            count_distinct("sample_uuid").alias("sample_count"),
        )
    )
    bed_files = (
        study.table("bed_lines")
        .groupBy("file_path")
        .agg(count("*").alias("line_count"))
    )
    files = manifest_files.join(bed_files, "file_path", "full").fillna(0)
    files = files.withColumn("file_name", url_file_name())
    status = (
        when(col("line_count") == 0, "missing")
        .when(col("sample_count") == 0, "unlisted")
        .when(col("sample_count") > 1, "shared")
        .otherwise("ok")
    )
    return with_group_totals(
        materialize(files), ["file_name"], namesakes=count("*")
    ).select(
        "file_path",
        "file_name",
        "manifest_rows",
        "sample_count",
        "line_count",
        status.alias("status"),
        (col("namesakes") > 1).alias("name_clash"),
    )


def audit_read_files(spark: SparkSession, study: StudySource) -> DataFrame:
    """Report per sample which lines k-mer counting drops and how many retained lines are not DNA."""
    text = col("line_text")
    width = zeroifnull(length("line_text")).cast("long")
    line_kind = (
        when(text.isNull(), "unreadable")
        .when(text == "", "blank")
        .when(starts_with_marker(), "marker")
        .when(is_header(), "header")
        .when(text.rlike("[^ACGTNacgtn]"), "not_dna")
        .when(width <= SHORT_READ_LENGTH, "short_read")
        .otherwise("long_read")
    )
    lines = Study.of(spark, study).table("read_lines")
    line_counts = lines.groupBy(fasta_stem().alias("sample_uuid"), text).agg(
        count("*").alias("copies")
    )
    return (
        with_columns_once(line_counts, line_kind=line_kind)
        .groupBy("sample_uuid", "line_kind")
        .agg(
            F.sum("copies").alias("line_count"),
            count(text).alias("distinct_lines"),
            F.sum(width * col("copies")).alias("total_chars"),
            F.max(width).alias("max_chars"),
        )
    )


def fastq_cycle_quality(spark: SparkSession, study: StudySource) -> DataFrame:
    """Profile each FASTQ file by sequencing cycle, to show where reads should be trimmed.

    A cycle is a 1-based position in the read. Each share is a fraction of the bases in that cycle.
    """
    records = fastq_entries(Study.of(spark, study).table("read_lines"))
    binary_df = with_columns_once(
        records, marks="binary(quality)", calls="binary(upper(sequence))"
    )
    bases = binary_df.selectExpr(
        "*", "explode(sequence(1, length(marks))) AS cycle"
    ).selectExpr(
        "file_path",
        "cycle",
        f"ascii(string(substring(marks, cycle, 1))) - {QUALITY_OFFSET} AS quality",
        "string(substring(calls, cycle, 1)) AS base",
    )
    share_conditions = {
        "low_quality_share": col("quality") < LOW_QUALITY_THRESHOLD,
        "gc_share": col("base").isin("C", "G"),
        "unknown_share": ~col("base").isin(*BASES),
    }
    return bases.groupBy("file_path", "cycle").agg(
        count("*").alias("base_count"),
        avg("quality").alias("mean_quality"),
        *(
            avg(condition.cast("int")).alias(name)
            for name, condition in share_conditions.items()
        ),
    )
