"""Call single-nucleotide variants (SNVs) from reads mapped to the reference genome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, format_string, inline, lit

from strandwork.functions.dna import known_bases, orient_by_strand
from strandwork.jobs.read_screening import place_reads_on_reference
from strandwork.operators.bed import REGION_COLUMNS
from strandwork.operators.extraction import SequenceIndex
from strandwork.operators.intervals import depth_segments
from strandwork.operators.overlaps import IntervalIndex
from strandwork.plans.projection import with_columns_once
from strandwork.plans.scratch import materialize
from strandwork.sinks.text import write_files
from strandwork.study import Study, StudySource

VARIANTS_FILE = "variants.vcf"
VCF_HEADER = (
    "##fileformat=VCFv4.2",
    '##INFO=<ID=DP,Number=1,Type=Integer,Description="Reads that cover the position">',
    '##INFO=<ID=AF,Number=A,Type=Float,Description="Share of them with the alternative base">',
    "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO",
)
VCF_LINE_FORMAT = "%s\t%d\t.\t%s\t%s\t.\t.\tDP=%d;AF=%.4f"
_VARIANT_KEYS = ["chrom", "position", "ref_base", "alt_base"]


def call_study_variants(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    min_reads: int = 3,
    max_mismatch_percent: int = 10,
) -> DataFrame:
    """Call SNVs supported by at least ``min_reads`` of the study's mapped reads.

    Alignment is ungapped. Reads that extend past a chromosome's end or have too many mismatches
    (e.g. from an insertion or adapter read-through) are excluded. ``depth`` counts the remaining
    reads covering the position. If ``output`` is set, a sorted ``variants.vcf`` is written there.
    """
    aligned = _align_reads(Study.of(spark, study))
    passing_reads = aligned.filter(
        f"100 * size(differing) <= {max_mismatch_percent} * length(bases)"
    )
    substitution_expr = (
        "struct(start_pos + i - 1 AS position, string(substring(bases, i, 1)) AS ref_base,"
        " string(substring(read, i, 1)) AS alt_base)"
    )
    changes_expr = f"transform(differing, i -> {substitution_expr}) AS changes"
    passing_reads = materialize(
        passing_reads.selectExpr("sample_key", *REGION_COLUMNS, changes_expr)
    )

    sites = (
        passing_reads.select("sample_key", "chrom", inline("changes"))
        .filter("ref_base != 'N' AND alt_base != 'N'")
        .groupBy(*_VARIANT_KEYS)
        .agg(
            count("*").alias("alt_count"),
            count_distinct("sample_key").alias("sample_count"),
        )
        .filter(col("alt_count") >= min_reads)
        .selectExpr("*", "position AS start_pos", "position AS end_pos")
    )
    with_depth = IntervalIndex(sites).pairs(depth_segments(passing_reads, ["chrom"]))
    variants = with_depth.selectExpr(
        *_VARIANT_KEYS,
        "alt_count",
        "sample_count",
        "depth",
        "alt_count / depth AS alt_share",
    )
    return variants if output is None else _write_vcf(materialize(variants), output)


def _align_reads(study: Study) -> DataFrame:
    """Return each mapped ``read``, its reference ``bases`` and mismatch offsets (``differing``)."""
    index = SequenceIndex(study.genome, known_bases)
    mappings = materialize(
        index.wholly_on_genome(place_reads_on_reference(study.spark, study))
    )
    reads = study.reads().select(
        "line_id", "sample_key", known_bases("bases").alias("read")
    )
    # Cast to binary for constant-time indexing; indexing a string scans it from the start.
    binary_columns = {
        "bases": col("bases").cast("binary"),
        "read": orient_by_strand("read").cast("binary"),
    }
    is_mismatch = "i -> substring(read, i, 1) != substring(bases, i, 1)"
    return with_columns_once(
        index.extract(mappings).join(reads, "line_id").withColumns(binary_columns),
        differing=f"if(read = bases, array(), filter(sequence(1, length(read)), {is_mismatch}))",
    )


def _write_vcf(variants: DataFrame, output: str) -> DataFrame:
    line = format_string(VCF_LINE_FORMAT, *_VARIANT_KEYS, "depth", "alt_share").alias(
        "line"
    )
    header = variants.sparkSession.range(1).select(
        lit(""), "id", lit("\n".join(VCF_HEADER))
    )
    lines = variants.select("chrom", "position", line).union(header)
    sort_columns = ["chrom", "position", "line"]
    write_files(
        lines, output, name=lit(VARIANTS_FILE), order=sort_columns, line=col("line")
    )
    return variants
