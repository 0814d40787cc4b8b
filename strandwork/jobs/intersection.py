"""BED intersection jobs. Intervals overlap if they share a position, regardless of strand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strandwork.functions.intervals import overlap_bases, overlap_end, overlap_start
from strandwork.functions.paths import file_name
from strandwork.operators import bed
from strandwork.operators.intervals import merge_within_blocks
from strandwork.operators.overlaps import IntervalIndex
from strandwork.operators.samples import distinct_sample_files
from strandwork.plans.joins import materialize_lookup
from strandwork.plans.scratch import materialize
from strandwork.sinks.quarantine import write_quarantine
from strandwork.sinks.text import write_files, write_parts, write_sorted
from strandwork.sources.storage import Storage
from strandwork.study import EXCLUSIONS_FILE, TARGETS_FILE, Study, StudySource


def intersect_files(
    spark: SparkSession,
    first: str,
    second: str,
    output: str,
    grid_size: int = 100,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the distinct BED records in ``first`` that overlap any record in ``second``."""
    study = Study.from_files(spark, beds=first, tracks=second)
    return intersect_bed_files(
        spark, study, output, against=(), grid_size=grid_size, strict=strict
    )


def intersect_bed_files(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    against: tuple[str, ...] = (TARGETS_FILE,),
    grid_size: int = 100,
    strict: bool = False,
) -> DataFrame:
    """Return the distinct records across all BED files that overlap the given annotation tracks.

    ``against`` lists the track names; an empty tuple selects all tracks.

    If set, ``output`` must not already exist. Records are written there as BED part files, globally
    sorted by chrom (lexicographically) and position. Malformed lines from either input go to
    ``_quarantine``, or fail the job if ``strict`` is set. ``grid_size`` only affects performance.
    """
    study = Study.of(spark, study)
    bed_lines = study.table("bed_lines")
    track_lines = study.track_lines(*against)
    if output is not None:
        Storage(spark).refuse_existing(output)
    if strict:
        bed.validate_format(bed_lines, "record")
        bed.validate_format(track_lines, "record")

    index = IntervalIndex.outline_of(bed.records(track_lines), grid_size)
    overlapping = index.hits(
        bed.records(bed_lines).select(*bed.RECORD_COLUMNS)
    ).distinct()

    if output is not None:
        overlapping = materialize(overlapping)
        write_sorted(
            overlapping, output, order=bed.RECORD_COLUMNS, line=bed.record_line()
        )
        write_quarantine(output, "record", bed_lines, track_lines)
    return overlapping


def overlap_pairs(spark: SparkSession, study: StudySource) -> DataFrame:
    """Join each BED record to every annotation it overlaps, including the overlap interval."""
    study = Study.of(spark, study)
    annotations = bed.records(study.track_lines()).select(
        col("line_id").alias("track_line_id"),
        file_name().alias("track"),
        *bed.REGION_COLUMNS,
    )
    pairs = IntervalIndex(annotations).pairs(bed.records(study.table("bed_lines")))
    return pairs.select(
        col("line_id").alias("bed_line_id"),
        "track_line_id",
        "track",
        "chrom",
        overlap_start().alias("overlap_start"),
        overlap_end().alias("overlap_end"),
        overlap_bases().alias("overlap_bases"),
    )


def intersect_paired_samples(spark: SparkSession, study: StudySource) -> DataFrame:
    """Intersect each sample with every other sample from the same donor.

    Returns the distinct records of ``sample_uuid`` that overlap a record of ``other_sample``.
    """
    study = Study.of(spark, study)
    donors = study.labels().select("sample_uuid", "subject_code").dropna()
    sample_pairs = donors.join(
        donors.toDF("other_sample", "subject_code"), "subject_code"
    )
    sample_pairs = materialize(sample_pairs.filter("sample_uuid != other_sample"))
    sample_files = materialize_lookup(
        distinct_sample_files(study.manifest()).join(
            sample_pairs, "sample_uuid", "left_semi"
        )
    )
    records = bed.parse_valid_lines(
        study.table("bed_lines").join(sample_files, "file_path"), "record"
    )
    records = materialize(
        records.filter("start_pos <= end_pos")
        .select("sample_uuid", *bed.RECORD_COLUMNS)
        .distinct()
    )

    # Merge first so that a pileup in the other sample joins as a single interval.
    other_intervals = merge_within_blocks(
        records, ["sample_uuid", "chrom"], True
    ).select(col("sample_uuid").alias("other_sample"), *bed.REGION_COLUMNS)
    index = IntervalIndex(
        other_intervals, on=["other_sample", "chrom"], outline=True, only_for=records
    )
    queries = records.join(sample_pairs, "sample_uuid")
    return index.hits(
        queries.select("sample_uuid", "other_sample", *bed.RECORD_COLUMNS)
    )


def drop_excluded_fragments(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    exclusions: str = EXCLUSIONS_FILE,
    as_parts: bool = False,
) -> DataFrame:
    """Filter out BED fragments that overlap a known artefact region.

    If ``output`` is set, write one file per input file, preserving its path and row order. Part
    files are sorted and written in parallel, then concatenated; ``as_parts`` leaves them as a
    directory instead.
    """
    study = Study.of(spark, study)
    filtered = IntervalIndex.outline_of(study.features(exclusions)).misses(
        study.fragments()
    )
    if output is not None:
        filtered = materialize(filtered)
        write = write_parts if as_parts else write_files
        write(
            filtered,
            output,
            name="file_path",
            order=["line_id"],
            line=bed.record_line(),
            also=study.files("bed_lines"),
        )
    return filtered
