"""Jobs that extract reference sequences for genomic regions."""

from collections.abc import Iterable
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, lower, when, zeroifnull

from strandwork.functions.dna import format_fasta_record, orient_by_strand
from strandwork.functions.intervals import interval_length
from strandwork.functions.paths import FASTA_SUFFIX, with_suffix
from strandwork.operators import bed
from strandwork.operators.extraction import SequenceIndex
from strandwork.operators.samples import distinct_sample_files, filter_samples
from strandwork.plans.names import collect_per_name
from strandwork.plans.ordering import with_row_number
from strandwork.plans.scratch import materialize, materialize_compactly
from strandwork.session import submit_in_background
from strandwork.sinks.quarantine import write_quarantine
from strandwork.sinks.text import safe_name, write_files, write_numbered
from strandwork.sources.storage import StorageEntry, Storage, map_concurrently
from strandwork.study import Study, StudySource

SAMPLE_FOLDER_KEY = "uuid"
MISSING_FILES_REPORT = "_missing_bed_files.txt"
MAX_PUSHDOWN_PATHS = 1000


def extract_from_files(
    spark: SparkSession,
    manifest: str,
    reference: str,
    output: str,
    samples: str | None = None,
    *,
    strict: bool = False,
    as_read_files: bool = False,
) -> DataFrame:
    """Write the sequences for each sample's BED regions, given a manifest and a genome directory.

    ``samples`` is a comma-separated list of UUIDs; only their BED files are read. See
    ``extract_sample_sequences`` for the output layout and the remaining options.
    """
    study = Study.from_files(spark, manifest=manifest, reference=reference)
    return extract_sample_sequences(
        spark,
        study,
        output,
        samples=samples,
        strict=strict,
        as_read_files=as_read_files,
    )


def extract_sample_sequences(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    samples: str | Iterable[str] | None = None,
    strict: bool = False,
    as_read_files: bool = False,
) -> DataFrame:
    """Extract the lowercase reference sequence for every region in the samples' BED files.

    Strand is ignored, regions are clipped to chromosome bounds, and empty regions are dropped.
    ``output_line`` numbers each sample's rows by file path, then by line order within the file.
    ``samples`` lists the UUIDs to process (all by default); unknown UUIDs are ignored.

    ``output`` must not already exist. The job writes a ``uuid=SAMPLE`` directory of headerless
    sequences for every sample (including empty ones), malformed lines under ``_quarantine``, and a
    report of missing BED files. With ``strict``, a malformed line fails the job instead. With
    ``as_read_files``, directories are named ``SAMPLE.fa``, as ``count_kmers_in_files`` requires.
    """
    if output is not None:
        Storage(spark).refuse_existing(output)
    study = Study.of(spark, study)
    study = study.with_manifest(filter_samples(study.manifest(), samples))
    index_future = submit_in_background(spark, lambda: SequenceIndex(study.genome))
    sample_files = _list_sample_files(study)
    lines = _read_sample_lines(study, sample_files)
    if strict:
        bed.validate_format(lines, "region")

    # Number the regions before attaching their sequences so that only narrow rows are sorted.
    index = index_future.result()
    regions = materialize_compactly(_number_regions(lines, sample_files, index))
    sequences = index.extract(regions).withColumn("bases", lower("bases"))
    if output is not None:
        _write_extraction(study, regions, sequences, output)
        write_quarantine(output, "region", lines)
        if as_read_files:
            _rename_to_read_files(Storage(spark), output)
    return sequences


def extract_selected_samples(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    run_batch: str = "b02",
    strict: bool = False,
) -> DataFrame:
    """Extract sequences for the samples that have a manifest row in the given sequencing batch.

    All files of a selected sample are included, even those from other batches.
    """
    study = Study.of(spark, study)
    manifest = study.manifest()
    batch_samples = manifest.filter(col("run_batch") == run_batch).select("sample_uuid")
    filtered_study = study.with_manifest(
        manifest.join(batch_samples, "sample_uuid", "left_semi")
    )
    return extract_sample_sequences(spark, filtered_study, output, strict=strict)


def extract_stranded_features(
    spark: SparkSession, study: StudySource, output: str | None = None
) -> DataFrame:
    """Extract the lowercase sequence of every annotated feature, oriented by its strand.

    If ``output`` is set, one FASTA file is written per track, with feature names as headers.
    """
    study = Study.of(spark, study)
    bases = lower(orient_by_strand("bases")).alias("bases")
    extracted = SequenceIndex(study.genome).extract(study.features())
    features = extracted.select("line_id", "track", "name", "strand", bases)
    if output is not None:
        features = materialize(features)
        file_name = with_suffix("track", FASTA_SUFFIX)
        write_files(
            features,
            output,
            name=file_name,
            order=["line_id"],
            line=format_fasta_record("name"),
        )
    return features


def report_lost_regions(spark: SparkSession, study: StudySource) -> DataFrame:
    """List the regions that extraction drops or clips, with the reason and retained base count."""
    study = Study.of(spark, study)
    start = col("start_pos")
    end = col("end_pos")
    chrom_length = col("chrom_length")
    reason = (
        when(end < start, "inverted")
        .when(chrom_length.isNull(), "no_reference")
        .when((end < 1) | (start > chrom_length), "outside")
        .when((start < 1) | (end > chrom_length), "clipped")
    )
    clipped_length = interval_length(greatest(start, lit(1)), least(end, chrom_length))
    retained_length = when(col("reason") == "clipped", clipped_length).otherwise(0)
    return (
        study.genome.with_length(bed.parse_regions(study.table("bed_lines")))
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .select(
            "line_id",
            "file_path",
            *bed.REGION_COLUMNS,
            "reason",
            retained_length.alias("kept_bases"),
        )
    )


def _list_sample_files(study: Study) -> pa.Table:
    """Return distinct (``sample_uuid``, ``file_path``) pairs, with ``file_no`` in sorted order."""
    sample_files = sorted(collect_per_name(distinct_sample_files(study.manifest())))
    records = [
        row.asDict() | {"file_no": file_no} for file_no, row in enumerate(sample_files)
    ]
    column_types = {
        "sample_uuid": pa.string(),
        "file_path": pa.string(),
        "file_no": pa.int32(),
    }
    return pa.Table.from_pylist(records, pa.schema(column_types))


def _read_sample_lines(study: Study, sample_files: pa.Table) -> DataFrame:
    """Read the samples' BED lines, using predicate pushdown when the path list is short."""
    lines = study.table("bed_lines")
    if sample_files.num_rows <= MAX_PUSHDOWN_PATHS:
        return lines.filter(
            col("file_path").isin(sample_files["file_path"].to_pylist())
        )
    return lines.join(
        study.spark.createDataFrame(sample_files), "file_path", "left_semi"
    )


def _number_regions(
    lines: DataFrame, sample_files: pa.Table, index: SequenceIndex
) -> DataFrame:
    sample_lines = lines.join(
        lines.sparkSession.createDataFrame(sample_files), "file_path"
    )
    regions = bed.parse_valid_lines(sample_lines, "region")
    sort_keys = ["file_no", "line_id"]
    numbered = with_row_number(
        index.on_genome(regions), ["sample_uuid"], sort_keys, "output_line"
    )
    return numbered.select("sample_uuid", "output_line", *bed.REGION_COLUMNS)


def _write_extraction(
    study: Study, regions: DataFrame, sequences: DataFrame, output: str
) -> None:
    region_counts = study.labels().join(
        regions.groupBy("sample_uuid").count(), "sample_uuid", "left"
    )
    write_numbered(
        sequences.withColumnRenamed("sample_uuid", SAMPLE_FOLDER_KEY),
        output,
        by=SAMPLE_FOLDER_KEY,
        number="output_line",
        line=col("bases"),
        sizes=region_counts.select("sample_uuid", zeroifnull("count")),
    )
    report = "".join(f"{path}\n" for path in study.missing_bed_files)
    Storage(study.spark).publish_text(f"{output}/{MISSING_FILES_REPORT}", report)


def _rename_to_read_files(storage: Storage, output: str) -> None:
    def rename(folder: StorageEntry) -> None:
        sample_uuid = unquote(folder.name.removeprefix(f"{SAMPLE_FOLDER_KEY}="))
        storage.move(folder.path, f"{output}/{safe_name(sample_uuid)}{FASTA_SUFFIX}")

    map_concurrently(rename, storage.entries(output))
