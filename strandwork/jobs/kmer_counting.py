"""Jobs that count k-mers per sample, treating reads as plain text.

Any character is valid, reverse complements are counted separately, and k-mers never span lines. A
line shorter than ``k`` counts as a single k-mer. Only counts greater than ``above`` are kept.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, shiftright, upper

from strandwork.functions.dna import SHORT_READ_LENGTH
from strandwork.functions.paths import FASTA_SUFFIX, with_suffix
from strandwork.jobs.extraction import extract_sample_sequences
from strandwork.operators import bed
from strandwork.operators.extraction import SequenceIndex
from strandwork.operators.kmer_counts import count_kmers
from strandwork.operators.overlaps import IntervalIndex
from strandwork.operators.samples import sample_key, parse_sample_list, with_sample_uuid
from strandwork.plans.names import distinct_names
from strandwork.plans.partitions import full_width
from strandwork.plans.scratch import (
    materialize,
    materialize_compactly,
    new_scratch_path,
)
from strandwork.session import submit_in_background
from strandwork.sinks.text import safe_name, write_folders, write_parts
from strandwork.sources.storage import Storage, map_concurrently
from strandwork.study import TARGETS_FILE, Study, StudySource

# Delimiter between a k-mer and its count in the text output.
COUNT_SEPARATOR = ", "
# Low-order bits dropped from the start position so that nearby records share a partition.
LOCUS_BITS = 7


def count_kmers_in_files(
    spark: SparkSession,
    input_folder: str,
    samples: str,
    output: str,
    k: int,
    above: int,
    short_reads_only: int = 0,
) -> DataFrame:
    """Write k-mer counts for a comma-separated list of samples, each read from ``UUID.fa``.

    The job fails if a sample's file is missing. Any nonzero ``short_reads_only`` enables the
    read length filter.
    """
    paths = [
        f"{input_folder}/{sample}{FASTA_SUFFIX}"
        for sample in parse_sample_list(samples)
    ]
    study = Study(spark, text_files={"read_lines": paths})
    return count_sample_kmers(
        spark, study, output, k=k, above=above, short_reads_only=short_reads_only
    )


def count_sample_kmers(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    k: int = 21,
    above: int = 2,
    short_reads_only: int = 0,
) -> DataFrame:
    """Count the k-mers in each sample's read file, processing all samples in one job.

    If ``output`` is set, write one directory per sample of ``KMER, COUNT`` lines sorted by k-mer.
    """
    study = Study.of(spark, study)
    reads = study.reads(SHORT_READ_LENGTH if short_reads_only else None)
    counts = with_sample_uuid(
        count_kmers(reads, k, "sample_key", above), study.read_samples()
    )
    if output is not None:
        samples = distinct_names(study.read_samples(), "sample_uuid")
        counts = write_kmer_counts(counts, output, samples)
    return counts


def count_short_read_kmers(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    k: int = 6,
    above: int = 1,
) -> DataFrame:
    """Count k-mers per sample, skipping lines longer than 150 characters."""
    return count_sample_kmers(
        spark, study, output, k=k, above=above, short_reads_only=1
    )


def count_extracted_kmers(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    k: int = 12,
    above: int = 1,
    short_reads_only: int = 1,
) -> DataFrame:
    """Extract each sample's sequences to a file, then count k-mers from those files.

    Writes ``sequences/SAMPLE.fa`` and ``kmers/SAMPLE`` for every sample under ``output``, which
    defaults to a scratch directory. A sample with no counts is returned as one row with an empty
    k-mer and a count of 0.
    """
    study = Study.of(spark, study)
    output = output or new_scratch_path(spark, "extracted")
    extract_sample_sequences(spark, study, f"{output}/sequences", as_read_files=True)

    samples = distinct_names(study.labels(), "sample_uuid")
    stems = [safe_name(sample) for sample in samples]
    paths = [f"{output}/sequences/{stem}{FASTA_SUFFIX}" for stem in stems]
    extracted_study = Study(spark, text_files={"read_lines": paths})
    counts = count_sample_kmers(
        spark, extracted_study, k=k, above=above, short_reads_only=short_reads_only
    ).withColumnRenamed("sample_uuid", "stem")

    columns = [pa.array(stems, pa.string()), pa.array(samples, pa.string())]
    sample_lookup = spark.createDataFrame(
        pa.table(columns, names=["stem", "sample_uuid"])
    )
    counts = counts.join(sample_lookup, "stem").select(
        "sample_uuid", "kmer", "kmer_count"
    )
    counts = write_kmer_counts(counts, f"{output}/kmers", samples)
    empty_samples = sample_lookup.join(
        counts.select("sample_uuid").distinct(), "sample_uuid", "left_anti"
    )
    return counts.union(empty_samples.selectExpr("sample_uuid", "''", "0L"))


def on_target_fragment_kmers(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    targets: str = TARGETS_FILE,
    k: int = 8,
    above: int = 1,
) -> DataFrame:
    """Intersect each sample's records with the targets, extract their sequences and count k-mers.

    If ``output`` is set, write per-sample results under ``records``, ``sequences`` and ``kmers``.
    """
    study = Study.of(spark, study)
    index_future = submit_in_background(spark, lambda: SequenceIndex(study.genome))
    records = study.owned(bed.records(study.table("bed_lines")))
    target_index = IntervalIndex.outline_of(bed.records(study.track_lines(targets)))
    on_target = target_index.hits(
        records.select("sample_uuid", *bed.RECORD_COLUMNS)
    ).distinct()
    if output is not None:
        on_target = materialize(on_target)
    # Nearby records share most of their k-mers, so colocating them improves partial aggregation.
    locus_keys = "sample_uuid", "chrom", shiftright("start_pos", LOCUS_BITS)
    by_locus = on_target.repartition(full_width(records), *locus_keys)
    sequences = (
        index_future.result().extract(by_locus).withColumn("bases", upper("bases"))
    )
    if output is not None:
        sequences = materialize(sequences)
    counts = count_kmers(
        sequences.withColumn("sample_key", sample_key()), k, "sample_key", above
    )
    counts = with_sample_uuid(counts, study.labels())

    if output is not None:
        for df, subdir, suffix, line in (
            (on_target, "records", ".bed", bed.record_line()),
            (sequences, "sequences", FASTA_SUFFIX, col("bases")),
        ):
            name = with_suffix("sample_uuid", suffix)
            write_parts(
                df, f"{output}/{subdir}", name=name, order=bed.RECORD_COLUMNS, line=line
            )
        samples = distinct_names(on_target, "sample_uuid")
        counts = write_kmer_counts(counts, f"{output}/kmers", samples)
    return counts


def write_kmer_counts(
    counts: DataFrame, output: str, samples: Iterable[str]
) -> DataFrame:
    """Write counts to a new directory named after each sample and return them materialized."""
    subdirs = {sample: safe_name(sample) for sample in samples}
    storage = Storage(counts.sparkSession)
    map_concurrently(
        storage.refuse_existing, (f"{output}/{subdir}" for subdir in subdirs.values())
    )
    counts = materialize_compactly(counts)
    write_folders(
        counts, output, subdirs, by="sample_uuid", key="kmer", line=format_count_line()
    )
    return counts


def format_count_line() -> Column:
    """Format ``kmer`` and ``kmer_count`` as an output line."""
    return concat_ws(COUNT_SEPARATOR, "kmer", col("kmer_count").cast("string"))
