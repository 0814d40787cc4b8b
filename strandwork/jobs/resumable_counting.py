"""Resumable k-mer counting with per-sample checkpoints.

The output has one directory per sample. Counts are staged elsewhere and moved in once complete,
and the ``_FINISHED`` marker is written last. A directory without the marker is a partial write: the
next run moves it to ``_unfinished`` and writes a new one, so it never contains stale files.
"""

import uuid
from collections.abc import Sequence
from itertools import batched, compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, left, length, substring_index

from strandwork.functions.paths import fasta_stem
from strandwork.jobs.kmer_counting import (
    COUNT_SEPARATOR,
    count_sample_kmers,
    write_kmer_counts,
)
from strandwork.plans.names import collect_per_name
from strandwork.sinks.text import safe_name
from strandwork.sources.storage import Storage, map_concurrently
from strandwork.sources.text import read_lines
from strandwork.study import Study, StudySource

FINISHED_MARKER = "_FINISHED"
UNFINISHED_FOLDER = "_unfinished"


def resume_kmer_counting(
    spark: SparkSession,
    study: StudySource,
    output: str,
    *,
    k: int = 5,
    above: int = 1,
    samples_per_wave: int = 256,
    stop_after: int | None = None,
) -> DataFrame:
    """Count k-mers for samples not yet finished in ``output`` and return all finished counts.

    Samples are counted and checkpointed in batches of ``samples_per_wave``, so an interruption
    loses at most one batch. ``stop_after`` limits how many pending samples this run processes.
    """
    study = Study.of(spark, study)
    checkpoint = KmerCountCheckpoint(spark, output, k, above)
    sample_files = (
        study.files("read_lines").groupBy(fasta_stem()).agg(collect_list("file_path"))
    )
    paths_by_sample = dict(collect_per_name(sample_files))
    finished = checkpoint.finished(sorted(paths_by_sample))
    pending = sorted(paths_by_sample.keys() - finished)
    for batch in batched(pending[:stop_after], samples_per_wave):
        # Filter by file path rather than sample name so the predicate is pushed down to the scan.
        is_in_batch = col("file_path").isin(
            [path for sample in batch for path in paths_by_sample[sample]]
        )
        checkpoint.count(study.table("read_lines").filter(is_in_batch), batch)
        finished += batch
    return checkpoint.read(finished)


class KmerCountCheckpoint:
    """Checkpointed output directory for a counting run with a fixed ``k`` and count threshold."""

    def __init__(self, spark: SparkSession, output: str, k: int, above: int):
        self._spark = spark
        self._storage = Storage(spark)
        self._output = output
        self._settings = {"k": k, "above": above}
        self._marker_text = f"k={k} above={above}"

    def finished(self, samples: list[str]) -> list[str]:
        """Return the samples that have a completion marker."""

        def is_finished(sample: str) -> bool:
            marker_path = f"{self._folder(sample)}/{FINISHED_MARKER}"
            if not self._storage.exists(marker_path):
                return False
            if (text := self._storage.read_text(marker_path)) != self._marker_text:
                raise ValueError(
                    f"{marker_path} belongs to a run with other settings: {text}"
                )
            return True

        return list(compress(samples, map_concurrently(is_finished, samples)))

    def count(self, read_lines: DataFrame, samples: Sequence[str]) -> None:
        """Count k-mers for the given unfinished samples, write the counts and mark them finished."""
        study = Study.from_frames(read_lines=read_lines)
        counts = count_sample_kmers(self._spark, study, **self._settings)
        map_concurrently(self._set_aside, samples)
        write_kmer_counts(counts, self._output, samples)
        marker_paths = (
            f"{self._folder(sample)}/{FINISHED_MARKER}" for sample in samples
        )
        map_concurrently(
            lambda path: self._storage.publish_text(path, self._marker_text),
            marker_paths,
        )

    def read(self, samples: list[str]) -> DataFrame:
        """Read ``sample_uuid``, ``kmer`` and ``kmer_count`` from the samples' output directories."""
        paths = [self._folder(sample) for sample in samples]
        sample_lookup = pa.table(
            [pa.array(samples, pa.string()), pa.array(paths, pa.string())],
            names=["sample_uuid", "file_path"],
        )
        # A k-mer may itself contain the separator, so split on its last occurrence.
        count = substring_index("line_text", COUNT_SEPARATOR, -1)
        kmer = left(
            "line_text", length("line_text") - length(count) - len(COUNT_SEPARATOR)
        )
        return (
            read_lines(self._spark, paths)
            .join(self._spark.createDataFrame(sample_lookup), "file_path")
            .select(
                "sample_uuid",
                kmer.alias("kmer"),
                count.cast("long").alias("kmer_count"),
            )
        )

    def _folder(self, sample: str) -> str:
        return f"{self._output}/{safe_name(sample)}"

    def _set_aside(self, sample: str) -> None:
        if self._storage.exists(self._folder(sample)):
            unfinished_path = f"{self._output}/{UNFINISHED_FOLDER}/{safe_name(sample)}-{uuid.uuid4().hex}"
            self._storage.move(self._folder(sample), unfinished_path)
