"""Persistent per-sample k-mer counts, updated incrementally from deliveries (batches) of reads."""

from collections.abc import Collection, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from strandwork.jobs.kmer_counting import count_sample_kmers
from strandwork.plans.names import distinct_names
from strandwork.sinks.commits import Commit, CommittedOutput
from strandwork.study import Study, StudySource

STORE_SCHEMA = "sample_uuid string, kmer string, kmer_count bigint, first_delivery int, last_delivery int"


def upsert_kmer_counts(
    spark: SparkSession,
    study: StudySource,
    output: str,
    delivery: int,
    *,
    k: int = 7,
    above: int = 2,
) -> DataFrame:
    """Upsert k-mer counts from the study's reads into the store under the given delivery ID.

    Reapplying a delivery is a no-op. Returns the totals that exceed ``above``.
    """
    store = KmerCountStore(spark, output, k)
    store.apply(delivery, Study.of(spark, study).table("read_lines"))
    return store.counts(above)


class KmerCountStore:
    """Stores unfiltered k-mer counts, since later deliveries may push them over the threshold.

    An upsert rewrites only the samples in the delivery. Its commit records those samples and the
    delivery ID, so data and metadata are updated atomically.
    """

    def __init__(self, spark: SparkSession, path: str, k: int):
        self._spark = spark
        self._output = CommittedOutput(spark, path, STORE_SCHEMA)
        self._k = k
        latest_commit = next(self._output.commits(), None)
        if latest_commit is not None and latest_commit["k"] != k:
            raise ValueError(f"{path} holds {latest_commit['k']}-mers, not {k}-mers")

    def deliveries(self) -> list[int]:
        """Return the applied delivery IDs in commit order, oldest first."""
        return [commit["delivery"] for commit in self._output.commits()][::-1]

    def apply(self, delivery: int, read_lines: DataFrame) -> bool:
        """Upsert a delivery, adding to existing counts. Return False if it was already applied."""
        applied_ids = self.deliveries()
        if delivery in applied_ids:
            return False
        study = Study.from_frames(read_lines=read_lines)
        samples = distinct_names(study.read_samples(), "sample_uuid")
        merged = count_sample_kmers(self._spark, study, k=self._k, above=0).withColumns(
            {"first_delivery": lit(delivery), "last_delivery": lit(delivery)}
        )
        if applied_ids:
            merged = (
                merged.unionByName(self._rows(samples))
                .groupBy("sample_uuid", "kmer")
                .agg(
                    F.sum("kmer_count").alias("kmer_count"),
                    F.min("first_delivery").alias("first_delivery"),
                    F.max("last_delivery").alias("last_delivery"),
                )
            )
        self._output.commit(
            len(applied_ids), merged, delivery=delivery, k=self._k, samples=samples
        )
        return True

    def counts(self, above: int = 0) -> DataFrame:
        """Return the current totals that exceed ``above``."""
        return self._rows().filter(col("kmer_count") > above)

    def unused_folders(self) -> list[str]:
        """List the data directories left by aborted upserts or fully superseded commits."""
        return self._output.unused_folders(
            commit for commit, _ in self._current_commits()
        )

    def _rows(self, samples: Collection[str] | None = None) -> DataFrame:
        dfs = [self._output.read([])]
        for commit, active_samples in self._current_commits():
            selected = (
                active_samples
                if samples is None
                else active_samples.intersection(samples)
            )
            if selected:
                dfs.append(
                    self._output.read([commit]).filter(
                        col("sample_uuid").isin(selected)
                    )
                )
        return reduce(DataFrame.union, dfs)

    def _current_commits(self) -> Iterator[tuple[Commit, set[str]]]:
        """Yield each commit that holds the latest data for any samples, with those samples."""
        seen_samples: set[str] = set()
        for commit in self._output.commits():
            if active_samples := set(commit["samples"]) - seen_samples:
                yield commit, active_samples
                seen_samples |= active_samples
