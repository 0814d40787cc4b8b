"""A table of the latest row per key, maintained by a streaming query in update mode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from strandwork.sinks.commits import Commit, CommittedOutput

BATCHES_PER_SNAPSHOT = 32


class MergeOnReadTable:
    """A keyed table stored as per-batch deltas with periodic full snapshots.

    A delta's write cost scales with the changed rows, and readers merge a bounded number of commits.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self._output = CommittedOutput(spark, folder, f"{schema}, batch_no bigint")
        self._keys = list(keys)
        self._values = [
            name for name in StructType.fromDDL(schema).names if name not in keys
        ]

    def update(self, updates_df: DataFrame, batch_no: int) -> None:
        """Upsert rows by key. Idempotent: a replayed batch is not committed twice."""
        if self._output.has(batch_no):
            # A replayed batch must still be executed to restore the streaming state.
            updates_df.write.format("noop").mode("append").save()
            return
        batch_df = updates_df.withColumn("batch_no", lit(batch_no).cast("long"))
        is_snapshot = (batch_no + 1) % BATCHES_PER_SNAPSHOT == 0
        if is_snapshot:
            batch_df = self._latest(
                batch_df.unionByName(self._output.read(self._needed_commits()))
            )
        self._output.commit(batch_no, batch_df, is_snapshot=is_snapshot)

    def rows(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self._latest(self._output.read(self._needed_commits())).drop("batch_no")

    def unused_folders(self) -> list[str]:
        """List data directories that are uncommitted or superseded by the latest snapshot."""
        return self._output.unused_folders(self._needed_commits())

    def _needed_commits(self) -> list[Commit]:
        active_commits = []
        for commit in self._output.commits():
            active_commits.append(commit)
            if commit["is_snapshot"]:
                break
        return active_commits

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_values = (max_by(name, "batch_no").alias(name) for name in self._values)
        return versions_df.groupBy(*self._keys).agg(
            *latest_values, F.max("batch_no").alias("batch_no")
        )
