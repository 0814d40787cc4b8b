"""File source and trigger configuration for streaming queries."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, replace, url_decode, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from strandwork.plans.partitions import estimate_input_bytes
from strandwork.session import defaults
from strandwork.sources.storage import Storage
from strandwork.sources.tables import TIMED_LINE_SCHEMA
from strandwork.sources.text import modification_time

BACKFILL_BATCHES = 3
MIN_FILE_BYTES = 512 << 10
MAX_FILE_BYTES = 128 << 20
# Default to RocksDB: state may outgrow the executor heap, and a checkpoint cannot switch providers.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Deliveries:
    """A streaming source that watches a directory for new, fully written files.

    ``parquet`` files are parts of a line table. Each ``text`` file is a complete BED or read file;
    its lines have a null ``line_id`` and use the file's modification time as ``written_at``.

    Without a ``poll_interval`` such as ``"1 minute"``, the stream processes the available files and
    stops. State is stored in RocksDB unless the session configures another state store provider.
    """

    folder: str
    file_format: Literal["parquet", "text"] = "parquet"
    files_per_batch: int = 1000
    poll_interval: str | None = None

    @classmethod
    def of_table(cls, spark: SparkSession, folder: str) -> "Deliveries":
        """Create a source that reads a line table in place, in a few batches given enough files."""
        table_df = spark.read.schema(TIMED_LINE_SCHEMA).parquet(
            Storage(spark).literal(folder)
        )
        batch_size = max(1, len(table_df.inputFiles()) // BACKFILL_BATCHES)
        return cls(folder, files_per_batch=min(batch_size, cls.files_per_batch))

    @classmethod
    def of_copy(cls, lines_df: DataFrame, output: str) -> "Deliveries":
        """Create a source by copying a DataFrame under ``output`` as files for a few batches.

        A restart reuses the same copy, and fails if the input lines have changed.
        """
        spark = lines_df.sparkSession
        storage = Storage(spark)
        backfill_dir = f"{output}/backfill"
        line_hash = xxhash64(*lines_df.columns).cast("decimal(20, 0)")
        count, checksum = lines_df.agg(F.count("*"), F.sum(line_hash)).first()
        _record_or_validate_input_metadata(
            storage, output, "content", f"{count} lines with checksum {checksum}"
        )
        if not storage.exists(backfill_dir):
            input_bytes = estimate_input_bytes(lines_df) or 0
            cores = spark.sparkContext.defaultParallelism
            parallelism = min(cores, 1 + input_bytes // MIN_FILE_BYTES)
            num_files = max(
                BACKFILL_BATCHES * parallelism, input_bytes // MAX_FILE_BYTES
            )
            staging_dir = f"{storage.make_temporary_folder(output, '_staging')}/lines"
            lines_df.repartition(num_files).write.parquet(staging_dir)
            storage.move(staging_dir, backfill_dir)
        return cls.of_table(spark, backfill_dir)

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the incoming files as a streaming line table."""
        reader = spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)
        # By default, Spark skips files more than a week older than the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        source_dir = Storage(spark).literal(self.folder)
        if self.file_format == "parquet":
            return reader.schema(TIMED_LINE_SCHEMA).parquet(source_dir)
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
        return reader.text(source_dir).select(
            lit(None).cast("long").alias("line_id"),
            concat(lit(f"{self.folder.rstrip('/')}/"), file_name).alias("file_path"),
            col("value").alias("line_text"),
            modification_time().alias("written_at"),
        )

    def run(
        self, spark: SparkSession, output: str, **writers: DataStreamWriter
    ) -> None:
        """Run the named queries concurrently, each with its own checkpoint under ``output``.

        Blocks until all terminate. If one fails, the others are stopped and its error is raised.
        Checkpoints are tied to their source, so reusing an output with a different source fails.
        """
        storage = Storage(spark)
        _record_or_validate_input_metadata(
            storage,
            output,
            "source",
            f"{self.file_format} {storage.qualified(self.folder)}",
        )
        interval = self.poll_interval
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        active_queries = []
        try:
            for name, writer in writers.items():
                checkpoint = storage.resolve(f"{output}/checkpoints/{name}")
                writer = writer.option("checkpointLocation", checkpoint).trigger(
                    **trigger
                )
                with defaults(spark, STATE_STORE_CONFIG):
                    active_queries.append(writer.start())
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()


def _record_or_validate_input_metadata(
    storage: Storage, output: str, key: str, value: str
) -> None:
    """Save an input metadata value on the first run, and check that it matches on restart."""
    metadata_path = f"{output}/checkpoints/_{key}"
    if not storage.exists(metadata_path):
        storage.publish_text(metadata_path, value)
    elif (stored_value := storage.read_text(metadata_path)) != value:
        raise ValueError(
            f"{output} continues another {key}: {stored_value}, not {value}"
        )
