"""Quality and adapter trimming for FASTQ records."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, left, length, lit, upper

from strandwork.functions.paths import FASTA_SUFFIX, fasta_stem, with_suffix
from strandwork.functions.text import concat_in_order
from strandwork.operators.fasta import parse_sequence_lines
from strandwork.operators.fastq import (
    LOW_QUALITY_THRESHOLD,
    QUALITY_OFFSET,
    fastq_entries,
)
from strandwork.plans.batches import concat_bytes, map_chunks
from strandwork.plans.scratch import materialize, store
from strandwork.sinks.text import write_parts
from strandwork.study import Study, StudySource

SHORTEST_ADAPTER_MATCH = 3
BASES_PER_MISMATCH = 10
# Cap the total adapter size: every task holds all adapters and matches each against every read.
MAX_ADAPTER_BYTES = 16 << 20
CHUNK_BYTES = 1 << 20


def trim_fastq_reads(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    adapter_prefix: str = "adapter",
    min_length: int = 21,
) -> DataFrame:
    """Apply quality trimming and then adapter trimming to each FASTQ record.

    Quality trimming removes the shortest suffix with the largest total deficit below Q20. Adapter
    trimming cuts at the first position where the remaining bases match an adapter prefix with at
    least 90% identity. Adapters are the known contaminants whose names start with
    ``adapter_prefix``. ``is_kept`` is true if at least ``min_length`` bases remain.

    If ``output`` is set, kept records are written there under ``fastq``, mirroring each input path.
    Their bases go to ``reads/SAMPLE.fa``; ``reads`` can be passed to ``count_kmers_in_files``.
    """
    study = Study.of(spark, study)
    adapters = _collect_adapters(study.table("screen_lines"), adapter_prefix)
    records = fastq_entries(study.table("read_lines")).select(
        "line_id", "file_path", "line_text", upper("sequence").alias("bases"), "quality"
    )

    def append_trimmed_lengths(chunk: pa.Table) -> pa.Table:
        quality_trimmed_lengths, final_lengths = _compute_trimmed_lengths(
            chunk["bases"], chunk["quality"], adapters
        )
        return chunk.append_column("sound", [quality_trimmed_lengths]).append_column(
            "left", [final_lengths]
        )

    schema = f"{records.schema.toNullable().toDDL()}, sound int, left int"
    trimmed = map_chunks(
        records, append_trimmed_lengths, schema, chunk_bytes=CHUNK_BYTES
    ).select(
        "line_id",
        "file_path",
        "line_text",
        left("bases", "left").alias("bases"),
        left("quality", "left").alias("qualities"),
        (length("quality") - col("sound")).alias("quality_cut"),
        (col("sound") - col("left")).alias("adapter_cut"),
        (col("left") >= min_length).alias("is_kept"),
    )
    if output is not None:
        trimmed = materialize(trimmed)
        fastq_record = concat_ws("\n", "line_text", "bases", lit("+"), "qualities")
        for folder, name, line in (
            ("fastq", col("file_path"), fastq_record),
            ("reads", with_suffix(fasta_stem(), FASTA_SUFFIX), col("bases")),
        ):
            write_parts(
                trimmed.filter("is_kept"),
                f"{output}/{folder}",
                name=name,
                order=["file_path", "line_id"],
                line=line,
                also=study.files("read_lines"),
            )
    return trimmed.drop("line_text")


def _collect_adapters(screen_lines: DataFrame, prefix: str) -> list[str]:
    adapters = store(
        parse_sequence_lines(screen_lines)
        .filter(col("name").startswith(prefix))
        .groupBy("entry")
        .agg(upper(concat_in_order("start_pos", "bases")).alias("bases"))
    )
    if adapters.memory_bytes > MAX_ADAPTER_BYTES:
        raise ValueError(f"The entries named {prefix}... are too large to be adapters")
    return sorted({row.bases for row in adapters.rows.collect()})


def _compute_trimmed_lengths(
    bases: pa.ChunkedArray, qualities: pa.ChunkedArray, adapters: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return read lengths after quality trimming and after both steps. Reads must be non-empty."""
    lengths = pc.binary_length(bases).to_numpy()
    starts = np.cumsum(lengths) - lengths
    offsets = np.arange(lengths.sum()) - np.repeat(starts, lengths)

    quality_codes = concat_bytes(qualities.combine_chunks()).astype(np.int64)
    deficits = QUALITY_OFFSET + LOW_QUALITY_THRESHOLD - quality_codes
    prefix_sums = np.cumulative_sum(deficits, include_initial=True)
    suffix_sums = np.repeat(prefix_sums[starts + lengths], lengths) - prefix_sums[:-1]
    max_suffix_sums = np.maximum.reduceat(suffix_sums, starts)
    cut_offsets = np.maximum.reduceat(
        offsets * (suffix_sums == np.repeat(max_suffix_sums, lengths)), starts
    )
    quality_trimmed_lengths = np.where(max_suffix_sums > 0, cut_offsets, lengths)

    base_bytes = concat_bytes(bases.combine_chunks())
    remaining_lengths = (np.repeat(quality_trimmed_lengths, lengths) - offsets).astype(
        np.int32
    )
    is_adapter_start = np.zeros(len(base_bytes), bool)
    for adapter in adapters:
        mismatches = np.zeros(len(base_bytes), np.int32)
        for shift, base in enumerate(adapter[: quality_trimmed_lengths.max()]):
            end = len(base_bytes) - shift
            mismatches[:end] += (base_bytes[shift:] != ord(base)) & (
                remaining_lengths[:end] > shift
            )
        min_overlap = np.maximum(
            BASES_PER_MISMATCH * mismatches, SHORTEST_ADAPTER_MATCH
        )
        is_adapter_start |= np.minimum(remaining_lengths, len(adapter)) >= min_overlap
    final_lengths = np.minimum.reduceat(
        offsets + remaining_lengths * ~is_adapter_start, starts
    )
    return quality_trimmed_lengths.astype(np.int32), final_lengths.astype(np.int32)
