"""Exact k-mer counting over the ``bases`` column.

Tasks encode and pre-aggregate each chunk of reads, so a hot k-mer produces one row per chunk.
Spark's native aggregation then shuffles, sums and spills those rows. Chunks are independent.

Long k-mers rarely repeat within a chunk, so they are pre-aggregated and shuffled as runs. This
colocates all occurrences of a k-mer in one task, which counts them without another shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod

from strandwork.functions.dna import BASES, has_valid_kmer
from strandwork.functions.kmer_codes import (
    MAX_K,
    Strand,
    encode_valid_kmers,
    decode_kmer,
)
from strandwork.functions.kmer_runs import pack_runs, find_invalid_runs
from strandwork.operators.kmers import split_for_encoding, explode_kmers
from strandwork.operators.run_counts import (
    BUNDLE_SCHEMA,
    bucket_count,
    bundle_runs,
    sum_runs,
)
from strandwork.plans.batches import iter_chunks, map_chunks, split_by
from strandwork.plans.packing import repartition_packed
from strandwork.plans.partitions import estimate_num_partitions
from strandwork.plans.projection import with_columns_once

# Bytes of sequence text that a task pre-aggregates at a time.
CHUNK_BYTES = 4 << 20
# From this length on, there are at least as many possible k-mers as a chunk can hold.
LONG_K = 11
# Target bytes of stored input per task that sorts the resulting runs.
INPUT_BYTES_PER_TASK = 8 << 20

_PARTIAL_COUNT_SCHEMA = "holder bigint, code bigint, kmer_count bigint"
_ALL_RUNS_SCHEMA = f"{BUNDLE_SCHEMA}, bases string, kmer_count bigint, minimizer int"


def count_kmers(sequences: DataFrame, k: int, by: str, above: int = 0) -> DataFrame:
    """Return ``kmer_count`` per 64-bit key ``by`` and ``kmer``, where it exceeds ``above``.

    K-mers are defined as in ``explode_kmers``, and sequences must be uppercase. In a single pass,
    ACGT-only k-mers that fit in a code are counted in encoded form and all others as strings.
    """
    sequences = sequences.select(by, "bases").filter(col("bases") != "")
    if k > MAX_K:
        kmers = explode_kmers(sequences, k).withColumn("kmer_count", lit(1))
        return _sum_partial_counts(kmers, [by, "kmer"], above)

    pieces = _pieces(sequences, k, by).withColumn(
        "needs_text", _has_unencodable_kmer("bases", k)
    )
    if k < LONG_K:
        counts = _sum_partial_counts(
            _count_short_kmers(pieces, k), ["holder", "code", "kmer"], above
        )
    else:
        counts = sum_runs(_count_and_shuffle_runs(pieces, k), k, "forward", above)
    kmer = coalesce("kmer", decode_kmer("code", k)).alias("kmer")
    return counts.select(col("holder").alias(by), kmer, "kmer_count")


def count_codes(
    sequences: DataFrame,
    k: int,
    by: str | None = None,
    strand: Strand = "canonical",
    *,
    above: int = 0,
) -> DataFrame:
    """Return ``kmer_count`` per ``code`` and optional 64-bit key ``by``, where it exceeds ``above``."""
    keys = [by, "code"] if by else ["code"]
    if k < LONG_K:
        return _sum_partial_counts(
            count_codes_per_chunk(sequences, k, by, strand), keys, above
        )
    count_chunk = partial(_count_chunk_runs, k=k, buckets=bucket_count(sequences))
    runs = map_chunks(
        _pieces(sequences, k, by), count_chunk, BUNDLE_SCHEMA, chunk_bytes=CHUNK_BYTES
    )
    partitioned = runs.repartition(
        estimate_num_partitions(runs, INPUT_BYTES_PER_TASK), "holder", "bucket"
    )
    counts = sum_runs(partitioned, k, strand, above)
    return counts.withColumnRenamed("holder", by or "holder").select(
        *keys, "kmer_count"
    )


def count_codes_colocated(sequences: DataFrame, k: int, by: str) -> DataFrame:
    """Count canonical codes, partitioned by ``code`` so later per-code steps avoid a shuffle."""
    partial_counts = count_codes_per_chunk(sequences, k, by, "canonical")
    return _sum_partial_counts(partial_counts.repartition("code"), [by, "code"], 0)


def count_codes_per_chunk(
    sequences: DataFrame, k: int, by: str | None, strand: Strand
) -> DataFrame:
    """Return partial counts, with one row per chunk of reads, ``by`` value and ``code``."""
    count_chunk = partial(_count_chunk_codes, k=k, strand=strand)
    counts = map_chunks(
        _pieces(sequences, k, by),
        count_chunk,
        _PARTIAL_COUNT_SCHEMA,
        chunk_bytes=CHUNK_BYTES,
    )
    return counts.withColumnRenamed("holder", by) if by else counts.drop("holder")


def _pieces(sequences: DataFrame, k: int, by: str | None) -> DataFrame:
    group_key = (col(by) if by else lit(0)).cast("long").alias("holder")
    return split_for_encoding(sequences.select(group_key, "bases"), k).drop(
        "piece_start"
    )


def _has_unencodable_kmer(text: str, k: int) -> Column:
    return (octet_length(text) < k) | col(text).rlike(f"[^{BASES}]")


def _count_short_kmers(pieces: DataFrame, k: int) -> DataFrame:
    """Return partial counts by ``code``, or by ``kmer`` for k-mers that cannot be encoded."""
    count_chunk = partial(_count_codes_with_passthrough, k=k)
    counts = map_chunks(
        pieces,
        count_chunk,
        f"{_PARTIAL_COUNT_SCHEMA}, bases string",
        chunk_bytes=CHUNK_BYTES,
    )
    is_mixed = has_valid_kmer("bases", k).eqNullSafe(True)
    kmers = explode_kmers(with_columns_once(counts, is_mixed=is_mixed), k)
    return kmers.filter(~col("is_mixed") | _has_unencodable_kmer("kmer", k))


def _count_and_shuffle_runs(pieces: DataFrame, k: int) -> DataFrame:
    """Pre-aggregate encoded and text runs, then shuffle them to the tasks that sum their k-mers."""
    buckets = bucket_count(pieces)
    num_partitions = estimate_num_partitions(pieces, INPUT_BYTES_PER_TASK)
    count_chunk = partial(_count_all_chunk_runs, k=k, buckets=buckets)
    runs = map_chunks(pieces, count_chunk, _ALL_RUNS_SCHEMA, chunk_bytes=CHUNK_BYTES)
    text_bucket = -1 - pmod(coalesce("minimizer", F.hash("bases")), lit(buckets))
    runs = runs.withColumn("bucket", coalesce("bucket", text_bucket)).drop("minimizer")
    partition_id = pmod(F.hash("holder", "bucket"), lit(num_partitions))
    return repartition_packed(
        runs.withColumn("task", partition_id), num_partitions, "task"
    )


def _sum_partial_counts(
    partial_counts: DataFrame, keys: list[str], above: int
) -> DataFrame:
    counts = partial_counts.groupBy(*keys).agg(F.sum("kmer_count").alias("kmer_count"))
    return counts.filter(col("kmer_count") > above)


def _count_chunk_codes(pieces: pa.Table, k: int, strand: Strand) -> pa.Table:
    """Count a chunk's codes per group, using a dense array for groups with at least 4^k codes."""
    partial_counts = []
    for group_key, group in split_by(pieces, "holder"):
        codes = encode_valid_kmers(group["bases"].combine_chunks(), k, strand)
        if len(codes) >= 4**k:
            dense_counts = np.bincount(codes)
            codes = np.flatnonzero(dense_counts)
            counts = dense_counts[codes]
        else:
            codes, counts = np.unique(codes, return_counts=True)
        group_keys = np.full(len(codes), group_key)
        partial_counts.append(
            pa.table({"holder": group_keys, "code": codes, "kmer_count": counts})
        )
    return pa.concat_tables(partial_counts)


def _count_codes_with_passthrough(pieces: pa.Table, k: int) -> pa.Table:
    """Return code counts, followed by counts of distinct pieces that have unencodable k-mers."""
    piece_counts = _count_row_occurrences(
        pieces.filter(pieces["needs_text"]).select(["holder", "bases"])
    )
    return pa.concat_tables(
        [_count_chunk_codes(pieces, k, "forward"), piece_counts],
        promote_options="default",
    )


def _count_chunk_runs(pieces: pa.Table, k: int, buckets: int) -> pa.Table:
    runs = pack_runs(pieces.select(["holder", "bases"]), k).drop_columns("offset")
    return bundle_runs(_count_row_occurrences(runs), k, buckets)


def _count_all_chunk_runs(pieces: pa.Table, k: int, buckets: int) -> pa.Table:
    """Count a chunk's encoded runs, pieces too short to form a run, and unencodable text runs."""
    text_pieces = pieces.filter(pieces["needs_text"]).select(["holder", "bases"])
    short_counts = _count_row_occurrences(
        text_pieces.filter(pc.less(pc.utf8_length(text_pieces["bases"]), k))
    )
    short_counts = short_counts.append_column(
        "minimizer", pa.nulls(short_counts.num_rows, pa.int32())
    )
    # Use smaller chunks: text runs overlap, making them several times larger than their pieces.
    subchunks = iter_chunks(iter(text_pieces.to_batches()), size=CHUNK_BYTES // 8)
    text_counts = (
        _count_row_occurrences(find_invalid_runs(subchunk, k)) for subchunk in subchunks
    )
    partial_counts = [_count_chunk_runs(pieces, k, buckets), short_counts, *text_counts]
    return pa.concat_tables(partial_counts, promote_options="permissive")


def _count_row_occurrences(rows: pa.Table) -> pa.Table:
    """Return the distinct rows with their occurrence counts as ``kmer_count``."""
    counts = rows.group_by(rows.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "kmer_count"})
