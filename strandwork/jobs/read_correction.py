"""Correction of single-base sequencing errors using the study's k-mer spectrum."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    length,
    lit,
    overlay,
    posexplode,
    replace,
    shiftright,
    struct,
    substring,
    when,
)

from strandwork.functions.dna import BASES, reverse_complement
from strandwork.functions.kmer_codes import encode_kmers, reverse_complement_code
from strandwork.functions.text import split_into_chunks
from strandwork.operators.kmer_counts import count_codes
from strandwork.operators.kmers import lookup_kmers
from strandwork.plans.joins import with_join_hint_for_size
from strandwork.plans.projection import with_columns_once
from strandwork.plans.scratch import MaterializedTable, materialize, store
from strandwork.sinks.text import write_parts
from strandwork.study import Study, StudySource

POSITIONS_PER_CHUNK = 160
# Number of adjacent positions whose substitutions are all tested by a single join row.
POSITIONS_PER_BLOCK = 5
_CHUNK_KEYS = ["line_id", "piece_no"]
_CORRECTION_COLUMNS = ["line_id", "read_pos", "old_base", "new_base"]


def correct_read_errors(
    spark: SparkSession,
    study: StudySource,
    output: str | None = None,
    *,
    k: int = 21,
    min_count: int = 3,
) -> DataFrame:
    """Find unambiguous single-base corrections for suspect read positions.

    A k-mer is trusted if its canonical form occurs at least ``min_count`` times in the study. A
    position is suspect if no trusted k-mer of its read covers it, and is corrected if exactly one
    base makes all covering k-mers trusted. If ``output`` is set, every read file is written there
    with the corrections applied, mirroring the input path.
    """
    study = Study.of(spark, study)
    reads = study.reads()
    trusted_kmers = store(
        count_codes(reads, k, above=min_count - 1).selectExpr("code", "true AS value")
    )
    suspect_chunks = materialize(
        _flag_untrusted_kmers(
            _split_into_overlapping_chunks(reads, k), trusted_kmers, k
        )
    )
    corrections = (
        _validate_substitutions(
            materialize(
                _find_candidate_substitutions(suspect_chunks, trusted_kmers, k)
            ),
            trusted_kmers,
            k,
        )
        .groupBy("line_id", "read_pos", "old_base")
        .agg(F.min("new_base").alias("new_base"), count("*").alias("choices"))
        .filter("choices = 1")
        .select(*_CORRECTION_COLUMNS)
    )
    if output is not None:
        corrections = materialize(corrections)
        lines = materialize(_apply_corrections(corrections, study.table("read_lines")))
        write_parts(
            lines, output, name="file_path", order=["line_id"], line=col("line_text")
        )
    return corrections


def _split_into_overlapping_chunks(reads: DataFrame, k: int) -> DataFrame:
    """Split correctable reads so that all k-mers covering any position fall within one chunk."""
    correctable_reads = reads.filter(
        (length("bases") >= k) & ~col("bases").rlike(f"[^{BASES}N]")
    )
    chunks = posexplode(split_into_chunks("bases", POSITIONS_PER_CHUNK, 2 * (k - 1)))
    return correctable_reads.select(
        "line_id",
        length("bases").alias("read_length"),
        chunks.alias("piece_no", "bases"),
    )


def _flag_untrusted_kmers(
    chunks: DataFrame, trusted_kmers: MaterializedTable, k: int
) -> DataFrame:
    """Return chunks with a suspect position, adding a ``marks`` mask with 1 per untrusted k-mer.

    The mask is padded with ``k - 1`` digits on each side: ones at a read boundary, zeros otherwise.
    The 0-based position ``at`` is therefore suspect if and only if the ``k`` digits starting there
    are all ones.
    """
    word_indices = range(math.ceil((POSITIONS_PER_CHUNK + k - 1) / 64))
    bitmask_exprs = (
        f"bit_or(if(offset div 64 = {i}, 1L << offset % 64, 0L))" for i in word_indices
    )
    bit_string_sql = " || ".join(
        f"reverse(lpad(bin(weak{i}), 64, '0'))" for i in word_indices
    )
    is_last_chunk = f"piece_no * {POSITIONS_PER_CHUNK} + length(bases) = read_length"
    left_pad, right_pad = (
        f"repeat(if({is_boundary}, '1', '0'), {k - 1})"
        for is_boundary in ("piece_no = 0", is_last_chunk)
    )
    mask_sql = f"{left_pad} || left({bit_string_sql}, length(bases) - {k - 1}) || {right_pad} AS marks"
    return (
        lookup_kmers(
            chunks.select(*_CHUNK_KEYS, "bases"), trusted_kmers, k, keep_unclean=True
        )
        .filter("value IS NULL")
        .groupBy(*_CHUNK_KEYS)
        .agg(
            *(
                F.expr(expr).alias(f"weak{i}")
                for i, expr in zip(word_indices, bitmask_exprs)
            )
        )
        .join(chunks.hint("merge"), _CHUNK_KEYS)
        .selectExpr(*_CHUNK_KEYS, "bases", mask_sql)
        .filter(col("marks").contains("1" * k))
    )


def _find_candidate_substitutions(
    suspect_chunks: DataFrame, trusted_kmers: MaterializedTable, k: int
) -> DataFrame:
    """Return candidate substitutions at suspect positions, with their sequence ``context``."""
    left_flank_sql = f"substring(bases, greatest(at - {k - 2}, 1), least(at, {k - 1}))"
    right_flank_sql = f"substring(bases, at + 2, {k - 1})"
    return (
        _prefilter_substitutions(suspect_chunks, trusted_kmers, k)
        .join(suspect_chunks.hint("merge"), _CHUNK_KEYS)
        .filter(f"substring(marks, at + 1, {k}) = repeat('1', {k})")
        .selectExpr("*", f"substring('{BASES}', digit + 1, 1) AS new_base")
        .selectExpr(
            "line_id",
            f"piece_no * {POSITIONS_PER_CHUNK} + at + 1 AS read_pos",
            "substring(bases, at + 1, 1) AS old_base",
            "new_base",
            f"{left_flank_sql} || new_base || {right_flank_sql} AS context",
        )
        .filter("new_base != old_base AND NOT contains(context, 'N')")
    )


def _prefilter_substitutions(
    suspect_chunks: DataFrame, trusted_kmers: MaterializedTable, k: int
) -> DataFrame:
    """Return each position ``at`` and encoded base ``digit`` that makes one covering k-mer trusted.

    This probe k-mer ends in the position's block, on whichever strand it fits, and is joined to
    the trusted k-mers by prefix. In the middle of a very short read it fits on neither strand, so
    all four bases remain candidates.
    """
    block_size = min(POSITIONS_PER_BLOCK, k)
    blocks = (
        suspect_chunks.selectExpr(
            "*", f"explode(sequence(0, length(bases) - 1, {block_size})) AS low"
        )
        .filter(
            f"contains(substring(marks, low + 1, {k + block_size - 1}), repeat('1', {k}))"
        )
        .selectExpr("*", f"least(low + {block_size}, length(bases)) - 1 AS high")
        .selectExpr("*", f"high >= {k - 1} AS is_forward")
    )
    kmer_fits = F.expr(f"is_forward OR low + {k} <= length(bases)")
    kmer = when(
        col("is_forward"), substring("bases", col("high") - k + 2, k)
    ).otherwise(reverse_complement(substring("bases", col("low") + 1, k)))
    observed_code = encode_kmers(replace(kmer, lit("N"), lit(BASES[0])), k, "forward")[
        0
    ]
    probes = with_columns_once(blocks.filter(kmer_fits), seen=observed_code)
    both_strands = trusted_kmers.rows.select(
        explode(array("code", reverse_complement_code("code", k))).alias("code")
    )
    prefix_matches = shiftright("seen", 2 * block_size) == shiftright(
        "code", 2 * block_size
    )
    positions_sql = "explode(sequence(low, high)) AS at"
    matched = (
        probes.join(
            with_join_hint_for_size(both_strands, 2 * trusted_kmers.memory_bytes),
            prefix_matches,
        )
        .selectExpr("*", positions_sql)
        .selectExpr("*", "2 * if(is_forward, high - at, at - low) AS shift")
        .filter("((seen ^ code) & ~(3L << shift)) = 0")
        .selectExpr(
            *_CHUNK_KEYS,
            "at",
            "int((code >> shift) & 3) ^ if(is_forward, 0, 3) AS digit",
        )
    )
    unprobed = blocks.filter(~kmer_fits).selectExpr(*_CHUNK_KEYS, positions_sql)
    return matched.union(unprobed.selectExpr("*", "explode(sequence(0, 3)) AS digit"))


def _validate_substitutions(
    substitutions: DataFrame, trusted_kmers: MaterializedTable, k: int
) -> DataFrame:
    """Return the substitutions that make all covering k-mers trusted."""
    return (
        lookup_kmers(
            substitutions.withColumnRenamed("context", "bases"), trusted_kmers, k
        )
        .groupBy(*_CORRECTION_COLUMNS)
        .agg(every(col("value").isNotNull()).alias("all_trusted"))
        .filter("all_trusted")
    )


def _apply_corrections(corrections: DataFrame, read_lines: DataFrame) -> DataFrame:
    """Return all lines with corrections applied, keeping unreadable (null) lines as empty lines."""
    edits = collect_list(struct("read_pos", "new_base")).alias("edits")
    corrected_text = aggregate(
        "edits",
        "line_text",
        lambda text, edit: overlay(text, edit["new_base"], edit["read_pos"]),
    )
    return read_lines.join(
        corrections.groupBy("line_id").agg(edits), "line_id", "left"
    ).select(
        "line_id",
        "file_path",
        coalesce(corrected_text, "line_text", lit("")).alias("line_text"),
    )
