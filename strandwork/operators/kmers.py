"""Extract k-mers from sequences as strings or packed codes.

These operators read the ``bases`` column and pass all other columns through, so select only the
required columns first. Long sequences are split into overlapping pieces to keep the runtime linear.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
)

from strandwork.functions.kmer_codes import (
    INVALID_CODE,
    Strand,
    encode_kmers,
    validate_kmer_length,
)
from strandwork.functions.kmer_runs import RUN_SCHEMA, compute_minimizer, pack_runs
from strandwork.functions.text import split_into_chunks, cut, is_ascii
from strandwork.functions.vectors import to_dense_frequencies, sparse_vector
from strandwork.operators.kmer_runs import (
    SHARD_COLUMN,
    explode_runs,
    copartition_by_minimizer,
)
from strandwork.plans.batches import map_chunks
from strandwork.plans.projection import with_columns_once
from strandwork.plans.scratch import MaterializedTable

TEXT_KMERS_PER_PIECE = 160
CODES_PER_PIECE = 1024
MAX_PROFILE_K = 8
# Bytes of sequence text that a task packs into runs at a time.
CHUNK_BYTES = 4 << 20


def explode_kmers(sequences: DataFrame, k: int) -> DataFrame:
    """Explode ``bases`` into one ``kmer`` per offset, without validating the characters.

    A sequence that is null or shorter than ``k`` is emitted once as is. Empty ones are dropped.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    passthrough = _passthrough_columns(sequences)
    pieces = sequences.filter(~col("bases").eqNullSafe("")).select(
        *passthrough,
        explode(split_into_chunks("bases", TEXT_KMERS_PER_PIECE, k - 1)).alias(
            "_piece"
        ),
    )
    last_start = greatest(length("_piece") - k + 1, lit(1))
    return (
        with_columns_once(pieces, _ascii=is_ascii("_piece"))
        .withColumn("_start", explode(sequence(lit(1), last_start)))
        .select(*passthrough, cut("_piece", col("_start"), k, "_ascii").alias("kmer"))
    )


def split_for_encoding(
    sequences: DataFrame, k: int, kmers_per_piece: int = CODES_PER_PIECE
) -> DataFrame:
    """Split ``bases`` so each k-mer falls in exactly one piece; ``piece_start`` is 0-based."""
    validate_kmer_length(k)
    passthrough = _passthrough_columns(sequences)
    pieces = posexplode(split_into_chunks("bases", kmers_per_piece, k - 1)).alias(
        "_piece_no", "bases"
    )
    piece_start = f"_piece_no * {kmers_per_piece} AS piece_start"
    return sequences.select(*passthrough, pieces).selectExpr(
        *passthrough, piece_start, "bases"
    )


def explode_codes(
    sequences: DataFrame,
    k: int,
    strand: Strand = "canonical",
    keep_unclean: bool = False,
) -> DataFrame:
    """Explode ``bases`` into the 0-based ``offset`` and ``code`` of each ACGT-only k-mer."""
    passthrough = _passthrough_columns(sequences)
    exploded = posexplode(encode_kmers("bases", k, strand)).alias("_at", "code")
    codes = split_for_encoding(sequences, k).select(
        *passthrough, "piece_start", exploded
    )
    codes = codes.selectExpr(*passthrough, "piece_start + _at AS offset", "code")
    return codes if keep_unclean else codes.filter(col("code") != INVALID_CODE)


def kmer_runs(sequences: DataFrame, k: int, keep_unclean: bool = False) -> DataFrame:
    """Replace ``bases`` with the ``offset``, ``minimizer``, ``head`` and ``tail`` of each run."""
    pieces = split_for_encoding(sequences, k)
    schema = f"{pieces.drop('bases').schema.toDDL()}, offset int, {RUN_SCHEMA}"
    pack_chunk = partial(pack_runs, k=k, keep_unclean=keep_unclean)
    runs = map_chunks(pieces, pack_chunk, schema, chunk_bytes=CHUNK_BYTES)
    offset = "piece_start + offset AS offset"
    return runs.selectExpr(
        "minimizer", "head", "tail", *_passthrough_columns(sequences), offset
    )


def lookup_kmers(
    sequences: DataFrame, table: MaterializedTable, k: int, keep_unclean: bool = False
) -> DataFrame:
    """Left-join encoded k-mers, as in ``explode_codes``, to a lookup table of distinct codes.

    K-mers are shuffled only as runs and stay colocated within a run, so a per-sequence aggregation
    also shuffles at most one row per run. The sequences are scanned twice.
    """
    lookup = table.rows.withColumn("minimizer", compute_minimizer("code", k))
    runs, lookup = copartition_by_minimizer(
        kmer_runs(sequences, k, keep_unclean), lookup, table.row_count
    )
    joined = explode_runs(runs, k).join(
        lookup.hint("shuffle_hash"), [SHARD_COLUMN, "code"], "left"
    )
    return joined.drop(SHARD_COLUMN)


def build_kmer_profiles(counts: DataFrame, k: int, by: Sequence[str]) -> DataFrame:
    """Aggregate each group's ``kmer_count`` into ``kmer_total`` and ``frequencies`` by ``code``."""
    if k > MAX_PROFILE_K:
        raise ValueError(
            f"A profile has 4^k entries, so k must be at most {MAX_PROFILE_K}"
        )
    profiles = counts.groupBy(*by).agg(
        F.sum("kmer_count").alias("kmer_total"),
        sparse_vector("code", "kmer_count").alias("counts"),
    )
    frequencies = to_dense_frequencies("counts", 4**k, "kmer_total")
    return profiles.select(*by, "kmer_total", frequencies.alias("frequencies"))


def _passthrough_columns(sequences: DataFrame) -> list[str]:
    return [name for name in sequences.columns if name != "bases"]
