"""Link reads within a sample that share a canonical k-mer.

Each read containing a k-mer is linked only to the first read containing it, which yields the same
connected components as linking all pairs. Reads are linked within each chunk, then the first reads
are linked across chunks, so a hot k-mer is shuffled only once per chunk.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from strandwork.functions.kmer_codes import INVALID_CODE, encode_kmer_batch
from strandwork.operators.kmers import split_for_encoding
from strandwork.plans.batches import map_chunks, split_by

CHUNK_BYTES = 2 << 20


def link_reads_by_shared_kmers(reads: DataFrame, k: int) -> DataFrame:
    """Return distinct ``line_id`` pairs ``a < b`` for reads with ``sample_key`` and ``bases``."""
    pieces = split_for_encoding(reads.select("sample_key", "line_id", "bases"), k)
    # Sort so that a retried task produces the same chunks and its links stay consistent.
    pieces = pieces.sortWithinPartitions("sample_key", "line_id", "piece_start")
    schema = "sample_key bigint, code bigint, a bigint, b bigint"
    links = map_chunks(
        pieces, partial(_link_within_chunk, k=k), schema, chunk_bytes=CHUNK_BYTES
    )
    # Links resolved within a chunk have a null sample_key, so they pass through the window
    # unchanged, in separate partitions keyed by read.
    kmer_window = Window.partitionBy("sample_key", coalesce("code", "b"))
    first_read = coalesce("a", F.min("b").over(kmer_window)).alias("a")
    return links.select(first_read, "b").filter("a < b").distinct()


def _link_within_chunk(pieces: pa.Table, k: int) -> pa.Table:
    """Return the first read ``b`` per sample and code, plus links (``a``, ``b``) to later reads."""
    first_reads, links = [], []
    for sample_key, group in split_by(pieces, "sample_key"):
        code_lists = encode_kmer_batch(group["bases"].combine_chunks(), k, "canonical")
        codes = code_lists.values.to_numpy()
        line_ids = np.repeat(group["line_id"].to_numpy(), np.diff(code_lists.offsets))[
            codes != INVALID_CODE
        ]
        unique_codes, first_idx, inverse_idx, _ = np.unique_all(
            codes[codes != INVALID_CODE]
        )
        sample_keys = np.full(len(unique_codes), sample_key)
        first_reads.append(
            pa.table(
                {
                    "sample_key": sample_keys,
                    "code": unique_codes,
                    "b": line_ids[first_idx],
                }
            )
        )
        first_line_ids = line_ids[first_idx][inverse_idx]
        links.append(
            pa.table({"a": first_line_ids, "b": line_ids}).filter(
                first_line_ids != line_ids
            )
        )
    unique_links = (
        pa.concat_tables(links).group_by(["a", "b"], use_threads=False).aggregate([])
    )
    combined = pa.concat_tables([*first_reads, unique_links], promote_options="default")
    return combined.select(["sample_key", "code", "a", "b"])
