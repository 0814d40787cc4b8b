"""Parse sequence lines from read files and associate them with samples."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, md5, unhex, upper

from strandwork.functions.dna import is_read
from strandwork.functions.paths import fasta_stem
from strandwork.operators.samples import sample_key
from strandwork.plans.partitions import ensure_parallelism
from strandwork.plans.scratch import materialize


def parse_reads(read_lines: DataFrame, max_length: int | None = None) -> DataFrame:
    """Return ``line_id``, ``file_path``, ``sample_uuid``, ``sample_key`` and uppercase ``bases``.

    ``max_length`` applies to the raw line.
    """
    lines = read_lines.filter(is_read())
    if max_length is not None:
        lines = lines.filter(length("line_text") <= max_length)
    return lines.select(
        "line_id",
        "file_path",
        fasta_stem().alias("sample_uuid"),
        sample_key(fasta_stem()).alias("sample_key"),
        upper("line_text").alias("bases"),
    )


def apply_per_distinct_sequence(
    reads: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an expensive transform once per distinct sequence and join the results to the reads.

    ``transform`` receives ``text_id`` and ``bases`` and returns rows keyed by ``text_id``. Its
    output replaces ``bases``, and reads without a result are dropped. Deduplicating first means
    that duplicate reads add no rows to k-mer joins.
    """
    sequences = materialize(
        reads.groupBy("bases").agg(F.min("line_id").alias("text_id"))
    )
    digest = unhex(md5("bases")).alias("_digest")
    results = transform(ensure_parallelism(sequences)).join(
        sequences.select("text_id", digest), "text_id"
    )
    return (
        reads.select("*", digest)
        .join(results, "_digest")
        .drop("_digest", "text_id", "bases")
    )
