"""The tables of a stored corpus, and the steps on documents that all operators share."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    make_valid_utf8,
    md5,
    struct,
    unhex,
    when,
)

from strandwork.plans.batches import iter_chunks, map_chunks
from strandwork.plans.partitions import ensure_parallelism
from strandwork.session import set_if_unset, register_pickle_by_value
from strandwork.sources.storage import Storage
from strandwork.sources.tables import table_path

# Tasks work on about this much text at a time, which keeps their arrays near the processor cache.
CHUNK_BYTES = 1 << 20
# By default a whole split goes to Python as one batch, which both sides copy off the heap.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of ``documents``, ``labels``, ``benchmark``, ``conversations`` and ``embeddings``."""
    return spark.read.parquet(Storage(spark).literal(table_path(folder, name)))


def sanitize_text(name: str = "text") -> Column:
    """A text as the operators read it: null is empty, and bytes that are no UTF-8 are U+FFFD."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def fingerprint(name: str = "text") -> Column:
    """128 bits that stand for a text. Unlike an id, they are never null or ambiguous."""
    return unhex(md5(sanitize_text(name)))


def is_held_out(name: str = "doc_id") -> Column:
    """Whether a row is in the third that models never learn from. A null id is not."""
    return (crc32(col(name).cast("string")) % 3).eqNullSafe(1)


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Working columns beside the untouched ``row``, so that no name of the caller's can clash."""
    working = (column.alias(name) for name, column in columns.items())
    return rows.select(struct("*").alias("row"), *working)


def unwrap_rows(rows: DataFrame, text: Column, **columns: Column) -> DataFrame:
    """The boxed rows with a new text and further columns. ``n_chars`` follows a changed text."""
    fields = {"text": text, **columns}
    if "n_chars" in rows.schema["row"].dataType.names:
        unchanged = text.eqNullSafe(col("row.text"))
        fields["n_chars"] = when(unchanged, col("row.n_chars")).otherwise(length(text))
    row = col("row")
    for name, value in fields.items():
        row = row.withField(name, value)
    return rows.select(inline(array(row)))


def map_texts(
    documents: DataFrame,
    step: Callable[[pa.Table], pa.Table],
    schema: str,
    *carried: Column | str,
) -> DataFrame:
    """Apply a vectorised step to chunks of whole ``text`` values and the carried columns.

    Unless the session has chosen a size for Arrow batches, this sets it to that of a chunk.
    """
    set_if_unset(documents.sparkSession, ARROW_BATCH_BYTES_CONF, str(CHUNK_BYTES))
    rows = ensure_parallelism(documents.select(*carried, sanitize_text().alias("text")))
    return map_chunks(rows, step, schema, chunk_bytes=CHUNK_BYTES)


def apply_text_udf(
    spark: SparkSession, step: Callable[[pa.ChunkedArray], pa.Array], data_type: str
) -> Column:
    """``map_texts`` as a column with a value per ``text``. Other columns never enter Python."""
    set_if_unset(spark, ARROW_BATCH_BYTES_CONF, str(CHUNK_BYTES))
    register_pickle_by_value()

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = (pa.record_batch({"text": texts}) for texts in batches)
        for chunk in iter_chunks(tables, size=CHUNK_BYTES):
            yield step(chunk["text"])

    apply.__name__ = step.__name__
    return arrow_udf(apply, data_type)(sanitize_text())


class Shared[Value]:
    """A broadcast object of bounded size, which each Python worker unpacks once and then keeps.

    Its class travels with it, so executors need not have the library installed.
    """

    def __init__(self, spark: SparkSession, value: Value):
        register_pickle_by_value()
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        held = self._broadcast.value
        if "packed" in held:
            held["value"] = pickle.loads(held.pop("packed"))
        return held["value"]

    def release(self) -> None:
        """Free the object everywhere, once no plan needs it any more."""
        self._broadcast.destroy()
