"""Fixed-length feature vectors, built from counts and scored by linear models."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from strandwork.functions.arithmetic import ColumnOrName, column


def sparse_vector(index: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate a group into (index, value) entries sorted by index. Indices must be unique."""
    entry = struct(
        column(index).cast("int").alias("index"), column(value).alias("value")
    )
    return sort_array(collect_list(entry))


def to_dense_frequencies(entries: str, size: int, total: ColumnOrName) -> Column:
    """Convert a non-empty ``sparse_vector`` to ``size`` dense values, each divided by ``total``."""

    def with_leading_zeros(entry: Column, position: Column) -> Column:
        previous_index = coalesce(get(entries, position - 1)["index"], lit(-1))
        zeros = array_repeat(lit(0.0), entry["index"] - previous_index - 1)
        return concat(zeros, array(entry["value"] / column(total)))

    trailing_zeros = array_repeat(lit(0.0), size - 1 - element_at(entries, -1)["index"])
    return concat(flatten(transform(entries, with_leading_zeros)), trailing_zeros)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two arrays of equal length."""
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
