"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Add new columns that are evaluated once, even if later filters or join keys reference them.

    Catalyst's predicate pushdown inlines projected expressions into a filter, once per reference.
    It cannot do so through a generator, so the columns are wrapped in one that yields exactly one
    row. Pass either all ``Column`` objects or all SQL strings.
    """
    if all(isinstance(expr, str) for expr in columns.values()):
        fields = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
        return rows.selectExpr("*", f"inline(array(struct({fields})))")
    fields = struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", inline(array(fields)))
