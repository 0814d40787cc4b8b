"""Integer arithmetic and test statistics as column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, exp, lit

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform 64-bit integer division, truncating toward zero."""
    return call_function(
        "div", column(dividend).cast("long"), lit(divisor).cast("long")
    )


def chi_square_terms(
    a: Column, b: Column, c: Column, d: Column
) -> tuple[Column, Column]:
    """Return the numerator and denominator of Pearson's chi-square for the table [[a, b], [c, d]].

    Both preserve the input type, so decimal inputs allow an exact comparison.
    """
    det = a * d - b * c
    return (a + b + c + d) * det * det, (a + b) * (c + d) * (a + c) * (b + d)


def logistic(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-logit))
