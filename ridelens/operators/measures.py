"""Aggregate expressions with exact money arithmetic.

Measures are `decimal(18,4)`. Sums stay decimal until the end, so they are
exact whatever the order in which partial sums are combined, and only the
final value is turned into a double. A mean is that exact sum over the count
of non-NULL values. All of these are ordinary aggregate expressions: Spark
computes them partially on the map side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Exact sum of the non-NULL values as a double; NULL when there are none."""
    return F.sum(_col(c)).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Exact sum of the non-NULL values over their count, as a double."""
    col = _col(c)
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def ratio_of_means(numerator: Column | str, denominator: Column | str) -> Column:
    """Mean of `numerator` over mean of `denominator`, each over its own rows.

    This is neither a mean of ratios nor a ratio over common rows. NULL when
    either mean is NULL or the denominator's mean is zero.
    """
    return F.try_divide(exact_mean(numerator), exact_mean(denominator))


def count_rows() -> Column:
    """Number of rows in the group, NULLs included."""
    return F.count(F.lit(1))


def count_where(condition: Column) -> Column:
    """Rows for which `condition` is true; NULL counts as false."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def category_counts(
    column: str, values: Sequence[str], names: Sequence[str] | None = None
) -> list[Column]:
    """One count per listed value of `column`, compared exactly.

    This is a pivot with its values known in advance: one shuffle, no job to
    discover the values, and listed values with no rows give 0.
    """
    names = list(names) if names is not None else list(values)
    return [count_where(F.col(column) == F.lit(v)).alias(n) for v, n in zip(values, names)]
