"""Ranking operators: top N within groups and a global top k.

Ties are always broken by explicit extra sort keys, so results are
deterministic. Both operators let Spark cut rows early: a `row_number` filter
becomes a `WindowGroupLimit` that keeps only N rows per group on each map side
before the shuffle, and `orderBy().limit()` becomes `TakeOrderedAndProject`,
which keeps k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """At most `n` rows per group, the first `n` in `order_by` order.

    Exactly `n` rows are kept when the group has that many, even on ties, so
    `order_by` should end with keys that make the order total.
    """
    rank = "__rank"
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n).drop(rank)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first `k` rows of `df` in `order_by` order."""
    return df.orderBy(*order_by).limit(k)
