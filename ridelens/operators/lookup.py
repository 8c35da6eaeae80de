"""Dimension lookups that only broadcast a side whose size has been checked.

Trips are the fact table and grow without bound; the zone lookup is a small
dimension. Broadcasting the dimension keeps the fact side where it is (no
shuffle, and a hot zone holding a third of all trips costs nothing extra). A
broadcast is only safe for a bounded side, so the row count is proven with a
bounded `limit(...).count()` before the hint is given; beyond the bound the
join is left to Spark, which shuffles both sides and lets AQE split skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when `df` has at most `max_rows` rows.

    Reads at most `max_rows + 1` rows, so the check is cheap even when the
    answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    attrs: Sequence[str],
    prefix: str,
    broadcast: bool | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join `fact` to `dim` on `fact_key == dim_key` and add prefixed attributes.

    Keys compare as they are: no trimming or casting, and NULL never matches.
    Fact rows without a match are dropped, as in the reports this feeds. The
    dimension's key is not kept; its attributes are renamed `prefix + attr`
    before the join, so joining the same dimension twice cannot clash.

    `broadcast=None` checks the dimension size; True or False skips the check.
    """
    key = f"__{prefix}key"
    side = dim.select(
        F.col(dim_key).alias(key), *[F.col(a).alias(prefix + a) for a in attrs]
    )
    if broadcast is None:
        broadcast = fits_broadcast(dim, max_broadcast_rows)
    if broadcast:
        side = F.broadcast(side)
    return fact.join(side, F.col(fact_key) == F.col(key), "inner").drop(key)


def unmatched(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    broadcast: bool | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Fact rows whose key matches no dimension key (NULL keys included)."""
    key = "__probe_key"
    side = dim.select(F.col(dim_key).alias(key)).distinct()
    if broadcast is None:
        broadcast = fits_broadcast(dim, max_broadcast_rows)
    if broadcast:
        side = F.broadcast(side)
    return fact.join(side, F.col(fact_key) == F.col(key), "left_anti")
