"""Label columns used by the reports.

Two joining rules exist and both are kept on purpose:

* `joined_label` skips NULL parts (`concat_ws`): a NULL business with month 1
  gives `1`, and a trip always gets a label.
* `strict_label` is NULL as soon as one part is NULL (`concat`): every route
  with an unnamed zone falls into one NULL route.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def joined_label(sep: str, *parts: Column | str) -> Column:
    """Parts joined by `sep`, skipping NULL parts."""
    return F.concat_ws(sep, *parts)


def strict_label(sep: str, first: Column | str, second: Column | str) -> Column:
    """`first sep second`, or NULL when either part is NULL."""
    first = F.col(first) if isinstance(first, str) else first
    second = F.col(second) if isinstance(second, str) else second
    return F.concat(first, F.lit(sep), second)
