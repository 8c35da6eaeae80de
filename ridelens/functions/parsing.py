"""Column expressions that read the text fields of raw trip files.

Trip files arrive as CSV and every trip field is text. These helpers turn that
text into typed values without ever raising: text that is not a plain number
becomes NULL. All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus sign, digits, optional fraction.
# `\z` anchors at the true end of the text (Java's `$` would also accept a
# trailing newline).
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
WHOLE_NUMBER_PATTERN = r"^[0-9]+\z"

MONEY_TYPE = "decimal(18,4)"
SECONDS_PER_DAY = 86400


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """Number held by text, or NULL.

    Spaces around the value are ignored. Anything but an optional minus sign,
    digits and an optional fraction (empty text, `NaN`, `1,204.50`, `$12.00`)
    gives NULL, as does a value too large for `data_type`.
    """
    t = F.trim(_as_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(data_type))


def unparseable(c: Column | str, data_type: str = MONEY_TYPE) -> Column:
    """True where the text is present and non-empty but holds no number."""
    col = _as_col(c)
    return col.isNotNull() & (col != F.lit("")) & parse_number(col, data_type).isNull()


def epoch_seconds(c: Column | str) -> Column:
    """Whole epoch seconds held by text; a fraction is dropped, bad text is NULL."""
    t = F.trim(_as_col(c))
    return F.when(
        t.rlike(NUMBER_PATTERN),
        F.regexp_extract(t, r"^(-?[0-9]+)", 1).try_cast("bigint"),
    )


def epoch_text_to_date(c: Column | str, tz: str = "UTC") -> Column:
    """Calendar date, in time zone `tz`, of the epoch seconds held by text.

    For UTC this works on whole days since 1970-01-01; for another zone the
    seconds are added to a zone-less epoch and converted from UTC to `tz`.
    Either way the session time zone never matters. `1672531200` and
    `1672531200.0` both give 2023-01-01 in UTC.
    """
    seconds = epoch_seconds(c)
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT"):
        days = F.floor(seconds / F.lit(SECONDS_PER_DAY)).try_cast("int")
        return F.date_from_unix_date(days)
    utc_wall = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall))


def hour_of_day(c: Column | str) -> Column:
    """Hour 0-23 held by text, or NULL for anything else."""
    t = F.trim(_as_col(c))
    h = F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("int"))
    return F.when(h.between(0, 23), h)


def date_failed(c: Column | str) -> Column:
    """True where date text is present and non-empty but gives no date."""
    col = _as_col(c)
    return col.isNotNull() & (col != F.lit("")) & epoch_text_to_date(col).isNull()
