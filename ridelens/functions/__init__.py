"""Scalar column expressions: text parsing and labels."""

from ridelens.functions.labels import joined_label, strict_label
from ridelens.functions.parsing import (
    MONEY_TYPE,
    NUMBER_PATTERN,
    date_failed,
    epoch_seconds,
    epoch_text_to_date,
    hour_of_day,
    parse_number,
    unparseable,
)

__all__ = [
    "MONEY_TYPE",
    "NUMBER_PATTERN",
    "date_failed",
    "epoch_seconds",
    "epoch_text_to_date",
    "hour_of_day",
    "joined_label",
    "parse_number",
    "strict_label",
    "unparseable",
]
