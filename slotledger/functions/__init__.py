"""Column expressions. All use built-in Spark functions and run inside the JVM."""

from slotledger.functions.labels import collapse_media_type, device_type, is_booked
from slotledger.functions.measures import (
    all_present,
    day_literal,
    month_start,
    on_days,
    quoted,
    ratio,
    total,
    totals,
    without_nan,
    zero_to_null,
)
from slotledger.functions.parsing import (
    clean_placeholder,
    coerce_date,
    is_blank,
    is_unreadable_estimate,
    parse_estimate,
    parse_number,
    plain_decimal,
)

__all__ = [
    "all_present",
    "clean_placeholder",
    "coerce_date",
    "collapse_media_type",
    "day_literal",
    "device_type",
    "is_blank",
    "is_booked",
    "is_unreadable_estimate",
    "month_start",
    "on_days",
    "parse_estimate",
    "parse_number",
    "plain_decimal",
    "quoted",
    "ratio",
    "total",
    "totals",
    "without_nan",
    "zero_to_null",
]
