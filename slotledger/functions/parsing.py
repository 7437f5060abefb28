"""Date and number parsing for manually entered text, and round-trip number formatting.

Spark's built-in casts are too permissive (``1e3``, ``NaN``, ``2018-03``) and silently lose cents, so
every cast here is guarded by a regex. Text may be padded with spaces, but not other whitespace.
Invalid input becomes null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    lit,
    replace,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType

_PLAIN_DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?"
_WHOLE_NUMBER = r"-?[0-9]++(?:\.0++)?"
# Planners enter hyphens to mean "none".
_PLACEHOLDER = "-++"
_DATE_PATTERN = r"(?!0000)[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}"
# Enough optional decimal places to format the smallest double without an exponent.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or contains only spaces."""
    return text.isNull() | (trim(text) == "")


def coerce_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-M-d`` or ``yyyy/M/d`` format."""
    return when(
        _matches_pattern(text, _DATE_PATTERN),
        replace(text, lit("/"), lit("-")).try_cast("date"),
    )


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a plain decimal that fits ``data_type``: integers accept ``1001.0``, not ``1001.5``."""
    if isinstance(data_type, IntegralType):
        integer_part = substring_index(text, ".", 1)
        return when(
            _matches_pattern(text, _WHOLE_NUMBER), integer_part.try_cast(data_type)
        )
    pattern = _PLAIN_DECIMAL
    if isinstance(data_type, DecimalType):
        pattern = rf"-?[0-9]++(?:\.(?=[0-9])[0-9]{{0,{data_type.scale}}}+0*+)?"
    return when(_matches_pattern(text, pattern), text.try_cast(data_type))


def clean_placeholder(text: Column) -> Column:
    """Replace a hyphen-only cell with ``0``. Negative numbers are unchanged."""
    return when(_matches_pattern(text, _PLACEHOLDER), "0").otherwise(text)


def parse_estimate(text: Column) -> Column:
    """Parse a plain decimal estimate as a double. Placeholders become 0 and other text null."""
    number = when(_matches_pattern(text, _PLAIN_DECIMAL), text.try_cast("double"))
    return number.when(_matches_pattern(text, _PLACEHOLDER), 0.0)


def is_unreadable_estimate(text: Column) -> Column:
    """Return true for non-blank text that `parse_estimate` cannot parse."""
    return ~_matches_pattern(text, f"{_PLAIN_DECIMAL}|{_PLACEHOLDER}|")


def plain_decimal(value: Column) -> Column:
    """Format a double without an exponent so `parse_number` can parse it; null if not finite."""
    magnitude = F.abs(value)
    has_no_exponent = (magnitude < 1e7) & ((magnitude >= 1e-3) | (magnitude == 0))
    formatted = call_function("format_number", value, lit(_PLAIN_DECIMAL_FORMAT))
    return when(has_no_exponent, value.cast("string")).when(
        magnitude < float("inf"), formatted
    )
