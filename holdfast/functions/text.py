"""Text normalisation and strict date and timestamp parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x9, 0xE),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
UNICODE_WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}[T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]+)?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)\z"


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(UNICODE_WHITESPACE))


def normalized(text: Column | str) -> Column:
    """Strip surrounding whitespace and convert to lowercase."""
    return F.lower(strip_whitespace(text))


def strict_date(text: Column) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format, returning null for invalid input."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a required UTC offset, returning null for invalid input."""
    with_seconds = F.regexp_replace(text, r"\A(.{16})(?=[Z+-])", "$1:00")
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp_ltz")
    )
