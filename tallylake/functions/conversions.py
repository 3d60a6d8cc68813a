"""Strict string parsers, and UTC date and time helpers that ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PART = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_AND_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_PART = rf"{_HOUR_AND_MINUTE}:[0-5]\d(?:\.\d+)?"

# Accepted input formats. \z is used because $ would allow a trailing newline.
AMOUNT_PATTERN = r"\A-?\d{1,15}(?:\.\d+)?\z"
INTEGER_PATTERN = r"\A-?\d+\z"
DATE_PATTERN = rf"\A{_DATE_PART}\z"
TIMESTAMP_NTZ_PATTERN = rf"\A{_DATE_PART} {_HOUR_AND_MINUTE}:[0-5]\d\z"
TIMESTAMP_TZ_PATTERN = rf"\A{_DATE_PART}T{_TIME_PART}(?:Z|[+-]{_HOUR_AND_MINUTE})\z"
UPDATED_AT_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def as_amount(text: Column) -> Column:
    """Parse a plain decimal amount, rounding to cents (half away from zero); null if invalid."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(18,2)"))


def parse_integer(text: Column) -> Column:
    """Parse a string containing only a 64-bit integer; null if invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def as_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string as a date; null if invalid."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``; null if invalid."""
    return F.when(text.rlike(TIMESTAMP_NTZ_PATTERN), text.try_cast("timestamp_ntz"))


def as_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp ending in ``Z`` or a UTC offset; null if invalid."""
    unadjusted_ts = F.regexp_replace(text, r"[+-]\d\d:\d\d\z", "Z").try_cast(
        "timestamp"
    )
    offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    # Casting only supports offsets up to 18 hours, so larger ones are subtracted explicitly.
    return F.when(
        text.rlike(TIMESTAMP_TZ_PATTERN),
        F.coalesce(text.try_cast("timestamp"), unadjusted_ts - offset),
    )


def validate_updated_at(text: Column) -> Column:
    """Return ``text`` if it matches the chronologically sortable ``updated_at`` format, or null."""
    return F.when(text.rlike(UPDATED_AT_PATTERN), text)


def _micros_to_timestamp_ntz(micros: Column) -> Column:
    return F.timestamp_add(
        "MICROSECOND", micros, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _micros_to_timestamp_ntz(F.unix_micros(instant)).cast("date")


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp like ``2026-03-25T02:00:07.120000+00:00``, omitting a zero fraction."""
    micros = F.unix_micros(instant)
    fraction = F.pmod(micros, F.lit(1_000_000))
    datetime_text = F.translate(
        _micros_to_timestamp_ntz(micros - fraction).cast("string"), " ", "T"
    )
    fraction_text = F.when(fraction > 0, F.lpad(fraction.cast("string"), 6, "0"))
    return F.concat(F.concat_ws(".", datetime_text, fraction_text), F.lit("+00:00"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
