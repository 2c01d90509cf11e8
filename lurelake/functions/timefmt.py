"""Time parsing and readable number formats as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO 8601 date and time must lead the text; a bare date is not an instant.
_ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"


def parse_iso_instant(text: Column) -> Column:
    """UTC instant from ISO 8601 text with `Z`, `+hh:mm` or `+hhmm`; null if unreadable."""
    return F.when(text.rlike(_ISO_INSTANT), F.try_to_timestamp(text))


def cut_to_millis(ts: Column) -> Column:
    """Drop sub-millisecond digits (truncation, not rounding)."""
    return F.date_trunc("millisecond", ts)


def unix_seconds_to_instant(text: Column) -> Column:
    """Fractional Unix seconds as text to a timestamp cut to milliseconds; null if not a number."""
    seconds = text.try_cast("decimal(24,6)")
    micros = F.floor(seconds * 1000).cast("long") * 1000
    return cut_to_millis(F.timestamp_micros(micros))


def as_of_literal(as_of: dt.datetime | str) -> Column:
    """A timestamp literal for the report's reference time (UTC)."""
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    return F.lit(as_of).cast("timestamp")


def since(ts: Column, as_of: dt.datetime | str, days: int = 0, hours: int = 0) -> Column:
    """``ts >= as_of - (days, hours)`` with no upper bound, as the dashboards filter."""
    start = as_of_literal(as_of) - F.make_dt_interval(F.lit(days), F.lit(hours))
    return ts >= start


def _readable(value: Column, steps: list[tuple[int, str]], small_suffix: str) -> Column:
    """Two-decimal text of ``value`` scaled by the largest step not above it."""
    exact = value.cast("decimal(38,0)")
    out = F.format_string("%.2f" + small_suffix, exact.cast("double"))
    for size, suffix in steps:
        # Round half up in decimal, then format the already-rounded value.
        scaled = F.round((exact / F.lit(size).cast("decimal(38,0)")).cast("decimal(38,6)"), 2).cast("double")
        out = F.when(exact >= size, F.format_string("%.2f" + suffix, scaled)).otherwise(out)
    return out


def readable_quantity(value: Column) -> Column:
    """'40.00', '3.36 thousand', '1.20 million', '2.00 billion' (half up)."""
    return _readable(
        value, [(1000, " thousand"), (10**6, " million"), (10**9, " billion")], ""
    )


def readable_size(value: Column) -> Column:
    """'512.00 B', '1.50 KiB', '3.25 MiB', '1.00 GiB' (half up)."""
    return _readable(value, [(1024, " KiB"), (1024**2, " MiB"), (1024**3, " GiB")], " B")
