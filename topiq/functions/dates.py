"""Date parsing by a per-row pattern."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_of_day_fixed(pattern: Column) -> Column:
    """Read the 12-hour field ``h`` as the 24-hour ``H``.

    Exports declare ``hh`` while writing 24-hour values such as ``17:30``;
    under ``hh`` those would not parse.
    """
    return F.regexp_replace(pattern, "h", "H")


def parse_timestamp(value: Column, pattern: Column) -> Column:
    """Strict parse: the whole text must match and the date must exist.

    ``try_to_timestamp`` gives null instead of an error for text that does not
    parse, and Spark's formatter resolves strictly (no 31 February rollover).
    """
    return F.try_to_timestamp(value, hour_of_day_fixed(pattern))


def parse_day(value: Column, pattern: Column) -> Column:
    """Calendar day of ``value`` read with ``pattern``; null when it does not parse."""
    return F.to_date(parse_timestamp(value, pattern))


def day_text(value: Column, pattern: Column) -> Column:
    """The day as ``yyyy-MM-dd`` text; null when it does not parse."""
    return F.date_format(parse_timestamp(value, pattern), "yyyy-MM-dd")
