"""Zoneless time literals and parsing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm:ss`` text; independent of the session zone."""
    return F.lit(text).cast("timestamp_ntz")


def in_window(col: Column | str, window) -> Column:
    """``created_date`` between the window bounds, both included."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(ntz(window.start), ntz(window.end))


def parse_ntz(col: Column, *formats: str) -> Column:
    """First format that parses, as ``timestamp_ntz``; NULL when none does.

    The text is read as UTC and counted from the epoch, so hours that a session zone skips stay as written.
    """
    tries = [F.try_to_timestamp(F.concat(col, F.lit(" +0000")), F.lit(f"{fmt} XX")) for fmt in formats]
    parsed = tries[0] if len(tries) == 1 else F.coalesce(*tries)
    seconds = (F.unix_micros(parsed).cast("decimal(18,0)") * F.lit(Decimal("0.000001"))).cast("decimal(18,6)")
    return ntz("1970-01-01 00:00:00") + F.make_dt_interval(secs=seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", start, end)
