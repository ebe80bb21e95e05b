"""Exact integer time arithmetic on epoch milliseconds and instants.

Everything here is independent of the session time zone: days are UTC days
computed from epoch values, never from a local-time rendering.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, k: int) -> Column:
    """Integer division rounding towards negative infinity (exact on BIGINT)."""
    c = _col(c)
    down = F.when((c < 0) & (c % k != 0), 1).otherwise(0)
    return F.call_function("div", c, F.lit(k)) - down


def floor_to(c: Column | str, k: int) -> Column:
    """The greatest multiple of ``k`` not above ``c``."""
    c = _col(c)
    return c - F.pmod(c, F.lit(k))


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a TIMESTAMP instant (millisecond precision)."""
    return F.timestamp_millis(_col(ms))


def delay_ms(arrival: Column | str, event_ms: Column | str) -> Column:
    """``arrival - event time`` in whole milliseconds, rounded down."""
    return floor_div(F.unix_micros(_col(arrival)) - _col(event_ms) * 1000, 1000)


def utc_day_of_ms(ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int"))


def day_of_instant(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP instant."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), US_PER_DAY).cast("int"))


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in milliseconds as a DOUBLE with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1000.0)
