"""Epoch-time conversions and epoch-aligned window bounds."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MS_PER_SECOND = 1000
MS_PER_HOUR = 3_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_floor(value: Column | str, size: int) -> Column:
    """Start of the epoch-aligned window of length ``size`` holding ``value``
    (same unit as ``value``)."""
    value = _col(value)
    return value - F.pmod(value, F.lit(size))




def hour_start_from_seconds(seconds: Column | str) -> Column:
    """UTC clock hour holding epoch ``seconds``, as a timestamp."""
    return F.timestamp_seconds(window_floor(seconds, 3600))


def hour_start_from_ms(ms: Column | str) -> Column:
    """UTC clock hour holding epoch milliseconds, as a timestamp."""
    return F.timestamp_millis(window_floor(ms, MS_PER_HOUR))
