"""Timestamp truncation to UTC hours and dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _floor_micros(timestamp: Column, interval_micros: int) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(interval_micros))


def utc_hour(timestamp: Column) -> Column:
    return F.timestamp_micros(_floor_micros(timestamp, _MICROS_PER_HOUR))


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        (_floor_micros(timestamp, _MICROS_PER_DAY) / _MICROS_PER_DAY).cast("int")
    )
