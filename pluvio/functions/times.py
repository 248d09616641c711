"""Epoch-millisecond helpers; all day boundaries are UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pluvio.schemas import DAY_MS


def utc_day(ms: Column) -> Column:
    """UTC calendar date of an epoch-ms value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def utc_month(ms: Column) -> Column:
    """``yyyy-MM`` of the UTC date of an epoch-ms value."""
    return F.date_format(utc_day(ms), "yyyy-MM")


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Drop the milliseconds (integer division by 1000) and return a timestamp."""
    return F.timestamp_seconds(F.floor(ms / F.lit(1000)))
