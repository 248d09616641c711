"""Cheap one-pass estimates: distinct counts, quantiles and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import utc_day
from pluvio.operators.common import is_missing, scalar


def distinct_stations_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stations per UTC day of reading."""
    rows = raw.where(F.col("station_id").isNotNull() & F.col("event_time_ms").isNotNull())
    return rows.groupBy(utc_day(F.col("event_time_ms")).alias("event_day")).agg(
        F.approx_count_distinct("station_id", rsd).cast("double").alias("stations_estimate")
    )


def value_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of non-missing values per reading type (rank error ~1/accuracy)."""
    rows = raw.where(F.col("datatype").isNotNull() & F.col("value").isNotNull() & ~is_missing())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("datatype").agg(q.alias("q")).select(
        "datatype",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def heavy_stations(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Stations holding at least ``share`` of the rows with a station, with their row counts.

    Per-station counts come from one partially aggregated pass; the total is
    the sum of those counts, a scalar subquery over the same aggregation, so
    the raw table is read once and nothing reaches the driver.
    """
    rows = raw.where(F.col("station_id").isNotNull())
    counts = rows.groupBy("station_id").agg(F.count(F.lit(1)).cast("double").alias("rows_estimate"))
    n = scalar(counts.agg(F.sum("rows_estimate")))
    return counts.where(F.col("rows_estimate") >= F.lit(share) * n)
