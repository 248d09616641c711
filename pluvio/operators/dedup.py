"""Repeated readings: finding them, collapsing them and counting without them.

A reading is (station_id, datatype, event_time_ms, value), compared exactly
with NULL equal to NULL -- the grouping semantics of ``groupBy``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.operators.common import is_missing, missing_percentage

READING_KEY = ["station_id", "datatype", "event_time_ms", "value"]


def duplicate_readings(raw: DataFrame) -> DataFrame:
    """Readings held by two or more rows, with copies and distinct loads."""
    return (
        raw.groupBy(*READING_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("ingestion_ts").alias("loads"))
        .where(F.col("copies") >= 2)
    )


DUPLICATE_READINGS_SQL = """
SELECT station_id, datatype, event_time_ms, value, count(*)::BIGINT AS copies,
       count(DISTINCT ingestion_ts)::BIGINT AS loads
FROM precip_raw GROUP BY ALL HAVING count(*) >= 2
"""


def dedup_readings(raw: DataFrame) -> DataFrame:
    """One row per distinct reading with its first ingestion time and copy count."""
    return raw.groupBy(*READING_KEY).agg(
        F.min("ingestion_ts").alias("first_ingestion_ts"), F.count(F.lit(1)).alias("copies")
    )


DEDUP_READINGS_SQL = """
SELECT station_id, datatype, event_time_ms, value, min(ingestion_ts) AS first_ingestion_ts,
       count(*)::BIGINT AS copies
FROM precip_raw GROUP BY ALL
"""


def dedup_missing_metrics(raw: DataFrame) -> DataFrame:
    """Per-station metrics counting each distinct reading once.

    Two aggregations: the first collapses copies (partial aggregation removes
    most repeats before the shuffle), the second counts per station.
    """
    distinct = raw.where(F.col("station_id").isNotNull()).select(*READING_KEY).distinct()
    counts = distinct.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("total_observations"),
        F.count_if(is_missing()).cast("bigint").alias("missing_observations"),
    )
    return counts.withColumn(
        "missing_percentage", missing_percentage(F.col("missing_observations"), F.col("total_observations"))
    )


DEDUP_MISSING_METRICS_SQL = """
WITH d AS (SELECT DISTINCT station_id, datatype, event_time_ms, value FROM precip_raw WHERE station_id IS NOT NULL)
SELECT station_id, count(*)::BIGINT AS total_observations,
       count(*) FILTER (WHERE value = 99999)::BIGINT AS missing_observations,
       (count(*) FILTER (WHERE value = 99999))::DOUBLE * 100 / count(*) AS missing_percentage
FROM d GROUP BY station_id
"""
