"""Per-station missing-reading metrics and related rollups over the raw table.

All of these are hash aggregations keyed by station (and a second key such
as day or datatype).  Spark aggregates partially on every executor before the
shuffle, so a station holding a large share of the rows costs one partial row
per task, not a hot reducer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import utc_day, utc_month
from pluvio.operators.common import is_missing, missing_percentage, scalar


def _counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_observations"),
        F.count_if(is_missing()).cast("bigint").alias("missing_observations"),
    )


def _with_percentage(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "missing_percentage", missing_percentage(F.col("missing_observations"), F.col("total_observations"))
    )


def full_recount(raw: DataFrame) -> DataFrame:
    """Per-station totals, missing counts and percentage over the whole raw table."""
    return _with_percentage(_counts(raw.where(F.col("station_id").isNotNull()), ["station_id"]))


FULL_RECOUNT_SQL = """
SELECT station_id, count(*)::BIGINT AS total_observations,
       count(*) FILTER (WHERE value = 99999)::BIGINT AS missing_observations,
       (count(*) FILTER (WHERE value = 99999))::DOUBLE * 100 / count(*) AS missing_percentage
FROM precip_raw WHERE station_id IS NOT NULL GROUP BY station_id
"""


def by_datatype(raw: DataFrame) -> DataFrame:
    """Missing counters per station and reading type (NULL datatype is its own group)."""
    return _with_percentage(_counts(raw.where(F.col("station_id").isNotNull()), ["station_id", "datatype"]))


BY_DATATYPE_SQL = """
SELECT station_id, datatype, count(*)::BIGINT AS total_observations,
       count(*) FILTER (WHERE value = 99999)::BIGINT AS missing_observations,
       (count(*) FILTER (WHERE value = 99999))::DOUBLE * 100 / count(*) AS missing_percentage
FROM precip_raw WHERE station_id IS NOT NULL GROUP BY station_id, datatype
"""


def daily_missing_share(raw: DataFrame) -> DataFrame:
    """Missing share per station and UTC day of the reading."""
    rows = raw.where(F.col("station_id").isNotNull() & F.col("event_time_ms").isNotNull())
    return (
        rows.groupBy("station_id", utc_day(F.col("event_time_ms")).alias("event_day"))
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_missing()).cast("bigint").alias("missing"))
        .withColumn("missing_percentage", F.col("missing").cast("double") * 100 / F.col("total"))
    )


DAILY_MISSING_SHARE_SQL = """
SELECT station_id, (make_timestamp(event_time_ms * 1000))::DATE AS event_day, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE value = 99999)::BIGINT AS missing,
       (count(*) FILTER (WHERE value = 99999))::DOUBLE * 100 / count(*) AS missing_percentage
FROM precip_raw WHERE station_id IS NOT NULL AND event_time_ms IS NOT NULL GROUP BY 1, 2
"""


def event_span(raw: DataFrame) -> DataFrame:
    """Per station: readings, first and last reading time and distinct UTC days covered."""
    return raw.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("event_time_ms").alias("first_event_ms"),
        F.max("event_time_ms").alias("last_event_ms"),
        F.count_distinct(utc_day(F.col("event_time_ms"))).alias("event_days"),
    )


EVENT_SPAN_SQL = """
SELECT station_id, count(*)::BIGINT AS readings, min(event_time_ms) AS first_event_ms,
       max(event_time_ms) AS last_event_ms,
       count(DISTINCT (make_timestamp(event_time_ms * 1000))::DATE)::BIGINT AS event_days
FROM precip_raw WHERE station_id IS NOT NULL GROUP BY station_id
"""


def _valid_pr15(raw: DataFrame) -> DataFrame:
    return raw.where(
        (F.col("datatype") == "PR15") & F.col("station_id").isNotNull() & F.col("event_time_ms").isNotNull()
    )


def daily_precip_totals(raw: DataFrame) -> DataFrame:
    """Daily precipitation per station from 15-minute readings, skipping missing values."""
    valid = F.col("value").isNotNull() & ~is_missing()
    return (
        _valid_pr15(raw)
        .groupBy("station_id", utc_day(F.col("event_time_ms")).alias("event_day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(valid).cast("bigint").alias("valid_readings"),
            F.coalesce(F.sum(F.when(valid, F.col("value"))), F.lit(0)).cast("bigint").alias("precip_total"),
        )
    )


DAILY_PRECIP_TOTALS_SQL = """
SELECT station_id, (make_timestamp(event_time_ms * 1000))::DATE AS event_day, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE value IS NOT NULL AND value <> 99999)::BIGINT AS valid_readings,
       coalesce(sum(value) FILTER (WHERE value IS NOT NULL AND value <> 99999), 0)::BIGINT AS precip_total
FROM precip_raw WHERE datatype = 'PR15' AND station_id IS NOT NULL AND event_time_ms IS NOT NULL
GROUP BY 1, 2
"""


def precip_rollup(raw: DataFrame) -> DataFrame:
    """Precipitation by station and month, by station and overall, in one rollup."""
    valid = _valid_pr15(raw).where(F.col("value").isNotNull() & ~is_missing())
    rolled = valid.rollup("station_id", utc_month(F.col("event_time_ms")).alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("value").cast("bigint").alias("precip_total"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "station_month").when(F.col("gid") == 1, "station").otherwise("all")
    return rolled.select(level.alias("level"), "station_id", "month", "readings", "precip_total")


PRECIP_ROLLUP_SQL = """
WITH v AS (SELECT station_id, strftime(make_timestamp(event_time_ms * 1000), '%Y-%m') AS month, value
           FROM precip_raw WHERE datatype = 'PR15' AND station_id IS NOT NULL AND event_time_ms IS NOT NULL
             AND value IS NOT NULL AND value <> 99999)
SELECT 'station_month' AS level, station_id, month, count(*)::BIGINT AS readings, sum(value)::BIGINT AS precip_total
FROM v GROUP BY station_id, month
UNION ALL
SELECT 'station', station_id, NULL, count(*)::BIGINT, sum(value)::BIGINT FROM v GROUP BY station_id
UNION ALL
SELECT 'all', NULL, NULL, count(*)::BIGINT, sum(value)::BIGINT FROM v
"""


def busiest_stations(raw: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stations with the most raw rows and their share of all rows.

    One aggregation over all rows (the NULL station is a group of its own)
    gives both the per-station counts and, summed, the table total.
    """
    counts = raw.groupBy("station_id").agg(F.count(F.lit(1)).alias("rows"))
    total = scalar(counts.agg(F.sum("rows")))
    return (
        counts.where(F.col("station_id").isNotNull())
        .orderBy(F.col("rows").desc(), F.col("station_id").asc())
        .limit(n)
        .withColumn("share", F.col("rows").cast("double") / total)
    )


BUSIEST_STATIONS_SQL = """
SELECT station_id, count(*)::BIGINT AS rows,
       count(*)::DOUBLE / (SELECT count(*) FROM precip_raw) AS share
FROM precip_raw WHERE station_id IS NOT NULL GROUP BY station_id
ORDER BY rows DESC, station_id ASC LIMIT 20
"""


def ingest_day_summary(raw: DataFrame) -> DataFrame:
    """Rows, stations, missing readings and event-time span per UTC ingestion day."""
    return raw.groupBy(utc_day(F.col("ingestion_ts")).alias("ingest_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("station_id").alias("stations"),
        F.count_if(is_missing()).cast("bigint").alias("missing_rows"),
        F.min("event_time_ms").alias("min_event_time_ms"),
        F.max("event_time_ms").alias("max_event_time_ms"),
    )


INGEST_DAY_SUMMARY_SQL = """
SELECT (make_timestamp(ingestion_ts * 1000))::DATE AS ingest_day, count(*)::BIGINT AS rows,
       count(DISTINCT station_id)::BIGINT AS stations,
       count(*) FILTER (WHERE value = 99999)::BIGINT AS missing_rows,
       min(event_time_ms) AS min_event_time_ms, max(event_time_ms) AS max_event_time_ms
FROM precip_raw GROUP BY 1
"""


def readings_outside_range(raw: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Per station (NULL a group), readings before ``start_ms`` or at/after ``end_ms``."""
    t = F.col("event_time_ms")
    return (
        raw.where(t.isNotNull())
        .groupBy("station_id")
        .agg(
            F.count_if(t < F.lit(start_ms)).cast("bigint").alias("before"),
            F.count_if(t >= F.lit(end_ms)).cast("bigint").alias("after"),
        )
        .where((F.col("before") + F.col("after")) > 0)
    )


READINGS_OUTSIDE_RANGE_SQL = """
SELECT station_id, count(*) FILTER (WHERE event_time_ms < 1293840000000)::BIGINT AS before,
       count(*) FILTER (WHERE event_time_ms >= 1317427200000)::BIGINT AS after
FROM precip_raw WHERE event_time_ms IS NOT NULL GROUP BY station_id
HAVING count(*) FILTER (WHERE event_time_ms < 1293840000000 OR event_time_ms >= 1317427200000) > 0
"""


#: Spacing of the 15-minute reading grid, and grid points per UTC day.
GRID_MS = 900_000
GRID_POINTS_PER_DAY = 96


def grid_completeness(raw: DataFrame, datatype: str = "PR15") -> DataFrame:
    """Per station and UTC day of 15-minute readings: grid points received, off-grid rows, completeness.

    ``grid_points`` counts distinct on-grid reading times (a multiple of 15
    minutes), ``off_grid_rows`` the rows between grid points, and
    ``completeness`` is grid_points / 96.
    """
    t = F.col("event_time_ms")
    rows = raw.where((F.col("datatype") == datatype) & F.col("station_id").isNotNull() & t.isNotNull())
    on_grid = F.pmod(t, F.lit(GRID_MS)) == 0
    return (
        rows.groupBy("station_id", utc_day(t).alias("event_day"))
        .agg(
            F.count_distinct(F.when(on_grid, t)).alias("grid_points"),
            F.count_if(~on_grid).cast("bigint").alias("off_grid_rows"),
        )
        .withColumn("completeness", F.col("grid_points").cast("double") / F.lit(GRID_POINTS_PER_DAY))
    )


GRID_COMPLETENESS_SQL = """
SELECT station_id, (make_timestamp(event_time_ms * 1000))::DATE AS event_day,
       count(DISTINCT CASE WHEN event_time_ms % 900000 = 0 THEN event_time_ms END)::BIGINT AS grid_points,
       count(*) FILTER (WHERE event_time_ms % 900000 <> 0)::BIGINT AS off_grid_rows,
       count(DISTINCT CASE WHEN event_time_ms % 900000 = 0 THEN event_time_ms END)::DOUBLE / 96 AS completeness
FROM precip_raw WHERE datatype = 'PR15' AND station_id IS NOT NULL AND event_time_ms IS NOT NULL
GROUP BY 1, 2
"""


def ingestion_lag(raw: DataFrame, late_days: int = 30) -> DataFrame:
    """Per station: how long after the reading it was ingested.

    Exact count and maximum, plus median and 95th percentile of the lag in
    hours from one percentile sketch per station, and the rows that arrived
    more than ``late_days`` days after their reading time.
    """
    lag = F.col("ingestion_ts") - F.col("event_time_ms")
    rows = raw.where(
        F.col("station_id").isNotNull() & F.col("event_time_ms").isNotNull() & F.col("ingestion_ts").isNotNull()
    ).withColumn("lag_h", lag / F.lit(3_600_000.0))
    q = F.percentile_approx("lag_h", [0.5, 0.95], 10_000)
    return rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        q.getItem(0).alias("median_lag_hours"),
        q.getItem(1).alias("p95_lag_hours"),
        F.max("lag_h").alias("max_lag_hours"),
        F.count_if(lag > F.lit(late_days * 86_400_000)).cast("bigint").alias("late_rows"),
    )
