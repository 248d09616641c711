"""Incremental maintenance of the per-station missing-reading counters.

The cursor is a processing-time bound on ``ingestion_ts``: an increment is
the raw rows with ``lo < ingestion_ts <= hi``.  Counters are additive, so the
new metrics are the stored ones plus the increment's per-station counts.
``lo`` and ``hi`` are scalar subqueries, so one lazy plan scans the raw table
with both bounds pushed into the Parquet reader.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.common import is_missing, missing_percentage, scalar
from pluvio.schemas import HOUR_MS, METRICS_JOB

METRIC_COLUMNS = ["station_id", "total_observations", "missing_observations", "missing_percentage", "last_updated_ts"]


def cursor_of(watermarks: DataFrame, job_name: str = METRICS_JOB) -> DataFrame:
    """One row: the job's cursor (largest non-NULL value among its rows, 0 if none)."""
    rows = watermarks.where(F.col("job_name") == F.lit(job_name))
    return rows.agg(F.coalesce(F.max("last_processed_ingestion_ts"), F.lit(0)).cast("bigint").alias("cursor")).select(
        F.lit(job_name).alias("job_name"), "cursor"
    )


CURSOR_SQL = """
SELECT 'station_missing_metrics' AS job_name, coalesce(max(last_processed_ingestion_ts), 0)::BIGINT AS cursor
FROM job_watermarks WHERE job_name = 'station_missing_metrics'
"""


def cursor_value(watermarks: DataFrame, job_name: str = METRICS_JOB) -> Column:
    return scalar(cursor_of(watermarks, job_name).select("cursor"))


def high_mark(raw: DataFrame) -> DataFrame:
    """One row: the largest non-NULL ingestion time, 0 for an empty table."""
    return raw.agg(F.coalesce(F.max("ingestion_ts"), F.lit(0)).cast("bigint").alias("high_mark"))


def backlog(raw: DataFrame, watermarks: DataFrame, job_name: str = METRICS_JOB) -> DataFrame:
    """Rows and stations waiting above the cursor, rows stuck at it and rows no run counts."""
    lo = cursor_value(watermarks, job_name)
    ts = F.col("ingestion_ts")
    return raw.agg(
        F.coalesce(F.max(ts), F.lit(0)).cast("bigint").alias("high_mark"),
        F.count_if(ts > lo).cast("bigint").alias("pending_rows"),
        F.count_distinct(F.when(ts > lo, F.col("station_id"))).alias("pending_stations"),
        F.count_if(ts == lo).cast("bigint").alias("rows_at_cursor"),
        F.count_if(ts.isNull()).cast("bigint").alias("null_ingestion_rows"),
    ).select(lo.alias("cursor"), "high_mark", "pending_rows", "pending_stations", "rows_at_cursor", "null_ingestion_rows")


BACKLOG_SQL = """
WITH c AS (SELECT coalesce(max(last_processed_ingestion_ts), 0) AS lo FROM job_watermarks
           WHERE job_name = 'station_missing_metrics')
SELECT (SELECT lo FROM c)::BIGINT AS cursor, coalesce(max(ingestion_ts), 0)::BIGINT AS high_mark,
       count(*) FILTER (WHERE ingestion_ts > (SELECT lo FROM c))::BIGINT AS pending_rows,
       count(DISTINCT station_id) FILTER (WHERE ingestion_ts > (SELECT lo FROM c))::BIGINT AS pending_stations,
       count(*) FILTER (WHERE ingestion_ts = (SELECT lo FROM c))::BIGINT AS rows_at_cursor,
       count(*) FILTER (WHERE ingestion_ts IS NULL)::BIGINT AS null_ingestion_rows
FROM precip_raw
"""


def increment_counts(raw: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Per-station new rows and new missing rows with ``lo < ingestion_ts <= hi``."""
    ts = F.col("ingestion_ts")
    rows = raw.where((ts > lo) & (ts <= hi) & F.col("station_id").isNotNull())
    return rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("total_new"), F.count_if(is_missing()).cast("bigint").alias("missing_new")
    )


def apply_increment(stored: DataFrame, inc: DataFrame, run_ms: Column | int) -> DataFrame:
    """Stored metrics with the increment added.

    Stations in the increment get stored + new counts, a fresh percentage and
    ``last_updated_ts = run_ms``; every other stored row is kept unchanged.
    One full outer join on station id: both sides hold one row per station,
    so only per-station rows move, and the increment is read once.
    """
    run_ms = run_ms if isinstance(run_ms, Column) else F.lit(run_ms)
    old = stored.select(METRIC_COLUMNS).withColumn("_old", F.lit(True))
    new = inc.select("station_id", "total_new", "missing_new").withColumn("_new", F.lit(True))
    j = old.join(new, "station_id", "full_outer")
    touched = F.coalesce(F.col("_new"), F.lit(False))
    total = F.coalesce(F.col("total_observations"), F.lit(0)) + F.col("total_new")
    missing = F.coalesce(F.col("missing_observations"), F.lit(0)) + F.col("missing_new")
    return j.select(
        "station_id",
        F.when(touched, total).otherwise(F.col("total_observations")).cast("bigint").alias("total_observations"),
        F.when(touched, missing).otherwise(F.col("missing_observations")).cast("bigint").alias("missing_observations"),
        F.when(touched, missing_percentage(missing, total)).otherwise(F.col("missing_percentage")).alias("missing_percentage"),
        F.when(touched, run_ms).otherwise(F.col("last_updated_ts")).cast("bigint").alias("last_updated_ts"),
    )


def updated_metrics(raw: DataFrame, stored: DataFrame, watermarks: DataFrame, run_ms: Column | int,
                    hi: Column | None = None, job_name: str = METRICS_JOB) -> DataFrame:
    """The metrics table after one incremental run (``hi`` defaults to the raw high mark)."""
    lo = cursor_value(watermarks, job_name)
    hi = scalar(high_mark(raw)) if hi is None else hi
    return apply_increment(stored, increment_counts(raw, lo, hi), run_ms)


INCREMENTAL_METRICS_SQL = """
WITH c AS (SELECT coalesce(max(last_processed_ingestion_ts), 0) AS lo FROM job_watermarks
           WHERE job_name = 'station_missing_metrics'),
h AS (SELECT coalesce(max(ingestion_ts), 0) AS hi FROM precip_raw),
inc AS (SELECT station_id, count(*) AS total_new, count(*) FILTER (WHERE value = 99999) AS missing_new
        FROM precip_raw WHERE station_id IS NOT NULL
          AND ingestion_ts > (SELECT lo FROM c) AND ingestion_ts <= (SELECT hi FROM h) GROUP BY station_id),
upd AS (SELECT i.station_id, coalesce(m.total_observations, 0) + i.total_new AS t,
               coalesce(m.missing_observations, 0) + i.missing_new AS mi
        FROM inc i LEFT JOIN station_missing_metrics m ON m.station_id = i.station_id)
SELECT station_id, total_observations, missing_observations, missing_percentage
FROM station_missing_metrics WHERE station_id NOT IN (SELECT station_id FROM inc)
UNION ALL
SELECT station_id, t::BIGINT, mi::BIGINT, CASE WHEN t = 0 THEN 0.0 ELSE mi::DOUBLE * 100 / t END FROM upd
"""

METRICS_AS_OF_SQL = INCREMENTAL_METRICS_SQL.replace(
    "h AS (SELECT coalesce(max(ingestion_ts), 0) AS hi FROM precip_raw)", "h AS (SELECT 1779753600000 AS hi)"
)


def metrics_delta(raw: DataFrame, stored: DataFrame, watermarks: DataFrame, job_name: str = METRICS_JOB) -> DataFrame:
    """Per station the next run touches: stored, added and updated counters side by side."""
    lo = cursor_value(watermarks, job_name)
    hi = scalar(high_mark(raw))
    inc = increment_counts(raw, lo, hi)
    old = stored.select(
        "station_id",
        F.col("total_observations").alias("old_total"),
        F.col("missing_observations").alias("old_missing"),
        F.col("missing_percentage").alias("old_percentage"),
    )
    j = inc.join(old, "station_id", "left")
    new_total = F.coalesce(F.col("old_total"), F.lit(0)) + F.col("total_new")
    new_missing = F.coalesce(F.col("old_missing"), F.lit(0)) + F.col("missing_new")
    return j.select(
        "station_id",
        "old_total",
        "old_missing",
        "old_percentage",
        F.col("total_new").alias("added_rows"),
        F.col("missing_new").alias("added_missing"),
        new_total.cast("bigint").alias("new_total"),
        new_missing.cast("bigint").alias("new_missing"),
        missing_percentage(new_missing, new_total).alias("new_percentage"),
    )


METRICS_DELTA_SQL = """
WITH c AS (SELECT coalesce(max(last_processed_ingestion_ts), 0) AS lo FROM job_watermarks
           WHERE job_name = 'station_missing_metrics'),
h AS (SELECT coalesce(max(ingestion_ts), 0) AS hi FROM precip_raw),
inc AS (SELECT station_id, count(*) AS total_new, count(*) FILTER (WHERE value = 99999) AS missing_new
        FROM precip_raw WHERE station_id IS NOT NULL
          AND ingestion_ts > (SELECT lo FROM c) AND ingestion_ts <= (SELECT hi FROM h) GROUP BY station_id)
SELECT i.station_id, m.total_observations AS old_total, m.missing_observations AS old_missing,
       m.missing_percentage AS old_percentage, i.total_new::BIGINT AS added_rows, i.missing_new::BIGINT AS added_missing,
       (coalesce(m.total_observations, 0) + i.total_new)::BIGINT AS new_total,
       (coalesce(m.missing_observations, 0) + i.missing_new)::BIGINT AS new_missing,
       CASE WHEN coalesce(m.total_observations, 0) + i.total_new = 0 THEN 0.0
            ELSE (coalesce(m.missing_observations, 0) + i.missing_new)::DOUBLE * 100
                 / (coalesce(m.total_observations, 0) + i.total_new) END AS new_percentage
FROM inc i LEFT JOIN station_missing_metrics m ON m.station_id = i.station_id
"""


def advanced_cursor_rows(watermarks: DataFrame, new_cursor: Column, run_ms: int,
                         job_name: str = METRICS_JOB) -> DataFrame:
    """The cursor table with the job's rows replaced by one row; other rows kept as they are."""
    keep = watermarks.where(~F.coalesce(F.col("job_name") == F.lit(job_name), F.lit(False)))
    mine = watermarks.sparkSession.range(1).select(
        F.lit(job_name).alias("job_name"),
        new_cursor.cast("bigint").alias("last_processed_ingestion_ts"),
        F.lit(run_ms).cast("bigint").alias("updated_ts"),
    )
    return keep.select("job_name", "last_processed_ingestion_ts", "updated_ts").unionByName(mine)


def hourly_replay(raw: DataFrame, stored: DataFrame, watermarks: DataFrame,
                  job_name: str = METRICS_JOB, period_ms: int = HOUR_MS) -> DataFrame:
    """Progress of the incremental job replayed at every whole period boundary after the cursor.

    A run at boundary b counts rows in (previous cursor, largest ingestion
    time below b], so a row is counted by the first boundary above its
    ingestion time.  Per-run figures are aggregations keyed by boundary; the
    running parts (previous cursor, stations known so far) are windows over
    per-boundary summaries, one row per period.
    """
    lo = cursor_value(watermarks, job_name)
    ts = F.col("ingestion_ts")
    boundary = (F.floor(ts / F.lit(period_ms)) + 1) * F.lit(period_ms)
    timed = raw.where(ts.isNotNull()).withColumn("b", boundary)
    is_counted = (ts > lo) & F.col("station_id").isNotNull()
    counted = timed.where(is_counted)
    # One aggregation per boundary: the bucket's largest time (for the cursors)
    # and what the run at that boundary counts.
    per_bucket = timed.groupBy("b").agg(
        F.max(ts).alias("bucket_max"),
        F.count_if(is_counted).cast("bigint").alias("rows"),
        F.count_distinct(F.when(is_counted, F.col("station_id"))).alias("stations"),
    )
    per_run = per_bucket.where(F.col("rows") > 0).select("b", "rows", "stations")
    # Cursor after a run = largest ingestion time below its boundary, from all timed rows.
    order = Window.orderBy("b")
    cursors = per_bucket.select(
        "b",
        F.max("bucket_max").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("cursor_after"),
        F.max("bucket_max").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("max_before"),
    )
    first_boundary = (F.floor(lo / F.lit(period_ms)) + 1) * F.lit(period_ms)
    new_stations = (
        counted.groupBy("station_id").agg(F.min("b").alias("first_b"))
        .join(stored.select("station_id"), "station_id", "left_anti")
        .groupBy("first_b").agg(F.count(F.lit(1)).alias("new_stations"))
        .withColumnRenamed("first_b", "b")
    )
    stored_n = scalar(stored.agg(F.count(F.lit(1))))
    runs = (
        per_run.join(cursors, "b", "left")
        .join(new_stations, "b", "left")
        .withColumn("new_stations", F.coalesce("new_stations", F.lit(0)))
        .withColumn("known", F.sum("new_stations").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    # The previous run (at b - period) left the largest time below b - period,
    # i.e. the maximum over all earlier buckets; the first run starts at lo.
    prev_cursor = F.when(F.col("b") == first_boundary, lo).otherwise(F.coalesce(F.col("max_before"), lo))
    return runs.select(
        F.col("b").cast("bigint").alias("run_at_ms"),
        prev_cursor.cast("bigint").alias("cursor_before"),
        F.col("cursor_after").cast("bigint").alias("cursor_after"),
        "rows",
        "stations",
        (stored_n + F.col("known")).cast("bigint").alias("stations_total"),
    )


HOURLY_REPLAY_SQL = """
WITH c AS (SELECT coalesce(max(last_processed_ingestion_ts), 0) AS lo FROM job_watermarks
           WHERE job_name = 'station_missing_metrics'),
t AS (SELECT station_id, ingestion_ts, (ingestion_ts // 3600000 + 1) * 3600000 AS b
      FROM precip_raw WHERE ingestion_ts IS NOT NULL),
bm AS (SELECT b, max(ingestion_ts) AS m FROM t GROUP BY b),
cur AS (SELECT b, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cursor_after,
               max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM bm),
counted AS (SELECT * FROM t WHERE ingestion_ts > (SELECT lo FROM c) AND station_id IS NOT NULL),
per_run AS (SELECT b, count(*) AS rows, count(DISTINCT station_id) AS stations FROM counted GROUP BY b),
firsts AS (SELECT station_id, min(b) AS fb FROM counted GROUP BY station_id),
newst AS (SELECT fb AS b, count(*) AS n FROM firsts
          WHERE station_id NOT IN (SELECT station_id FROM station_missing_metrics) GROUP BY fb),
runs AS (SELECT p.b, p.rows, p.stations, coalesce(n.n, 0) AS n FROM per_run p LEFT JOIN newst n USING (b))
SELECT r.b::BIGINT AS run_at_ms,
       (CASE WHEN r.b = ((SELECT lo FROM c) // 3600000 + 1) * 3600000 THEN (SELECT lo FROM c)
             ELSE coalesce(cur.max_before, (SELECT lo FROM c)) END)::BIGINT AS cursor_before,
       cur.cursor_after::BIGINT AS cursor_after, r.rows::BIGINT AS rows, r.stations::BIGINT AS stations,
       ((SELECT count(*) FROM station_missing_metrics) + sum(r.n) OVER (ORDER BY r.b))::BIGINT AS stations_total
FROM runs r JOIN cur USING (b)
"""
