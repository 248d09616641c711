"""Per-series time analytics: outages, reporting gaps and rolling shares.

A series is one station's (or station and reading type's) readings in
event-time order.  Ordering a whole series in one task breaks down when one
station holds a large share of all rows, so every operator here works on
*day buckets*: windows are partitioned by (series, UTC day), and the little
that crosses a day boundary is carried over through per-(series, day)
summaries, which are bounded by the calendar span rather than by row counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.common import dealt_out, is_missing
from pluvio.schemas import DAY_MS

SERIES = ["station_id", "datatype"]


def _series_rows(raw: DataFrame) -> DataFrame:
    return raw.where(
        F.col("station_id").isNotNull() & F.col("datatype").isNotNull() & F.col("event_time_ms").isNotNull()
    ).withColumn("day", F.floor(F.col("event_time_ms") / F.lit(DAY_MS)))


def _points(raw: DataFrame) -> DataFrame:
    """Distinct reading times per series; a point is missing when all its rows are."""
    rows = dealt_out(_series_rows(raw).select(*SERIES, "day", F.col("event_time_ms").alias("t"), "value"), *SERIES, "day")
    return rows.groupBy(*SERIES, "day", "t").agg(F.bool_and(is_missing()).alias("missing"))


def _previous_point(points: DataFrame, raw: DataFrame) -> DataFrame:
    """Adds ``prev_t``: the series' previous point, looked up across day buckets.

    The per-day last reading time comes straight from the raw rows (a light
    partially aggregated pass), not from a second pass over the points.
    """
    in_day = Window.partitionBy(*SERIES, "day").orderBy("t")
    local = points.withColumn("prev_local", F.lag("t").over(in_day))
    day_last = _series_rows(raw).groupBy(*SERIES, "day").agg(F.max("event_time_ms").alias("day_last"))
    # Per series the summaries hold one row per day with data: small and calendar-bounded.
    by_day = Window.partitionBy(*SERIES).orderBy("day")
    carry = day_last.select(*SERIES, "day", F.lag("day_last").over(by_day).alias("carry_t"))
    return local.join(carry, [*SERIES, "day"], "left").withColumn(
        "prev_t", F.coalesce(F.col("prev_local"), F.col("carry_t"))
    )


def outage_runs(raw: DataFrame, min_points: int = 2) -> DataFrame:
    """Maximal runs of consecutive missing points (at least ``min_points``) per series.

    Each missing point is keyed by the last non-missing point before it; all
    missing points sharing that key form one run, so the runs come from a
    plain aggregation.  The key is a running maximum computed within the day
    bucket and completed from earlier days' summaries.
    """
    points = _points(raw)
    in_day = Window.partitionBy(*SERIES, "day").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    local = points.withColumn(
        "last_ok_local", F.max(F.when(~F.col("missing"), F.col("t"))).over(in_day)
    )
    # A point is not missing when any of its rows is not, so the per-day last
    # non-missing time is a light aggregation over the raw rows.
    day_ok = _series_rows(raw).groupBy(*SERIES, "day").agg(
        F.max(F.when(~is_missing(), F.col("event_time_ms"))).alias("ok_max")
    )
    before = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = day_ok.select(*SERIES, "day", F.max("ok_max").over(before).alias("ok_before"))
    keyed = (
        local.where("missing")
        .join(carry, [*SERIES, "day"], "left")
        .withColumn("run_key", F.coalesce(F.col("last_ok_local"), F.col("ok_before"), F.lit(-(2**62))))
    )
    return (
        keyed.groupBy(*SERIES, "run_key")
        .agg(F.min("t").alias("start_ms"), F.max("t").alias("end_ms"), F.count(F.lit(1)).alias("points"))
        .where(F.col("points") >= min_points)
        .select(*SERIES, "start_ms", "end_ms", "points")
    )


OUTAGE_RUNS_SQL = """
WITH p AS (SELECT station_id, datatype, event_time_ms AS t, bool_and(coalesce(value = 99999, false)) AS missing
           FROM precip_raw WHERE station_id IS NOT NULL AND datatype IS NOT NULL AND event_time_ms IS NOT NULL
           GROUP BY ALL),
g AS (SELECT *, row_number() OVER (PARTITION BY station_id, datatype ORDER BY t)
              - row_number() OVER (PARTITION BY station_id, datatype, missing ORDER BY t) AS grp FROM p)
SELECT station_id, datatype, min(t) AS start_ms, max(t) AS end_ms, count(*)::BIGINT AS points
FROM g WHERE missing GROUP BY station_id, datatype, grp HAVING count(*) >= 2
"""


def longest_gap(raw: DataFrame) -> DataFrame:
    """Per series with two or more points: the longest gap and where it starts (earliest on ties)."""
    gaps = _previous_point(_points(raw), raw).where(F.col("prev_t").isNotNull())
    best = gaps.groupBy(*SERIES).agg(
        F.max(F.struct((F.col("t") - F.col("prev_t")).alias("gap"), (-F.col("prev_t")).alias("neg_start"))).alias("b")
    )
    return best.select(*SERIES, F.col("b.gap").alias("gap_ms"), (-F.col("b.neg_start")).alias("gap_start_ms"))


LONGEST_GAP_SQL = """
WITH p AS (SELECT DISTINCT station_id, datatype, event_time_ms AS t FROM precip_raw
           WHERE station_id IS NOT NULL AND datatype IS NOT NULL AND event_time_ms IS NOT NULL),
g AS (SELECT station_id, datatype, t - lag(t) OVER w AS gap, lag(t) OVER w AS start
      FROM p WINDOW w AS (PARTITION BY station_id, datatype ORDER BY t))
SELECT station_id, datatype, max(gap) AS gap_ms, arg_min(start, (-gap, start)) AS gap_start_ms
FROM g WHERE gap IS NOT NULL GROUP BY station_id, datatype
"""


def rolling_day_missing_share(raw: DataFrame, window_ms: int = DAY_MS) -> DataFrame:
    """Per station and reading time t: rows and missing rows in (t - window, t].

    Each reading is placed in its own day bucket and copied into the next bucket as
    context, so a range window partitioned by (station, bucket) sees the full
    preceding 24 hours while no partition holds more than two days of one station.
    """
    rows = raw.where(F.col("station_id").isNotNull() & F.col("event_time_ms").isNotNull())
    own = F.floor(F.col("event_time_ms") / F.lit(window_ms))
    rows = rows.select("station_id", F.col("event_time_ms").alias("t"), "value", own.alias("bucket"))
    placed = rows.withColumn("own", F.lit(True)).unionByName(
        rows.withColumn("bucket", F.col("bucket") + 1).withColumn("own", F.lit(False))
    )
    pts = dealt_out(placed, "station_id", "bucket").groupBy("station_id", "bucket", "t", "own").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_missing()).cast("bigint").alias("m")
    )
    w = Window.partitionBy("station_id", "bucket").orderBy("t").rangeBetween(-(window_ms - 1), 0)
    out = pts.select(
        "station_id", "t", "own", F.sum("n").over(w).alias("window_rows"), F.sum("m").over(w).alias("window_missing")
    )
    return out.where("own").select(
        "station_id",
        F.col("t").alias("event_time_ms"),
        F.col("window_rows").cast("bigint").alias("window_rows"),
        F.col("window_missing").cast("bigint").alias("window_missing"),
        (F.col("window_missing").cast("double") / F.col("window_rows")).alias("missing_share"),
    )


ROLLING_DAY_MISSING_SHARE_SQL = """
WITH p AS (SELECT station_id, event_time_ms AS t, count(*) AS n, count(*) FILTER (WHERE value = 99999) AS m
           FROM precip_raw WHERE station_id IS NOT NULL AND event_time_ms IS NOT NULL GROUP BY ALL)
SELECT station_id, t AS event_time_ms, (sum(n) OVER w)::BIGINT AS window_rows,
       (sum(m) OVER w)::BIGINT AS window_missing, (sum(m) OVER w)::DOUBLE / (sum(n) OVER w) AS missing_share
FROM p WINDOW w AS (PARTITION BY station_id ORDER BY t RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW)
"""
