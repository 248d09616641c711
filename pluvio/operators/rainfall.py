"""Rain itself: storms, the heaviest rain within given durations, and gaps filled from hourly totals.

All start from one reading per station and time.  Neither sorts a whole
station: work is done within (station, day), and what crosses midnight is
carried by short summaries or by a copy of the day before.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.schemas import DAY_MS, HOUR_MS, MISSING_SENTINEL

MINUTE_MS = 60_000

#: Readings further apart belong to different storms.
STORM_GAP_MS = 6 * HOUR_MS

#: Durations used in drainage design, in minutes.
DURATIONS = (15, 60, 180, 360, 720, 1440)


def _usable(readings: DataFrame) -> DataFrame:
    """Readings with a station, a time and an amount of rain."""
    return readings.where(
        F.col("station_id").isNotNull() & F.col("event_time_ms").isNotNull()
        & (F.col("value") >= 0) & (F.col("value") != MISSING_SENTINEL)
    )


def latest_readings(readings: DataFrame, datatype: str = "PR15") -> DataFrame:
    """One row per station and reading time: station_id, t and the value that arrived last.

    Missing and negative values and rows without a station or time do not
    count.  Of rows that arrived together the largest value is taken.
    """
    usable = _usable(readings).where(F.col("datatype") == datatype)
    newest = F.max(F.struct("ingestion_ts", "value"))
    return usable.groupBy("station_id", F.col("event_time_ms").alias("t")).agg(newest.alias("newest")).select(
        "station_id", "t", F.col("newest.value").alias("value")
    )


def _runs(rows: DataFrame, keys: list[str], start: str, end: str, gap_ms: int) -> DataFrame:
    """Number the runs of rows within ``keys`` that follow each other by less than ``gap_ms``."""
    order = Window.partitionBy(*keys).orderBy(start)
    apart = F.coalesce(F.col(start) - F.lag(end).over(order) >= gap_ms, F.lit(True))
    return rows.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order)).drop("apart")


def storm_events(readings: DataFrame, gap_ms: int = STORM_GAP_MS) -> DataFrame:
    """Each station's storms: runs of wet readings less than ``gap_ms`` apart.

    Readings are first joined to runs within each day.  A day holds few of them
    (one per ``gap_ms`` and one more at most), so joining those across midnight is
    a small window per station, whatever its number of readings.
    """
    day = F.floor(F.col("t") / DAY_MS).alias("day")
    wet = latest_readings(readings).where("value > 0").select("*", day)
    peak = F.struct("value", (-F.col("t")).alias("before"))
    parts = _runs(wet, ["station_id", "day"], "t", "t", gap_ms).groupBy("station_id", "day", "run").agg(
        F.min("t").alias("start_ms"), F.max("t").alias("end_ms"), F.count("*").alias("wet_readings"),
        F.sum("value").alias("total"), F.max(peak).alias("peak"),
    )
    storms = _runs(parts.drop("run"), ["station_id"], "start_ms", "end_ms", gap_ms).groupBy("station_id", "run").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("wet_readings").alias("wet_readings"),
        F.sum("total").alias("total"), F.max("peak").alias("peak"),
    )
    return storms.select(
        "station_id", "start_ms", "end_ms", "wet_readings", "total", F.col("peak.value").alias("peak"),
        (-F.col("peak.before")).alias("peak_ms"),
    )


LATEST_READINGS_SQL = """
latest AS (
  SELECT station_id, event_time_ms AS t, value FROM live_readings
  WHERE datatype = 'PR15' AND station_id IS NOT NULL AND event_time_ms IS NOT NULL AND value >= 0 AND value <> 99999
  QUALIFY row_number() OVER (PARTITION BY station_id, event_time_ms ORDER BY ingestion_ts DESC NULLS LAST, value DESC) = 1)
"""

STORM_EVENTS_SQL = f"""
WITH {LATEST_READINGS_SQL},
apart AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY station_id ORDER BY t) >= 21600000, true)::INT AS first
          FROM latest WHERE value > 0),
runs AS (SELECT *, sum(first) OVER (PARTITION BY station_id ORDER BY t) AS run FROM apart)
SELECT station_id, min(t) AS start_ms, max(t) AS end_ms, count(*) AS wet_readings, sum(value)::BIGINT AS total,
       max(value) AS peak, arg_min(t, (-value, t)) AS peak_ms
FROM runs GROUP BY station_id, run
"""


def peak_rainfall(readings: DataFrame, durations: Sequence[int] = DURATIONS) -> DataFrame:
    """The most rain within any window of each duration (minutes), per station, and when it ended.

    A window ends at a reading and reaches back by its duration.  Readings are
    grouped by station and stretches as long as the longest duration; each
    stretch also sees a copy of the one before, so every window is whole.
    """
    longest = max(durations) * MINUTE_MS
    stretch = F.floor(F.col("t") / longest)
    rain = latest_readings(readings).select(
        "*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    ).withColumn("stretch", stretch + F.col("later"))
    order = Window.partitionBy("station_id", "stretch").orderBy("t")
    totals = rain.select(
        "station_id", "t", "later",
        *[F.sum("value").over(order.rangeBetween(1 - d * MINUTE_MS, 0)).alias(f"within_{d}") for d in durations],
    ).where("later = 0")
    best = totals.groupBy("station_id").agg(
        *[F.max(F.struct(F.col(f"within_{d}").alias("total"), (-F.col("t")).alias("before"))).alias(f"best_{d}") for d in durations]
    )
    rows = [F.struct(F.lit(d).alias("duration_min"), F.col(f"best_{d}").alias("best")) for d in durations]
    return best.select("station_id", F.inline(F.array(*rows))).select(
        "station_id", "duration_min", F.col("best.total").alias("peak_total"), (-F.col("best.before")).alias("window_end_ms")
    )


PEAK_RAINFALL_SQL = f"WITH {LATEST_READINGS_SQL}" + " UNION ALL ".join(
    f"""SELECT station_id, {d} AS duration_min, max(total)::BIGINT AS peak_total, arg_min(t, (-total, t)) AS window_end_ms
FROM (SELECT station_id, t, sum(value) OVER (PARTITION BY station_id ORDER BY t
      RANGE BETWEEN {d * MINUTE_MS - 1} PRECEDING AND CURRENT ROW) AS total FROM latest)
GROUP BY station_id"""
    for d in DURATIONS
)


def fill_missing_rain(readings: DataFrame) -> DataFrame:
    """The rain of every quarter of an hour, gaps filled from the hourly gauge (PRGAGE) of the same station.

    Every station and hour with a reading of either kind gives four rows.  A quarter with a
    15-minute reading is ``measured``.  What the hour's total leaves over is shared equally
    among the other quarters (``filled``); without a total, or with one below the measured
    rain, they stay ``unknown``.  Readings at other times than a quarter's start do not count.

    The latest reading of every quarter and of the hour comes from one aggregation by
    station and hour, so the readings are shuffled once, after partial aggregation.
    """
    quarter_ms = 15 * MINUTE_MS
    at, within = F.col("event_time_ms"), F.pmod("event_time_ms", F.lit(HOUR_MS))
    fine = (F.col("datatype") == "PR15") & (within % quarter_ms == 0)
    hourly = (F.col("datatype") == "PRGAGE") & (within == 0)

    def latest(which: Column) -> Column:
        return F.max(F.when(which, F.struct("ingestion_ts", F.col("value").cast("double").alias("rain"))))["rain"]

    hours = _usable(readings).where(fine | hourly).groupBy("station_id", (at - within).alias("hour")).agg(
        F.array(*[latest(fine & (within == i * quarter_ms)) for i in range(4)]).alias("quarters"),
        latest(hourly).alias("gauge"),
    )
    measured = F.aggregate("quarters", F.lit(0.0), lambda total, rain: total + F.coalesce(rain, F.lit(0.0)))
    gaps = F.size(F.filter("quarters", lambda rain: rain.isNull()))
    left = F.when(F.col("gauge") >= measured, (F.col("gauge") - measured) / F.nullif(gaps, F.lit(0)))
    return hours.withColumn("share", left).select("station_id", "hour", "share", F.posexplode("quarters").alias("i", "rain")).select(
        "station_id", (F.col("hour") + F.col("i") * quarter_ms).alias("event_time_ms"), F.coalesce("rain", "share").alias("rain"),
        F.when(F.col("rain").isNotNull(), "measured").when(F.col("share").isNotNull(), "filled").otherwise("unknown").alias("origin"),
    )


FILLED_RAIN_SQL = """
WITH latest AS (
  SELECT station_id, datatype, event_time_ms AS t, value FROM live_readings
  WHERE datatype IN ('PR15', 'PRGAGE') AND station_id IS NOT NULL AND value >= 0 AND value <> 99999
    AND event_time_ms % CASE datatype WHEN 'PR15' THEN 900000 ELSE 3600000 END = 0
  QUALIFY row_number() OVER (PARTITION BY station_id, datatype, t ORDER BY ingestion_ts DESC NULLS LAST, value DESC) = 1),
quarters AS (
  SELECT station_id, hour, hour + i * 900000 AS t
  FROM (SELECT DISTINCT station_id, t - ((t % 3600000) + 3600000) % 3600000 AS hour FROM latest), range(4) AS r(i)),
known AS (
  SELECT q.*, fine.value AS rain, gauge.value AS gauge, coalesce(sum(fine.value) OVER per_hour, 0) AS measured,
         count(*) FILTER (WHERE fine.value IS NULL) OVER per_hour AS gaps
  FROM quarters q
  LEFT JOIN latest fine ON fine.datatype = 'PR15' AND fine.station_id = q.station_id AND fine.t = q.t
  LEFT JOIN latest gauge ON gauge.datatype = 'PRGAGE' AND gauge.station_id = q.station_id AND gauge.t = q.hour
  WINDOW per_hour AS (PARTITION BY q.station_id, q.hour))
SELECT station_id, t AS event_time_ms,
       CASE WHEN rain IS NOT NULL THEN rain WHEN gauge >= measured THEN (gauge - measured) / gaps END::DOUBLE AS rain,
       CASE WHEN rain IS NOT NULL THEN 'measured' WHEN gauge >= measured THEN 'filled' ELSE 'unknown' END AS origin
FROM known
"""
