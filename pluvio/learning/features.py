"""Per-reading and per-station features, computed with joins and windows.

Station history uses only days before the reading's own day: per-station
daily counts are accumulated with a window over days (one row per station
and day, bounded by the calendar), then joined back by (station, day).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.common import dealt_out, is_missing
from pluvio.schemas import DAY_MS, HOUR_MS

#: Reading types with their own category; all others are pooled as "other".
READING_TYPES = ["PR15", "PRACC", "PRGAGE"]


def labelled_readings(raw: DataFrame, with_value: bool = True) -> DataFrame:
    """Readings usable for learning, with the label (1.0 when missing) and time parts.

    ``with_value=False`` adds the rows without a value.
    """
    rows = raw.where(
        F.col("station_id").isNotNull() & F.col("datatype").isNotNull() & F.col("event_time_ms").isNotNull()
    )
    if with_value:
        rows = rows.where("value IS NOT NULL")
    known = F.col("datatype").isin(*READING_TYPES)
    return rows.select(
        "station_id",
        F.col("datatype").alias("raw_datatype"),
        F.when(known, F.col("datatype")).otherwise(F.lit("other")).alias("datatype"),
        "event_time_ms",
        F.coalesce("attributes", F.array().cast("array<string>")).alias("attributes"),
        is_missing().cast("double").alias("label"),
        F.col("value").isNotNull().alias("has_value"),
        F.floor(F.col("event_time_ms") / F.lit(DAY_MS)).alias("day"),
        F.pmod(F.floor(F.col("event_time_ms") / F.lit(HOUR_MS)), F.lit(24)).cast("double").alias("hour"),
        F.dayofweek(F.timestamp_millis("event_time_ms")).cast("double").alias("weekday"),
    )


def station_history(readings: DataFrame) -> DataFrame:
    """Per (station, day): missing share and count over the station's earlier days."""
    daily = readings.groupBy("station_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("m")
    )
    before = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        "station_id",
        "day",
        F.coalesce(F.sum("n").over(before), F.lit(0)).cast("double").alias("hist_n"),
        F.coalesce(F.sum("m").over(before) / F.sum("n").over(before), F.lit(-1.0)).alias("hist_share"),
    )


def reading_features(raw: DataFrame) -> DataFrame:
    """The labelled readings with their station's history and ``prev_missing``.

    ``prev_missing`` tells whether the series' previous reading time was missing (-1.0
    without one); rows that have no value count there too.  Whole rows are shuffled once,
    by series and day; what comes from earlier days is joined as one row per series and day.
    """
    series_day = ["station_id", "raw_datatype", "day"]
    rows = dealt_out(labelled_readings(raw, with_value=False), *series_day)
    # The largest of these is the latest time, not missing if any of its rows is not.
    point = F.struct("event_time_ms", (F.col("label") == 0).alias("present"))
    earlier = Window.partitionBy(*series_day).orderBy("event_time_ms").rangeBetween(Window.unboundedPreceding, -1)
    days = labelled_readings(raw, with_value=False).groupBy(*series_day).agg(F.max(point).alias("last"))
    before = F.lag("last").over(Window.partitionBy("station_id", "raw_datatype").orderBy("day")).alias("carried")
    days = days.select(*series_day, before).join(station_history(labelled_readings(raw)), ["station_id", "day"])
    previous = F.coalesce("in_day", "carried")
    return rows.withColumn("in_day", F.max(point).over(earlier)).where("has_value").join(days, series_day).withColumn(
        "prev_missing", F.coalesce((~previous["present"]).cast("double"), F.lit(-1.0))
    ).drop("in_day", "carried", "has_value")
