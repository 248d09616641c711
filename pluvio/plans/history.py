"""The history of every reading's values, as they were delivered and corrected.

A version of a reading lasts from the load that brought its value to the load that
changed it.  What was known at any time ``t`` is therefore
``known_from <= t AND (known_to > t OR known_to IS NULL)``.

Versions that have ended never change again.  The table keeps them in folders that
are only added to; an update rewrites just the folder of versions still valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.common import dealt_out
from pluvio.schemas import MISSING_SENTINEL
from pluvio.sources.lake import Lake

READING = ["station_id", "datatype", "event_time_ms"]


def delivered_values(readings: DataFrame) -> DataFrame:
    """One value per reading and load (``known_from``).

    Where one load brings several values, the largest counts, and a missing value only
    if there is no other.  Rows without a station, type, time, value or load do not count.
    """
    columns = [*READING, "value", "ingestion_ts"]
    present = F.when(F.col("value") != MISSING_SENTINEL, F.col("value"))
    return dealt_out(readings.select(columns).dropna(), *READING).groupBy(*READING, F.col("ingestion_ts").alias("known_from")).agg(
        F.coalesce(F.max(present), F.lit(MISSING_SENTINEL).cast("bigint")).alias("value")
    )


def versions(values: DataFrame) -> DataFrame:
    """Join successive equal values of a reading to versions, each lasting until the next begins."""
    order = Window.partitionBy(*READING).orderBy("known_from")
    changed = values.withColumn("before", F.lag("value").over(order)).where("before IS NULL OR before != value")
    return changed.select(*READING, "value", "known_from", F.lead("known_from").over(order).alias("known_to"))


def update_history(lake: Lake, readings: DataFrame, name: str = "reading_history") -> int:
    """Bring the stored history up to date with ``readings``; return the last load it knows.

    Only loads after the last one known are read, so the growing readings table can be
    given each time; a load must be complete when it is first given.  The result is the
    same as that of building the history anew.  Rows and progress become visible together.
    """
    stored = lake.current(name)
    known = stored.props["known"] if stored else None
    later = readings if known is None else readings.where(F.col("ingestion_ts") > known)
    newest = later.where("ingestion_ts IS NOT NULL").agg(F.max("ingestion_ts")).first()[0]
    if newest is None and stored:
        return known
    values, ended = delivered_values(later), []
    if stored:
        # After compaction the two kinds may share files; then all of them are sorted again.
        apart = stored.props.get("valid") in stored.paths
        if apart:
            ended = [path for path in stored.paths if path != stored.props["valid"]]
        table = lake.read_files(name, stored, [stored.props["valid"]] if apart else None)
        values = dealt_out(values.unionByName(table.where("known_to IS NULL").drop("known_to")), *READING)
    rows = versions(values)
    if stored and not apart:
        rows = rows.unionByName(table.where("known_to IS NOT NULL"))
    written = lake.write_data(name, rows.withColumn("valid", F.col("known_to").isNull()), partition_by=["valid"])
    folders = {kind: f"{written}/valid={kind}" for kind in ("true", "false")}
    added = [path for path in folders.values() if lake.list_files(path)]
    lake.commit(name, ended + (added or [written]), {"known": newest, "valid": folders["true"]})
    return newest


READING_HISTORY_SQL = """
WITH delivered AS (
  SELECT station_id, datatype, event_time_ms, ingestion_ts AS known_from,
         coalesce(max(value) FILTER (WHERE value <> 99999), 99999) AS value
  FROM live_readings
  WHERE station_id IS NOT NULL AND datatype IS NOT NULL AND event_time_ms IS NOT NULL AND value IS NOT NULL
    AND ingestion_ts IS NOT NULL
  GROUP BY ALL),
changed AS (
  SELECT * FROM delivered
  QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY station_id, datatype, event_time_ms ORDER BY known_from))
SELECT station_id, datatype, event_time_ms, value, known_from,
       lead(known_from) OVER (PARTITION BY station_id, datatype, event_time_ms ORDER BY known_from) AS known_to
FROM changed
"""
