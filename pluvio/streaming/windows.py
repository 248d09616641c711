"""Event-time streaming: hourly per-station counts and outage alerts.

Both streams reduce each micro-batch to small rows and append them to a lake
table; results are read from all of these together.  They are therefore the
same whatever order rows arrive in and however they are cut into batches, and
a batch replayed after a failure is appended once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.operators.common import dealt_out, is_missing
from pluvio.operators.timeseries import SERIES, outage_runs
from pluvio.schemas import MISSING_SENTINEL
from pluvio.sources.lake import Lake

HOUR_MS = 3_600_000


def _accumulate(lake: Lake, raw: DataFrame, table: str, **reductions: Callable[[DataFrame, int], DataFrame]) -> None:
    """Drain ``raw`` into the named tables in turn, one reduced part of each per micro-batch.

    ``table`` names the stream; each table's versions carry its last batch, whoever writes them.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        for name, reduce in reductions.items():
            if lake.last_step(name, table).get("batch", -1) < batch_id:
                lake.append(name, reduce(batch, batch_id), writers={table: {"batch": batch_id}})

    writer = raw.writeStream.option("checkpointLocation", f"{lake.root}/_streams/{table}").foreachBatch(add)
    writer.trigger(availableNow=True).start().awaitTermination()


def stream_hourly_counts(lake: Lake, raw: DataFrame, lateness_ms: int = 6 * HOUR_MS) -> DataFrame:
    """Per station and event-time hour: readings, missing readings and whether the hour is closed.

    An hour is closed once the latest event time seen is ``lateness_ms`` past
    its end.  Readings that come later still are counted, so every reading with
    a station and an event time is in exactly one row.
    """
    hour = F.floor(F.col("event_time_ms") / HOUR_MS) * HOUR_MS

    def counts(batch: DataFrame, _: int) -> DataFrame:
        return (
            batch.where("station_id IS NOT NULL AND event_time_ms IS NOT NULL")
            .groupBy("station_id", hour.alias("hour_start_ms"))
            .agg(F.count("*").alias("readings"), F.count_if(is_missing()).alias("missing"), F.max("event_time_ms").alias("latest"))
        )

    _accumulate(lake, raw, "hourly_parts", hourly_parts=counts)
    parts = lake.read("hourly_parts")
    seen = parts.agg(F.max("latest")).scalar()
    return parts.groupBy("station_id", "hour_start_ms").agg(
        F.sum("readings").alias("readings"), F.sum("missing").alias("missing")
    ).withColumn("closed", F.col("hour_start_ms") + HOUR_MS + lateness_ms <= seen)


def stream_outage_alerts(lake: Lake, raw: DataFrame, threshold: int = 4) -> DataFrame:
    """One alert per station, reading type and run of ``threshold`` or more missing reading times.

    Each micro-batch is reduced to its distinct reading times, and the alerts
    that it raises or changes are appended to the table ``outage_alerts`` at
    once (see ``current_alerts``).  A value that arrives late ends or splits a
    run, and its alert with it.  The result is worked out from all reading times.
    """

    def points(batch: DataFrame, _: int) -> DataFrame:
        rows = batch.where("station_id IS NOT NULL AND datatype IS NOT NULL AND event_time_ms IS NOT NULL")
        reading = [*SERIES, "event_time_ms"]
        return (
            dealt_out(rows.select(*reading, "value"), *reading)
            .groupBy(*reading)
            .agg(F.when(F.bool_and(is_missing()), F.lit(MISSING_SENTINEL)).otherwise(0).cast("long").alias("value"))
        )

    def alerts(batch: DataFrame, batch_id: int) -> DataFrame:
        touched = batch.select(*SERIES).distinct()
        runs = outage_runs(lake.read("reading_times").join(touched, SERIES, "left_semi"), threshold)
        if lake.current("outage_alerts"):
            said = _last_said(lake.read("outage_alerts")).join(touched, SERIES, "left_semi")
            runs = runs.join(said, [*SERIES, "start_ms"], "full").where(
                "NOT (end_ms <=> said.end_ms AND coalesce(points, 0) <=> said.points)"
            )
        return runs.select(
            *SERIES, "start_ms", "end_ms", F.coalesce("points", F.lit(0)).alias("points"), F.lit(batch_id).cast("long").alias("batch")
        )

    _accumulate(lake, raw, "reading_times", reading_times=points, outage_alerts=alerts)
    return outage_runs(lake.read("reading_times"), threshold)


def _last_said(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*SERIES, "start_ms").agg(
        F.max_by(F.struct("end_ms", "points"), "batch").alias("said")
    )


def current_alerts(alerts: DataFrame) -> DataFrame:
    """The alerts that hold after the last micro-batch, from the rows of ``outage_alerts``.

    An appended alert with no points withdraws the one that began at its start.
    """
    return _last_said(alerts).select(*SERIES, "start_ms", "said.*").where("points > 0")
