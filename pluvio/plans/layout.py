"""Changes to the raw readings table as a whole: its partitions and its station ids."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.operators.common import missing_percentage
from pluvio.operators.profile import station_normal_form
from pluvio.plans.incremental import run_incremental, write_cursor
from pluvio.session import share_package_with_workers
from pluvio.sources.lake import Lake

#: UTC date of a reading, null without an event time.
EVENT_DAY = "date_from_unix_date(try_cast(floor(event_time_ms / 86400000) AS INT))"

#: Partition columns of the raw table: UTC year and month of the reading, null without an event time.
EVENT_MONTH = {"event_year": ["integer", f"year({EVENT_DAY})"], "event_month": ["integer", f"month({EVENT_DAY})"]}


def partition_by_month(lake: Lake, name: str = "precip_raw") -> None:
    """Rewrite a readings table partitioned by year and month of the reading; later loads keep to it.

    The old version is read until the new one is complete.  A table that is
    already partitioned so stays as it is.
    """
    current = lake.current(name)
    if current is None or current.partitions != EVENT_MONTH:
        props = {**(current.props if current else {}), "operation": "overwrite"}
        lake.replace(name, lake.read(name), props, partitions=EVENT_MONTH)


def merge_station_variants(lake: Lake) -> DataFrame:
    """Put stations whose ids differ only in writing under one id, in raw readings and metrics.

    The metrics are brought up to date first.  Returns the new metrics with
    ``merged_ids``, how many rows went into each.  Ids are folded once each, and
    only those that change are joined with the raw table.  Sums do not depend on the
    order of the two writes: a run that stops between them is made up for by the next.
    """
    share_package_with_workers(lake.spark)
    report = run_incremental(lake)
    raw, metrics = lake.read("precip_raw"), lake.read("station_missing_metrics")
    ids = raw.select("station_id").union(metrics.select("station_id")).where("station_id IS NOT NULL").distinct()
    folded = ids.withColumn("normal", station_normal_form("station_id")).where("normal != station_id").checkpoint()
    station = F.coalesce("normal", "station_id")

    if not folded.isEmpty():
        current = lake.current("precip_raw")
        props = {**(current.props if current else {}), "operation": "overwrite"}
        renamed = raw.join(folded, "station_id", "left").withColumn("station_id", station).drop("normal")
        lake.replace("precip_raw", renamed, props)

    run_ms = int(time.time() * 1000)
    total, missing = F.col("total_observations"), F.col("missing_observations")
    merged = (
        metrics.join(folded, "station_id", "left").groupBy(station.alias("station_id"))
        .agg(
            F.count("*").alias("merged_ids"), F.sum(total).alias("total_observations"),
            F.sum(missing).alias("missing_observations"), F.max("last_updated_ts").alias("last_updated_ts"),
        )
        .select(
            "station_id", "merged_ids", total, missing, missing_percentage(missing, total).alias("missing_percentage"),
            F.when(F.col("merged_ids") > 1, F.lit(run_ms)).otherwise(F.col("last_updated_ts")).alias("last_updated_ts"),
        )
    )
    path = lake.write_data("station_missing_metrics", merged)
    cursor = max(report.lo, report.hi)
    version = lake.commit("station_missing_metrics", [path], {"operation": "merge", "cursor": cursor})
    write_cursor(lake, cursor, version.number, run_ms=run_ms)
    return lake.spark.read.schema(merged.schema).parquet(path)
