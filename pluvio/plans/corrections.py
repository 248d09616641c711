"""Corrections of stored raw readings: dates fetched again, and columns parsed again.

Both commit one new version of the raw table, so readers see the readings of before
or of after, never a mixture.  They change rows that the missing-reading counters have
counted already; rebuild these afterwards with ``full_recount_metrics``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.functions import is_json_object_text
from pluvio.operators.records import RAW_COLUMNS, checked, valid_rows
from pluvio.plans.ingest import next_ingestion_stamp
from pluvio.plans.layout import EVENT_DAY
from pluvio.schemas import TABLES
from pluvio.sources.lake import Lake
from pluvio.sources.pages import land_records, page_index, run_walks

PARSED = ["station_id", "datatype", "value", "event_time_ms", "attributes"]


def reprocess_source_records(lake: Lake, name: str = "precip_raw") -> DataFrame:
    """Parse every row's source record again and store what today's rules make of it.

    Returns the new table with ``status``: ``same`` or ``changed`` for valid records,
    ``kept`` for rows whose record is missing or not valid and which stay as they are.
    Source records and ingestion times never change.  Each row is handled for itself,
    in one pass without a shuffle unless the table is partitioned.
    """
    current = lake.current(name)
    stored = F.struct(*PARSED)
    rows = checked(lake.read(name).select(stored.alias("stored"), F.col("source_record").alias("record"), "ingestion_ts"))
    valid = (F.size("reasons") == 0) & F.coalesce(is_json_object_text(F.col("record")), F.lit(False))
    rows = rows.withColumn("valid", valid).withColumn(
        "status", F.when(~F.col("valid"), "kept").when(F.col("stored").eqNullSafe(stored), "same").otherwise("changed")
    )
    parsed = [F.when(F.col("valid"), F.col(c)).otherwise(F.col("stored")[c]).alias(c) for c in PARSED]
    rebuilt = rows.select(*parsed, F.col("record").alias("source_record"), "ingestion_ts", "status")
    props = {**(current.props if current else {}), "operation": "overwrite"}
    version = lake.replace(name, rebuilt, props, extra=["status"])
    schema = T.StructType([*TABLES[name].fields, T.StructField("status", T.StringType())])
    return lake.spark.read.schema(schema).parquet(*version.paths).select(schema.names)


def fetched_dates(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """``(day, run_id)``: the run that each date belongs to, of the completed ``runs``.

    A run covers the dates from its start_date to its end_date.  Of several runs
    the one fetched last counts, on ties the one with the larger id.
    """
    def day(name: str):
        return F.when(F.regexp_like(name, F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")), F.try_to_date(name, "yyyy-MM-dd"))

    asked = pages.groupBy("run_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.max(F.struct("fetched_at", "start_date", "end_date")).alias("last")
    ).select("run_id", "fetched_at", day("last.start_date").alias("first_day"), day("last.end_date").alias("last_day"))
    covering = asked.join(runs.select("run_id").distinct(), "run_id", "left_semi").where("first_day <= last_day")
    days = covering.select("run_id", "fetched_at", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return days.groupBy("day").agg(F.max(F.struct("fetched_at", "run_id"))["run_id"].alias("run_id"))


def replace_refetched_dates(lake: Lake, pages: DataFrame, now_ms: int | None = None) -> int | None:
    """Put the readings of newly fetched dates in place of those stored; return their ingestion time.

    Use it instead of the plain ingest for pages of dates that may be stored already.
    Every completed run with a valid record covers its dates: stored readings of these go,
    and each date gets the valid records of its latest run.  Other stored rows, also
    those without a time, stay unchanged, and failed runs remove nothing.

    Only data files that hold a covered date are rewritten.  The list of dates
    is as long as the calendar at most, so it is small beside the readings.
    """
    stamp = next_ingestion_stamp(lake.high_mark("precip_raw"), now_ms)
    index = page_index(pages)
    records = checked(land_records(pages, run_walks(pages, index), index))
    valid = records.where(F.size("reasons") == 0).select("run_id", *PARSED, "source_record", "reasons")
    staged = lake.spark.read.schema(valid.schema).parquet(lake.write_data("refetched_records", valid))
    days = fetched_dates(pages, staged)
    days = lake.spark.read.schema(days.schema).parquet(lake.write_data("refetched_dates", days.coalesce(1)))
    if days.isEmpty():
        return None

    day = F.expr(EVENT_DAY)
    fresh = valid_rows(staged.withColumn("day", day).join(days, ["day", "run_id"], "left_semi"), stamp)
    files = [path for path, _ in lake.data_files("precip_raw")]
    touched = set()
    if files:
        stored = lake.read("precip_raw").select(day.alias("day"), "_metadata.file_path")
        touched = lake.file_names(stored.join(days, "day", "left_semi"))
    rows = fresh
    if touched:
        old = lake.read_files("precip_raw", lake.current("precip_raw"), sorted(touched)).withColumn("day", day)
        rows = old.join(days, "day", "left_anti").select(RAW_COLUMNS).unionByName(fresh)
    props = {"operation": "overwrite", "ingestion_ts": stamp, "high_mark": stamp}
    lake.rewrite("precip_raw", [path for path in files if path not in touched], rows, props)
    return stamp
