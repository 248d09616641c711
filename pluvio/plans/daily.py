"""The whole job once per UTC day, on one lake that stays between runs.

A fetch run belongs to the UTC day of its last request.  For each day the job
ingests the day's new runs, updates metrics and cursor, reports the day and
maintains the tables.  Every step leaves a record with the version that it writes,
so a day that was stopped, or is run again, goes on from there: nothing is
ingested or counted twice.
"""

from __future__ import annotations

import time
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pluvio.plans import incremental, maintenance
from pluvio.plans.ingest import DayLoad, acknowledge_runs, add_load, next_ingestion_stamp, stage_days
from pluvio.plans.pipeline import create_tables
from pluvio.schemas import DAILY_RUNS
from pluvio.sources.api import RetryPolicy, fetch_pages
from pluvio.sources.lake import Lake
from pluvio.sources.tables import local_rows, with_page_row

#: Tables whose versions and files upkeep looks after.
KEPT_TABLES = [
    "precip_raw", "station_missing_metrics", "job_watermarks", "ingest_batches", "quarantined_records", "ingested_runs",
    "daily_runs", "fetched_pages",
]


def fetch_and_run(lake: Lake, runs: DataFrame, transport, policy: RetryPolicy | None = None) -> list[date]:
    """Fetch runs from the API, then run the job for the day they ended; see ``fetch_pages``."""
    path = lake.write_data("fetched_pages", fetch_pages(runs, transport, policy))
    return run_days(lake, lake.spark.read.parquet(path))


def run_days(lake: Lake, pages: DataFrame) -> list[date]:
    """Run the job for every day on which a fetch run in ``pages`` ended, unless it is ingested already.

    ``pages`` is a stored fetch log.  The records of all new runs are checked in one
    pass and laid out by day, so each day only adds its own.  The first day that
    fails stops the job; the next call begins with it.
    """
    create_tables(lake)
    acknowledge_runs(lake)
    days = pages.groupBy("run_id").agg(F.to_date(F.max("fetched_at")).alias("run_day"))
    days = days.where("run_day IS NOT NULL").join(lake.read("ingested_runs").select("run_id"), "run_id", "left_anti")
    landed = pages.drop("page_row").join(days, "run_id")
    lake.replace("fetched_pages", landed, partitions={"run_day": ["date", "run_day"]})
    stamp = next_ingestion_stamp(max(lake.high_mark("precip_raw"), incremental.read_cursor(lake)))
    loads = stage_days(lake, with_page_row(lake.read("fetched_pages")), stamp)
    state = _State(lake)
    found = sorted(loads.keys() | (state.runs.keys() - state.reports.keys()))
    for day in found:
        run_day(lake, day, loads.get(day, DayLoad()), state)
    return found


class _State:
    """What the lake held before the first day, one row a day, and each day since."""

    def __init__(self, lake: Lake):
        runs = lake.read("ingested_runs").where("run_day IS NOT NULL").groupBy("run_day").agg(
            F.count("*"), F.sum("ingested"), F.sum("invalid")
        )
        self.runs = {day: sums for day, *sums in runs.collect()}
        self.reports = {row.run_day: row for row in lake.read("daily_runs").collect()}
        self.raw_rows = lake.read("precip_raw").count()
        self.stations = lake.read("station_missing_metrics").count()
        self.committed_files = cache(lake.list_files)


def run_day(lake: Lake, day: date, load: DayLoad, state: _State) -> None:
    """Ingest one day's checked records, update the metrics, report the day, then maintain the tables."""
    now_ms = int(time.time() * 1000)
    add_load(lake, load)
    state.raw_rows += load.ingested
    counted = _counted_before(lake, day, state)
    update = incremental.run_incremental(lake, record=lambda rows: {"daily": {"day": str(day), "rows": counted + rows}})
    state.stations = update.table_rows or state.stations
    _report(lake, day, load, counted + update.rows, state)
    maintenance.record_storage(lake, KEPT_TABLES, state.committed_files)
    maintenance.maintain(lake, "precip_raw", "precip_raw", now_ms, gradual=True)


def _counted_before(lake: Lake, day: date, state: _State) -> int:
    """Rows that earlier runs of this day have counted, also if they stopped before their report."""
    last = lake.last_step("station_missing_metrics", "daily")
    if last.get("day") == str(day):
        return last["rows"]
    return state.reports[day].counted_rows if day in state.reports else 0


def _report(lake: Lake, day: date, load: DayLoad, counted: int, state: _State) -> None:
    """Store the day's row; it stays as it is if the run brought nothing new."""
    runs, ingested, invalid = state.runs.get(day, (0, 0, 0))
    done = (runs + load.completed, load.failed, ingested + load.ingested, invalid + load.invalid)
    known = state.reports.get(day)
    if known and known[1:5] + (known.counted_rows,) == (*done, counted):
        return
    state.reports[day] = Row(*DAILY_RUNS.names)(day, *done, state.raw_rows, counted, state.stations)
    lake.replace("daily_runs", local_rows(lake.spark, list(state.reports.values()), DAILY_RUNS))
