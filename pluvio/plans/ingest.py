"""Ingest fetched API pages into the raw readings table."""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pluvio.operators.records import checked
from pluvio.sources.lake import Lake
from pluvio.sources.pages import land_records, page_index, run_walks


@dataclass
class IngestReport:
    fetched: int
    ingested: int
    invalid: int
    ingestion_ts: int
    raw_version: int | None
    appended_path: str | None
    per_run: DataFrame | None = None
    failed_runs: DataFrame | None = None


def next_ingestion_stamp(raw: DataFrame | int, now_ms: int | None = None) -> int:
    """One stamp for a load: the clock, but always above every stored ingestion time.

    ``raw`` is the raw table or its known high mark.
    """
    now_ms = int(time.time() * 1000) if now_ms is None else now_ms
    stored = raw if isinstance(raw, int) else raw.agg(F.max("ingestion_ts")).first()[0]
    return max(now_ms, (stored or 0) + 1)


def _staged(records: DataFrame, stamp: Column, *kept: str) -> DataFrame:
    """Checked records in the raw table's columns if valid, else in those of the quarantine."""
    valid = F.size("reasons") == 0
    return checked(records).select(
        *[F.when(valid, F.col(c)).alias(c) for c in ("station_id", "datatype", "value", "event_time_ms", "attributes")],
        F.when(valid, F.col("source_record")).alias("source_record"),
        F.when(valid, stamp).cast("bigint").alias("ingestion_ts"),
        "run_id",
        *[F.when(~valid, F.col(c)).alias(c) for c in ("req_offset", "position", "record", "reasons")],
        valid.alias("is_valid"),
        *kept,
    )


def ingest_pages(lake: Lake, pages: DataFrame, now_ms: int | None = None) -> IngestReport:
    """Land, validate and normalise the records of completed runs; append the valid ones.

    Runs ingested before are passed over, so the same pages can be given again.
    One pass over the landed records writes every checked record once,
    partitioned by validity: the valid half becomes the raw table's new
    data, the rejected half the ``quarantined_records`` table, and an
    observation counts both during the same write.  Nothing is committed to
    the raw table when no record is valid.
    """
    acknowledge_runs(lake)
    stamp = next_ingestion_stamp(lake.high_mark("precip_raw"), now_ms)
    index = page_index(pages)
    days = pages.groupBy("run_id").agg(F.to_date(F.max("fetched_at")).alias("run_day"))
    walks = run_walks(pages, index).join(days, "run_id", "left")
    if lake.current("ingested_runs"):
        walks = walks.join(lake.read("ingested_runs"), "run_id", "left_anti")
    walks = walks.checkpoint(eager=True)
    staged = _staged(land_records(pages, walks, index), F.lit(stamp))
    obs = Observation("ingest")
    staged = staged.observe(obs, F.count(F.lit(1)).alias("fetched"), F.count_if("is_valid").alias("ingested"))
    target = lake.write_data("ingest_batches", staged, partition_by=["is_valid"])
    counts = obs.get
    fetched, ingested = int(counts.get("fetched", 0) or 0), int(counts.get("ingested", 0) or 0)
    # Per-run counts come from the written folder: only run ids and the partition column are read.
    per_run = lake.spark.read.parquet(target).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if("is_valid").cast("bigint").alias("ingested"),
        F.count_if(~F.col("is_valid")).cast("bigint").alias("invalid"),
    ) if fetched else None
    runs = walks.where("completed").select("run_id", "run_day", F.lit(stamp).cast("bigint").alias("ingestion_ts"))
    runs = runs.join(per_run.drop("fetched"), "run_id", "left") if fetched else runs.withColumns({"ingested": F.lit(0), "invalid": F.lit(0)})
    step = {"runs": lake.write_data("ingested_runs", runs.fillna(0, ["ingested", "invalid"]))}
    version = None
    if ingested > 0:
        props = {"ingestion_ts": stamp, "high_mark": stamp}
        version = lake.append_folder("precip_raw", f"{target}/is_valid=true", props, {"ingest": step}).number
    acknowledge_runs(lake, step)
    if fetched > ingested:
        lake.append_folder("quarantined_records", f"{target}/is_valid=false")
    return IngestReport(fetched, ingested, fetched - ingested, stamp, version,
                        f"{target}/is_valid=true" if version else None, per_run,
                        walks.where("NOT completed").select("run_id", "run_day"))


@dataclass
class DayLoad:
    """The checked records of one day's new fetch runs, written but not yet part of any table."""

    completed: int = 0
    failed: int = 0
    ingested: int = 0
    invalid: int = 0
    ingestion_ts: int = 0
    records: str = ""
    runs: str = ""


def stage_days(lake: Lake, pages: DataFrame, first_stamp: int) -> dict[date, DayLoad]:
    """Check the records of all runs in ``pages`` in one pass and lay them out by ``run_day``.

    Each day's load then only has to be added (see ``add_load``).  Later days have
    higher ingestion times, beginning with ``first_stamp``.
    """
    first_day = pages.agg(F.min("run_day")).first()[0]
    if first_day is None:
        return {}
    stamp = (F.lit(first_stamp) + F.date_diff("run_day", F.lit(first_day))).cast("bigint")
    index = page_index(pages)
    walks = run_walks(pages, index).join(pages.select("run_id", "run_day").distinct(), "run_id").checkpoint(eager=True)
    staged = _staged(land_records(pages, walks, index, ["run_day"]), stamp, "run_day")
    layout = ["run_day", "is_valid"]
    target = lake.write_data("ingest_batches", staged.hint("rebalance", *layout), partition_by=layout)
    counts = lake.spark.read.schema("run_id long, run_day date, is_valid boolean").parquet(target).groupBy("run_id").agg(
        F.count_if("is_valid").alias("ingested"), F.count_if(~F.col("is_valid")).alias("invalid")
    )
    runs = walks.join(counts, "run_id", "left").fillna(0, ["ingested", "invalid"]).select(
        "run_id", "run_day", stamp.alias("ingestion_ts"), "ingested", "invalid", "completed", F.col("run_day").alias("day")
    ).checkpoint(eager=True)
    listed = lake.write_data("ingested_runs", runs.where("completed").drop("completed").coalesce(1), partition_by=["day"])
    days = runs.groupBy("run_day").agg(
        F.count_if("completed"), F.count_if(~F.col("completed")), F.sum("ingested"), F.sum("invalid"), F.max("ingestion_ts")
    )
    return {day: DayLoad(*sums, f"{target}/run_day={day}", f"{listed}/day={day}") for day, *sums in days.collect()}


def add_load(lake: Lake, load: DayLoad) -> None:
    """Add a day's valid records to the raw table, its runs to ``ingested_runs`` and the rest to the quarantine."""
    if not load.completed:
        return
    step = {"runs": load.runs}
    if load.ingested:
        props = {"ingestion_ts": load.ingestion_ts, "high_mark": load.ingestion_ts}
        lake.append_folder("precip_raw", f"{load.records}/is_valid=true", props, {"ingest": step})
    acknowledge_runs(lake, step)
    if load.invalid:
        lake.append_folder("quarantined_records", f"{load.records}/is_valid=false")


def acknowledge_runs(lake: Lake, step: dict | None = None) -> None:
    """Add a load's runs to ``ingested_runs``; by default those of the raw table's last load.

    The raw table names the runs of a load in the version that adds their
    records.  If a job stopped right after it, the next one makes up for the list.
    """
    step = step or lake.last_step("precip_raw", "ingest")
    if step and lake.last_step("ingested_runs", "ingest") != step:
        lake.append_folder("ingested_runs", step["runs"], writers={"ingest": step})


def run_counts(pages: DataFrame) -> DataFrame:
    """Per fetch run: completed, pages walked, records fetched, ingested and rejected."""
    index = page_index(pages)
    walks = run_walks(pages, index)
    recs = checked(land_records(pages, walks, index)).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetched"), F.count_if(F.size("reasons") == 0).cast("bigint").alias("ingested")
    )
    done = F.col("completed")
    return walks.join(recs, "run_id", "left").select(
        "run_id",
        "completed",
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
        F.when(done, F.coalesce("fetched", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("fetched"),
        F.when(done, F.coalesce("ingested", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("ingested"),
        F.when(done, F.coalesce(F.col("fetched") - F.col("ingested"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("invalid"),
    )
