"""Idempotent re-ingestion: insert only readings the raw table does not hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pluvio.operators.dedup import READING_KEY
from pluvio.operators.records import checked
from pluvio.plans.ingest import next_ingestion_stamp
from pluvio.schemas import PRECIP_RAW
from pluvio.sources.lake import Lake
from pluvio.sources.pages import land_records, page_index


def first_records(records: DataFrame) -> DataFrame:
    """One row per distinct valid reading; the earliest record (run, offset, position) wins."""
    valid = checked(records).where(F.size("reasons") == 0)
    first = valid.groupBy(*READING_KEY).agg(
        F.min(F.struct("run_id", "req_offset", "position", "attributes", "source_record")).alias("w")
    )
    return first.select(
        *READING_KEY, F.col("w.attributes").alias("attributes"), F.col("w.source_record").alias("source_record")
    )


def new_readings(candidates: DataFrame, raw: DataFrame, stamp: int,
                 time_range: tuple[int, int] | None = None) -> DataFrame:
    """Candidates whose reading the raw table does not hold, stamped for insertion.

    Readings compare with NULL equal to NULL; the anti-join on null-safe keys
    is still an equi-join.  The raw side is first cut to the candidates'
    stations (a semi-join) and, when given, to their event-time range (a
    literal filter the Parquet reader applies to row groups), so a merge of
    one month does not shuffle the whole history.
    """
    held = raw.select(*READING_KEY)
    if time_range is not None:
        lo, hi = time_range
        held = held.where(F.col("event_time_ms").between(lo, hi))
    held = held.join(candidates.select("station_id").distinct(), "station_id", "left_semi").distinct()
    cond = [candidates[c].eqNullSafe(held[c]) for c in READING_KEY]
    fresh = candidates.join(held, cond, "left_anti")
    return fresh.select(
        "station_id", "datatype", "value", "event_time_ms", "attributes", "source_record",
        F.lit(stamp).cast("bigint").alias("ingestion_ts"),
    )


def merge_new_readings(lake: Lake, pages: DataFrame) -> DataFrame:
    """Append the new readings of completed runs to the raw table; return them.

    The distinct valid records are staged once (one pass over the pages);
    the staged set gives the event-time bounds and feeds the anti-join.
    """
    stamp = next_ingestion_stamp(lake.high_mark("precip_raw"))
    staging = lake.write_data("merge_candidates", first_records(land_records(pages, index=page_index(pages))))
    candidates = lake.spark.read.parquet(staging)
    bounds = candidates.agg(F.min("event_time_ms"), F.max("event_time_ms")).first()
    if bounds[0] is None:
        return lake.spark.createDataFrame([], PRECIP_RAW)
    rows = new_readings(candidates, lake.read("precip_raw"), stamp, (int(bounds[0]), int(bounds[1])))
    obs = Observation("merge")
    path = lake.write_data("precip_raw", rows.observe(obs, F.count(F.lit(1)).alias("inserted")))
    if int(obs.get.get("inserted", 0) or 0) > 0:
        props = {"operation": "merge", "ingestion_ts": stamp, "high_mark": stamp}
        lake.append_folder("precip_raw", path, props)
    return lake.spark.read.schema(PRECIP_RAW).parquet(path)
