"""Reports and jobs as ``(spark, data_dir) -> DataFrame`` functions.

Each function reads the tables it needs from ``data_dir`` (one Parquet
dataset per table name) and returns a lazy DataFrame.  Jobs that write start
a fresh lake under the session's checkpoint folder whose initial state is the
given tables, write their new versions there, and return what they wrote,
read back -- so the inputs are never modified.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import approx, checks, dedup, flags, increments, metrics, profile, rainfall, storage, timeseries
from pluvio.plans import corrections, daily, history, layout
from pluvio.plans import incremental as incremental_job
from pluvio.plans import ingest as ingest_job
from pluvio.plans import maintenance
from pluvio.schemas import DAY_MS, METRICS_JOB, PRECIP_RAW
from pluvio.session import ensure_utc, new_run_dir, share_package_with_workers
from pluvio.sources import pages as page_ops
from pluvio.sources.lake import Lake
from pluvio.sources.tables import read_pages, read_table, stream_path

#: As-of time and retention of the upkeep reports: 2026-06-01T00:00:00Z, one day.
UPKEEP_AS_OF_MS = 1_780_272_000_000
#: Upper ingestion time of the what-if metrics report: 2026-05-26T00:00:00Z.
METRICS_AS_OF_MS = 1_779_753_600_000
#: Requested reading range 2011-01-01 .. 2011-09-30 (inclusive) as [start, end) epoch ms.
REQUESTED_START_MS = 1_293_840_000_000
REQUESTED_END_MS = 1_317_427_200_000
#: Station looked up by the lookup report.
LOOKUP_STATION = "AGW:0000042"
#: The raw table's name in the storage metadata.
RAW_TABLE_NAME = "wx.precip_raw"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    share_package_with_workers(spark)
    return read_table(spark, data_dir, "precip_raw")


def _lake(spark: SparkSession, data_dir: str, label: str) -> Lake:
    ensure_utc(spark)
    share_package_with_workers(spark)
    return Lake(spark, new_run_dir(spark, label), base_dir=data_dir)


# -- ingestion sanity checks ------------------------------------------------

def check_row_count(spark, data_dir):
    """Rows in the raw table, repeats and NULLs included."""
    return checks.row_count(_raw(spark, data_dir))


def check_required_fields(spark, data_dir):
    """Raw rows lacking a station, datatype, event time or ingestion time."""
    return checks.required_fields(_raw(spark, data_dir))


def check_event_time_range(spark, data_dir):
    """Earliest and latest reading time, in whole seconds, as UTC timestamps."""
    return checks.event_time_range(_raw(spark, data_dir))


def sample_flagged_rows(spark, data_dir):
    """Twenty rows with a non-empty flag array and their flag counts, in a fixed order."""
    return checks.sample_flagged_rows(_raw(spark, data_dir))


def check_sentinel_share(spark, data_dir):
    """Table-wide count and percentage of readings equal to the missing sentinel."""
    return checks.sentinel_share(_raw(spark, data_dir))


# -- transformation sanity checks --------------------------------------------

def top_missing_stations(spark, data_dir):
    """The 50 stored metric rows with the highest missing percentage."""
    return checks.top_missing_stations(read_table(spark, data_dir, "station_missing_metrics"))


def check_percentage_bounds(spark, data_dir):
    """Stored metric rows whose percentage lies outside 0 to 100."""
    return checks.percentage_bounds(read_table(spark, data_dir, "station_missing_metrics"))


def check_missing_le_total(spark, data_dir):
    """Stored metric rows claiming more missing readings than readings."""
    return checks.missing_le_total(read_table(spark, data_dir, "station_missing_metrics"))


def reconcile_station_counts(spark, data_dir):
    """Per-station recount from the raw table beside the stored counters."""
    return checks.reconcile_station_counts(_raw(spark, data_dir), read_table(spark, data_dir, "station_missing_metrics"))


def metrics_drift(spark, data_dir):
    """Stations whose stored counters differ from a full recount, or exist on one side only."""
    return checks.metrics_drift(_raw(spark, data_dir), read_table(spark, data_dir, "station_missing_metrics"))


def station_lookup(spark, data_dir):
    """The stored metrics of one station, matched exactly."""
    return checks.station_lookup(read_table(spark, data_dir, "station_missing_metrics"), LOOKUP_STATION)


# -- metrics over the raw table ---------------------------------------------

def full_recount_metrics(spark, data_dir):
    """Recount every station from the whole raw table and publish it as the metrics table."""
    lake = _lake(spark, data_dir, "full-recount")
    run_ms = int(time.time() * 1000)
    recount = metrics.full_recount(lake.read("precip_raw")).withColumn("last_updated_ts", F.lit(run_ms))
    cursor = lake.high_mark("precip_raw")
    version = lake.replace("station_missing_metrics", recount, {"operation": "recount", "cursor": cursor})
    incremental_job.write_cursor(lake, cursor, version.number)
    return lake.read("station_missing_metrics").drop("last_updated_ts")


def metrics_by_datatype(spark, data_dir):
    """Missing counters and percentage per station and reading type."""
    return metrics.by_datatype(_raw(spark, data_dir))


def daily_station_missing_share(spark, data_dir):
    """Missing share per station and UTC day of the reading."""
    return metrics.daily_missing_share(_raw(spark, data_dir))


def station_event_span(spark, data_dir):
    """Per station: readings, first and last reading time, distinct days covered."""
    return metrics.event_span(_raw(spark, data_dir))


def daily_precip_totals(spark, data_dir):
    """Daily precipitation per station from 15-minute readings, skipping missing values."""
    return metrics.daily_precip_totals(_raw(spark, data_dir))


def precip_rollup(spark, data_dir):
    """Precipitation by station and month, by station, and overall."""
    return metrics.precip_rollup(_raw(spark, data_dir))


def busiest_stations(spark, data_dir):
    """The twenty stations with the most raw rows and their share of the table."""
    return metrics.busiest_stations(_raw(spark, data_dir))


def ingest_day_summary(spark, data_dir):
    """Rows, stations, missing readings and event-time span per UTC ingestion day."""
    return metrics.ingest_day_summary(_raw(spark, data_dir))


def readings_outside_range(spark, data_dir):
    """Per station, readings before or after the requested date range."""
    return metrics.readings_outside_range(_raw(spark, data_dir), REQUESTED_START_MS, REQUESTED_END_MS)


def reading_grid_completeness(spark, data_dir):
    """Per station and day of 15-minute readings: grid points, off-grid rows, completeness."""
    return metrics.grid_completeness(_raw(spark, data_dir))


def ingestion_lag_by_station(spark, data_dir):
    """Per station: median, 95th percentile and maximum ingestion lag, and late rows."""
    return metrics.ingestion_lag(_raw(spark, data_dir))


def flag_token_counts(spark, data_dir):
    """Occurrences of each quality flag and the rows carrying it."""
    return flags.token_counts(_raw(spark, data_dir))


def flag_missing_association(spark, data_dir):
    """Per flag: rows carrying it, how many are missing, and the share."""
    return flags.missing_association(_raw(spark, data_dir))


def raw_column_profile(spark, data_dir):
    """NULL count and exact distinct count per raw column."""
    return profile.column_profile(_raw(spark, data_dir))


def source_key_drift(spark, data_dir):
    """Top-level keys seen in the stored source records and how many rows carry each."""
    return profile.source_key_drift(_raw(spark, data_dir))


def source_record_mismatch(spark, data_dir):
    """Rows whose stored station, datatype or value disagree with the kept payload."""
    return profile.source_record_mismatch(_raw(spark, data_dir))


def station_id_variants(spark, data_dir):
    """Station ids that differ only by case, spaces, invisible or compatibility characters."""
    return profile.station_id_variants(_raw(spark, data_dir))


def duplicate_readings(spark, data_dir):
    """Readings stored more than once, with copies and distinct loads."""
    return dedup.duplicate_readings(_raw(spark, data_dir))


def dedup_raw_readings(spark, data_dir):
    """Write the deduplicated readings table and return it, read back."""
    lake = _lake(spark, data_dir, "dedup")
    out = dedup.dedup_readings(lake.read("precip_raw"))
    lake.replace("deduplicated_readings", out)
    return lake.read("deduplicated_readings")


def dedup_missing_metrics(spark, data_dir):
    """Per-station missing metrics counting each distinct reading once."""
    return dedup.dedup_missing_metrics(_raw(spark, data_dir))


def outage_runs(spark, data_dir):
    """Maximal runs of consecutive missing reading times per station and reading type."""
    return timeseries.outage_runs(_raw(spark, data_dir))


def longest_reporting_gap(spark, data_dir):
    """Longest silence between consecutive reading times per station and reading type."""
    return timeseries.longest_gap(_raw(spark, data_dir))


def rolling_day_missing_share(spark, data_dir):
    """Missing share of each station's readings over the preceding 24 hours."""
    return timeseries.rolling_day_missing_share(_raw(spark, data_dir))


def storm_events(spark, data_dir):
    """Each station's storms: start, end, wet readings, total rain and peak."""
    ensure_utc(spark)
    return rainfall.storm_events(read_table(spark, data_dir, "live_readings"))


def peak_rainfall_by_duration(spark, data_dir):
    """Per station, the most rain within any 15 minutes, 1, 3, 6, 12 and 24 hours."""
    ensure_utc(spark)
    return rainfall.peak_rainfall(read_table(spark, data_dir, "live_readings"))


def fill_missing_rain(spark, data_dir):
    """Rain of every quarter of an hour, gaps filled from the same station's hourly totals."""
    ensure_utc(spark)
    return rainfall.fill_missing_rain(read_table(spark, data_dir, "live_readings"))


def approx_distinct_stations_per_day(spark, data_dir):
    """Estimated distinct stations per UTC day of readings."""
    return approx.distinct_stations_per_day(_raw(spark, data_dir))


def approx_value_quantiles(spark, data_dir):
    """Estimated median, 90th and 99th percentile of values per reading type."""
    return approx.value_quantiles(_raw(spark, data_dir))


def approx_heavy_stations(spark, data_dir):
    """Stations holding at least one percent of the rows, with their row counts."""
    return approx.heavy_stations(_raw(spark, data_dir))


# -- incremental metrics -----------------------------------------------------

def metrics_cursor(spark, data_dir):
    """The missing-metrics job's cursor: the last ingestion time it processed."""
    return increments.cursor_of(read_table(spark, data_dir, "job_watermarks"), METRICS_JOB)


def metrics_backlog(spark, data_dir):
    """Rows and stations waiting above the cursor, rows stuck at it, rows never counted."""
    return increments.backlog(_raw(spark, data_dir), read_table(spark, data_dir, "job_watermarks"))


def metrics_delta(spark, data_dir):
    """Per station the next incremental run touches: stored, added and updated counters."""
    return increments.metrics_delta(
        _raw(spark, data_dir),
        read_table(spark, data_dir, "station_missing_metrics"),
        read_table(spark, data_dir, "job_watermarks"),
    )


def metrics_as_of(spark, data_dir):
    """The metrics had the incremental job run with a chosen upper ingestion time."""
    out = increments.updated_metrics(
        _raw(spark, data_dir),
        read_table(spark, data_dir, "station_missing_metrics"),
        read_table(spark, data_dir, "job_watermarks"),
        run_ms=int(time.time() * 1000),
        hi=F.lit(METRICS_AS_OF_MS),
    )
    return out.drop("last_updated_ts")


def incremental_missing_metrics(spark, data_dir):
    """Run the incremental job once and return the published metrics table."""
    lake = _lake(spark, data_dir, "incremental")
    incremental_job.run_incremental(lake)
    return lake.read("station_missing_metrics")


def advance_cursor(spark, data_dir):
    """Move the job's cursor to the raw high mark and return the cursor table."""
    lake = _lake(spark, data_dir, "advance-cursor")
    hi = lake.high_mark("precip_raw")
    incremental_job.write_cursor(lake, int(hi))
    return lake.read("job_watermarks")


def replay_increments_hourly(spark, data_dir):
    """The incremental job replayed at every UTC hour after the cursor."""
    return increments.hourly_replay(
        _raw(spark, data_dir),
        read_table(spark, data_dir, "station_missing_metrics"),
        read_table(spark, data_dir, "job_watermarks"),
    )


# -- storage metadata and upkeep ----------------------------------------------

def _meta(spark, data_dir):
    return (
        read_table(spark, data_dir, "table_snapshots"),
        read_table(spark, data_dir, "snapshot_files"),
        read_table(spark, data_dir, "storage_files"),
    )


def expire_versions(spark, data_dir):
    """Drop expired versions from the history; return the ones dropped."""
    lake = _lake(spark, data_dir, "expire")
    return maintenance.expire_versions(lake, UPKEEP_AS_OF_MS)


def remove_orphan_files(spark, data_dir):
    """Remove old unreferenced files from the listing; return them."""
    lake = _lake(spark, data_dir, "orphans")
    return maintenance.remove_orphan_files(lake, UPKEEP_AS_OF_MS)


def compaction_candidates(spark, data_dir):
    """Per table: small live files worth rewriting and the files they would become."""
    return storage.compaction_candidates(*_meta(spark, data_dir))


def storage_usage_by_table(spark, data_dir):
    """Per table: all, live, referenced and orphaned files with bytes."""
    return storage.storage_usage(*_meta(spark, data_dir))


def snapshot_ancestry(spark, data_dir):
    """Each table's version chain from its current version through parent links."""
    return storage.ancestry(read_table(spark, data_dir, "table_snapshots"))


def snapshot_file_changes(spark, data_dir):
    """Per version: data files added and removed relative to its parent, and live."""
    snaps, files, _ = _meta(spark, data_dir)
    return storage.file_changes(snaps, files)


def expire_reclaimable_bytes(spark, data_dir):
    """Per table: files and bytes that expiring old versions would free."""
    return storage.reclaimable_bytes(*_meta(spark, data_dir), as_of_ms=UPKEEP_AS_OF_MS)


def maintain_raw_table(spark, data_dir):
    """Expire, remove orphans and compact for the raw table; one status row per step."""
    lake = _lake(spark, data_dir, "maintain")
    results = maintenance.maintain(lake, RAW_TABLE_NAME, "precip_raw", UPKEEP_AS_OF_MS)
    return maintenance.steps_frame(lake, results)


# -- API pages and ingestion --------------------------------------------------

def land_page_records(spark, data_dir):
    """One row per source record of every completed fetch run."""
    return page_ops.land_records(read_pages(spark, data_dir))


def page_offset_plan(spark, data_dir):
    """Page offsets of each fetch run planned from its first page's reported count."""
    return page_ops.offset_plan(read_pages(spark, data_dir))


def ingest_run_counts(spark, data_dir):
    """Per fetch run: completed, pages, records fetched, ingested and rejected."""
    return ingest_job.run_counts(read_pages(spark, data_dir))


def fetch_run_audit(spark, data_dir):
    """Per fetch run: attempts, failures, offsets, reported count, delivered records."""
    pages = read_pages(spark, data_dir)
    index = page_ops.page_index(pages)
    return page_ops.run_audit(pages, page_ops.delivered_records(pages, index), index)


def invalid_records(spark, data_dir):
    """Quarantine rejected records of completed runs with their reasons; return them."""
    from pluvio.operators.records import checked, invalid_rows

    lake = _lake(spark, data_dir, "quarantine")
    rejected = invalid_rows(checked(page_ops.land_records(read_pages(spark, data_dir))))
    lake.replace("quarantined_records", rejected)
    return lake.read("quarantined_records")


def ingest_precipitation(spark, data_dir):
    """Ingest the fetched pages into the raw table; return the rows appended."""
    lake = _lake(spark, data_dir, "ingest")
    report = ingest_job.ingest_pages(lake, read_pages(spark, data_dir))
    if report.appended_path is None:
        return spark.createDataFrame([], PRECIP_RAW)
    return spark.read.schema(PRECIP_RAW).parquet(report.appended_path)


def merge_new_readings(spark, data_dir):
    """Insert only readings the raw table does not hold yet; return the rows inserted."""
    from pluvio.plans.merge import merge_new_readings as merge

    lake = _lake(spark, data_dir, "merge")
    return merge(lake, read_pages(spark, data_dir))


def end_to_end_run(spark, data_dir):
    """Create, ingest, update metrics and cursor, maintain; return the metrics table."""
    from pluvio.plans.pipeline import run_all

    lake = _lake(spark, data_dir, "run")
    run_all(lake, read_pages(spark, data_dir), RAW_TABLE_NAME, UPKEEP_AS_OF_MS)
    return lake.read("station_missing_metrics")


def daily_lake_runs(spark, data_dir):
    """Run the whole job for each UTC day of fetch runs on one lake; return a row per day."""
    lake = _lake(spark, data_dir, "daily")
    daily.run_days(lake, read_pages(spark, data_dir))
    return lake.read("daily_runs")


def partition_raw_by_month(spark, data_dir):
    """Rewrite the raw table partitioned by year and month of the reading; return it, read back."""
    lake = _lake(spark, data_dir, "by-month")
    layout.partition_by_month(lake)
    return lake.read("precip_raw")


def merge_station_variants(spark, data_dir):
    """Put station ids that differ only in writing under one id; return the merged metrics."""
    return layout.merge_station_variants(_lake(spark, data_dir, "merge-stations"))


def reprocess_source_records(spark, data_dir):
    """Parse the stored source records again; return the rebuilt raw table with what became of each row."""
    return corrections.reprocess_source_records(_lake(spark, data_dir, "reprocess"))


def replace_refetched_dates(spark, data_dir):
    """Replace the stored readings of every fetched date by those of its latest fetch; return the raw table."""
    lake = _lake(spark, data_dir, "refetch")
    corrections.replace_refetched_dates(lake, read_pages(spark, data_dir))
    return lake.read("precip_raw")


def reading_history(spark, data_dir):
    """Store the history of reading values up to the last day of loads, then add that day; return the table."""
    lake = _lake(spark, data_dir, "history")
    readings = read_table(spark, data_dir, "live_readings")
    newest = readings.agg(F.max("ingestion_ts")).first()[0] or 0
    history.update_history(lake, readings.where(F.col("ingestion_ts") < newest - newest % DAY_MS))
    history.update_history(lake, readings)
    return lake.read("reading_history")


# -- streaming -----------------------------------------------------------------

def streaming_missing_metrics(spark, data_dir):
    """Keep the metrics current with a restartable stream over the raw rows; return them."""
    from pluvio.streaming.metrics import run_metrics_stream

    lake = _lake(spark, data_dir, "stream-metrics")
    return run_metrics_stream(lake, stream_path(data_dir, "precip_raw"))


def streaming_ingest_pages(spark, data_dir):
    """Ingest fetched pages as a stream; return the rows it appended to the raw table."""
    from pluvio.streaming.ingest import run_ingest_stream

    lake = _lake(spark, data_dir, "stream-ingest")
    return run_ingest_stream(lake, stream_path(data_dir, "api_pages"))


def streaming_hourly_station_counts(spark, data_dir):
    """Hourly per-station counts by event time, with whether late readings are still expected."""
    from pluvio.streaming.metrics import raw_stream
    from pluvio.streaming.windows import stream_hourly_counts

    lake = _lake(spark, data_dir, "stream-hourly")
    return stream_hourly_counts(lake, raw_stream(spark, stream_path(data_dir, "precip_raw")))


def streaming_outage_alerts(spark, data_dir):
    """Alerts from the raw-row stream for every series that shows a run of missing readings."""
    from pluvio.streaming.metrics import raw_stream
    from pluvio.streaming.windows import stream_outage_alerts

    lake = _lake(spark, data_dir, "stream-alerts")
    return stream_outage_alerts(lake, raw_stream(spark, stream_path(data_dir, "precip_raw")))


# -- learning --------------------------------------------------------------------

def missing_reading_classifier(spark, data_dir):
    """Train the missing-reading classifier; score every reading, marking the held-out split."""
    from pluvio.learning.models import missing_classifier

    _, predictions = missing_classifier(_raw(spark, data_dir))
    return predictions


def station_missingness_clusters(spark, data_dir):
    """Cluster stations by their hour-of-day and reading-type missing profiles."""
    from pluvio.learning.models import station_clusters

    return station_clusters(_raw(spark, data_dir))


def missing_share_forecast(spark, data_dir):
    """Forecast each station's missing share for the next day."""
    from pluvio.learning.models import next_day_forecast

    forecasts, _ = next_day_forecast(_raw(spark, data_dir))
    return forecasts
