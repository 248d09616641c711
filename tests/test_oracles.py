"""Every report with a DuckDB statement of its result is compared with it."""

import os

import pytest

from pluvio import queries as q
from pluvio.operators import checks, dedup, flags, increments, metrics, profile, rainfall, storage, timeseries
from pluvio.plans import history
from pluvio.sources import pages

from helpers import as_rows, duck

CASES = [
    (q.check_row_count, checks.ROW_COUNT_SQL),
    (q.check_required_fields, checks.REQUIRED_FIELDS_SQL),
    (q.check_event_time_range, checks.EVENT_TIME_RANGE_SQL),
    (q.sample_flagged_rows, checks.SAMPLE_FLAGGED_ROWS_SQL),
    (q.check_sentinel_share, checks.SENTINEL_SHARE_SQL),
    (q.top_missing_stations, checks.TOP_MISSING_STATIONS_SQL),
    (q.check_percentage_bounds, checks.PERCENTAGE_BOUNDS_SQL),
    (q.check_missing_le_total, checks.MISSING_LE_TOTAL_SQL),
    (q.reconcile_station_counts, checks.RECONCILE_STATION_COUNTS_SQL),
    (q.metrics_drift, checks.METRICS_DRIFT_SQL),
    (q.station_lookup, checks.STATION_LOOKUP_SQL),
    (q.full_recount_metrics, metrics.FULL_RECOUNT_SQL),
    (q.metrics_by_datatype, metrics.BY_DATATYPE_SQL),
    (q.daily_station_missing_share, metrics.DAILY_MISSING_SHARE_SQL),
    (q.station_event_span, metrics.EVENT_SPAN_SQL),
    (q.daily_precip_totals, metrics.DAILY_PRECIP_TOTALS_SQL),
    (q.precip_rollup, metrics.PRECIP_ROLLUP_SQL),
    (q.busiest_stations, metrics.BUSIEST_STATIONS_SQL),
    (q.ingest_day_summary, metrics.INGEST_DAY_SUMMARY_SQL),
    (q.readings_outside_range, metrics.READINGS_OUTSIDE_RANGE_SQL),
    (q.reading_grid_completeness, metrics.GRID_COMPLETENESS_SQL),
    (q.flag_token_counts, flags.TOKEN_COUNTS_SQL),
    (q.flag_missing_association, flags.MISSING_ASSOCIATION_SQL),
    (q.raw_column_profile, profile.COLUMN_PROFILE_SQL),
    (q.source_key_drift, profile.SOURCE_KEY_DRIFT_SQL),
    (q.source_record_mismatch, profile.SOURCE_RECORD_MISMATCH_SQL),
    (q.duplicate_readings, dedup.DUPLICATE_READINGS_SQL),
    (q.dedup_raw_readings, dedup.DEDUP_READINGS_SQL),
    (q.dedup_missing_metrics, dedup.DEDUP_MISSING_METRICS_SQL),
    (q.outage_runs, timeseries.OUTAGE_RUNS_SQL),
    (q.longest_reporting_gap, timeseries.LONGEST_GAP_SQL),
    (q.rolling_day_missing_share, timeseries.ROLLING_DAY_MISSING_SHARE_SQL),
    (q.storm_events, rainfall.STORM_EVENTS_SQL),
    (q.peak_rainfall_by_duration, rainfall.PEAK_RAINFALL_SQL),
    (q.fill_missing_rain, rainfall.FILLED_RAIN_SQL),
    (q.reading_history, history.READING_HISTORY_SQL),
    (q.metrics_cursor, increments.CURSOR_SQL),
    (q.metrics_backlog, increments.BACKLOG_SQL),
    (q.metrics_delta, increments.METRICS_DELTA_SQL),
    (q.metrics_as_of, increments.METRICS_AS_OF_SQL),
    (q.replay_increments_hourly, increments.HOURLY_REPLAY_SQL),
    (q.expire_versions, storage.EXPIRED_VERSIONS_SQL),
    (q.remove_orphan_files, storage.ORPHAN_FILES_SQL),
    (q.compaction_candidates, storage.COMPACTION_CANDIDATES_SQL),
    (q.storage_usage_by_table, storage.STORAGE_USAGE_SQL),
    (q.snapshot_ancestry, storage.ANCESTRY_SQL),
    (q.snapshot_file_changes, storage.FILE_CHANGES_SQL),
    (q.expire_reclaimable_bytes, storage.RECLAIMABLE_BYTES_SQL),
    (q.page_offset_plan, pages.OFFSET_PLAN_SQL),
    (q.fetch_run_audit, pages.RUN_AUDIT_SQL),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("fn,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_matches_sql(spark, data_root, folder, fn, sql):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = as_rows(fn(spark, path).collect())
    exp = as_rows(duck(path).execute(sql).fetchall())
    assert got == exp
