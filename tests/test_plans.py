"""Physical-plan properties that matter at scale: pushdown, pruning, no pair explosions."""

import os
import re

import pytest
from pyspark.sql import functions as F

from pluvio import queries as q
from pluvio.operators.increments import increment_counts
from pluvio.sources.pages import page_metadata
from pluvio.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_increment_scan_pushes_bounds_and_prunes(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "precip_raw")
    p = plan(increment_counts(raw, F.lit(10), F.lit(20)))
    assert "GreaterThan(ingestion_ts,10)" in p and "LessThanOrEqual(ingestion_ts,20)" in p
    assert re.search(r"ReadSchema: struct<station_id:string,value:bigint,ingestion_ts:bigint>", p)
    assert p.count("Exchange") == 1


@pytest.mark.parametrize(
    "fn,columns",
    [
        (q.check_required_fields, {"station_id", "datatype", "event_time_ms", "ingestion_ts"}),
        (q.metrics_by_datatype, {"station_id", "datatype", "value"}),
        (q.daily_precip_totals, {"station_id", "datatype", "value", "event_time_ms"}),
        (q.flag_token_counts, {"attributes"}),
        (q.rolling_day_missing_share, {"station_id", "value", "event_time_ms"}),
    ],
)
def test_raw_reports_read_only_their_columns(spark, data_root, fn, columns):
    p = plan(fn(spark, os.path.join(data_root, "sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*(?:<[^>]*>)?[^>]*)>", p)
    assert schemas
    for s in schemas:
        read = {c.split(":")[0] for c in re.split(r",(?![^<]*>)", s)}
        assert read <= columns


LAZY = [q.check_row_count, q.reconcile_station_counts, q.metrics_drift, q.busiest_stations, q.approx_heavy_stations,
        q.outage_runs, q.longest_reporting_gap, q.rolling_day_missing_share, q.duplicate_readings,
        q.dedup_missing_metrics, q.metrics_delta, q.metrics_as_of, q.replay_increments_hourly,
        q.compaction_candidates, q.storage_usage_by_table, q.snapshot_file_changes, q.expire_reclaimable_bytes,
        q.station_id_variants, q.flag_missing_association, q.raw_column_profile]


@pytest.mark.parametrize("fn", LAZY, ids=[f.__name__ for f in LAZY])
def test_no_pair_explosion(spark, data_root, fn):
    p = plan(fn(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_json_texts_are_parsed_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for df in (q.source_record_mismatch(spark, folder), page_metadata(read_table(spark, folder, "api_pages"))):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
