"""Checks must be able to fail: damaged and empty inputs."""

import os

from pluvio.operators import checks
from pluvio.plans.ingest import ingest_pages
from pluvio.schemas import PRECIP_RAW, STATION_METRICS
from pluvio.session import new_run_dir
from pluvio.sources.lake import Lake
from pluvio.sources.tables import read_pages


def test_damaged_metrics(spark):
    # Made-up damaged counters: more missing than total, a negative and a 0/0 row.
    rows = [("a", 10, 11, 110.0, 1), ("b", 10, 1, -1.0, 1), ("c", 10, 10, 100.0, 1), ("d", 0, 0, 0.0, 1),
            ("e", 5, 1, None, 1)]
    m = spark.createDataFrame(rows, STATION_METRICS)
    assert checks.percentage_bounds(m).first().out_of_bounds == 2
    assert checks.missing_le_total(m).first().invalid_rows == 1


def test_empty_raw_table(spark):
    raw = spark.createDataFrame([], PRECIP_RAW)
    assert tuple(checks.required_fields(raw).first()) == (None, None, None, None)
    assert tuple(checks.sentinel_share(raw).first()) == (None, 0, None)
    assert checks.row_count(raw).first().row_count == 0
    assert tuple(checks.event_time_range(raw).first()) == (None, None)


def test_damaged_raw_rows(spark):
    # Made-up raw rows with a missing station, an empty datatype and no times.
    rows = [(None, "PR15", 1, 1, [], None, 1), ("A", "", 99999, None, ["x"], None, None), ("B", "PR15", None, 5, None, None, 2)]
    raw = spark.createDataFrame(rows, PRECIP_RAW)
    assert tuple(checks.required_fields(raw).first()) == (1, 1, 1, 1)
    assert tuple(checks.sentinel_share(raw).first()) == (1, 3, 100 / 3)


def test_valid_plus_invalid_equals_fetched(spark, data_root):
    lake = Lake(spark, new_run_dir(spark, "ingest-test"), base_dir=os.path.join(data_root, "sf0.001"))
    report = ingest_pages(lake, read_pages(spark, os.path.join(data_root, "sf0.001")))
    assert report.ingested + report.invalid == report.fetched
    assert lake.read("quarantined_records").count() == report.invalid
    assert lake.read("precip_raw").where(f"ingestion_ts = {report.ingestion_ts}").count() == report.ingested
    per_run = {r.run_id: (r.fetched, r.ingested, r.invalid) for r in report.per_run.collect()}
    from pluvio.plans.ingest import run_counts

    expected = {r.run_id: (r.fetched, r.ingested, r.invalid)
                for r in run_counts(read_pages(spark, os.path.join(data_root, "sf0.001"))).collect() if r.fetched}
    assert per_run == expected
