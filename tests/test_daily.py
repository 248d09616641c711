"""The daily job on one lasting lake: runs again, stops and goes on without counting anything twice."""

import os

import pytest
from pyspark.sql import functions as F

from pluvio import queries as q
from pluvio.plans import daily, incremental, maintenance
from pluvio.session import new_run_dir
from pluvio.sources.lake import Lake
from pluvio.sources.tables import read_pages

from helpers import as_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def finished(spark, folder):
    """A lake after all days, on which the first day had stopped twice before."""
    lake, pages = Lake(spark, new_run_dir(spark, "daily-test"), folder), read_pages(spark, folder)
    for module, name in ((incremental, "run_incremental"), (maintenance, "record_storage")):
        with pytest.MonkeyPatch.context() as patch:

            def stop(*_, **__):
                raise RuntimeError("made-up failure")

            patch.setattr(module, name, stop)
            with pytest.raises(RuntimeError):
                daily.run_days(lake, pages)
            assert lake.read("daily_runs").count() == (module is maintenance)
            assert lake.current("storage_files") is None
    daily.run_days(lake, pages)
    return lake


def test_days_add_up_to_the_fetch_runs(spark, folder, finished):
    runs = q.ingest_run_counts(spark, folder).join(
        read_pages(spark, folder).groupBy("run_id").agg(F.to_date(F.max("fetched_at")).alias("run_day")), "run_id"
    )
    expected = runs.groupBy("run_day").agg(
        F.count_if("completed"), F.count_if(~F.col("completed")), F.sum("ingested"), F.sum("invalid")
    )
    days = finished.read("daily_runs").orderBy("run_day").collect()
    assert as_rows(d[:5] for d in days) == as_rows(expected.collect())
    rows = q.check_row_count(spark, folder).first()[0]
    for d in days:
        rows += d.ingested
        assert d.raw_rows == rows
    assert finished.read("precip_raw").count() == rows


def test_metrics_equal_one_run_over_everything(spark, folder, finished):
    once = q.end_to_end_run(spark, folder).drop("last_updated_ts").collect()
    assert as_rows(finished.read("station_missing_metrics").drop("last_updated_ts").collect()) == as_rows(once)
    stored = q.check_row_count(spark, folder).first()[0]
    backlog = q.metrics_backlog(spark, folder).first().pending_rows
    counted = finished.read("daily_runs").agg(F.sum("counted_rows")).first()[0]
    ingested = finished.read("precip_raw").count() - stored
    assert ingested <= counted <= ingested + backlog


def test_running_again_changes_nothing(spark, folder, finished):
    tables = ("precip_raw", "station_missing_metrics", "job_watermarks", "daily_runs", "ingested_runs")
    before = [as_rows(finished.read(t).collect()) for t in tables]
    assert daily.run_days(finished, read_pages(spark, folder)) != []  # the failed run's day
    assert [as_rows(finished.read(t).collect()) for t in tables] == before


def test_upkeep_knows_the_lake(spark, finished):
    live = {path for path, _ in finished.data_files("precip_raw") if path.startswith(finished.root) or finished.root in path}
    listed = {r.file_path for r in finished.read("storage_files").collect()}
    assert live and live <= listed
    numbers = finished.read("table_snapshots").groupBy("table_name").count().collect()
    assert {r.table_name: r["count"] for r in numbers}["ingested_runs"] == len(finished.versions("ingested_runs"))
