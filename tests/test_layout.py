"""Partitioning the raw table by month, and merging station ids that differ in writing."""

import os
import unicodedata
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from pluvio.plans import layout, maintenance
from pluvio.plans.incremental import read_cursor, run_incremental
from pluvio.schemas import DAY_MS, JOB_WATERMARKS, PRECIP_RAW
from pluvio.session import new_run_dir
from pluvio.sources.lake import Lake
from pluvio.sources.tables import read_table

from helpers import as_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


#: Readings around month ends and before 1970, with repeats, nulls and empty strings.
ODD = [
    ("A", "PR15", 1, t, ["b", "a"], "{}", 5) for t in (-1, 0, -DAY_MS * 31, -DAY_MS * 31 - 1, 31 * DAY_MS, 31 * DAY_MS - 1, None)
] + [(None, "", None, None, None, None, None), ("", None, 1, -1, [], "", 5), ("A", "PR15", 1, -1, ["b", "a"], "{}", 5)]


def with_month(rows):
    def month(t):
        at = t is not None and datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=t)
        return (at.year, at.month) if at else (None, None)

    return as_rows((*r, *month(r[3])) for r in rows)


def test_partitioning_keeps_every_row_and_later_writes_keep_it(spark, folder):
    lake = Lake(spark, new_run_dir(spark, "month-test"), folder)
    given = [tuple(r) for r in read_table(spark, folder, "precip_raw").collect()]
    layout.partition_by_month(lake)
    assert as_rows(lake.read("precip_raw").collect()) == with_month(given)
    for part in (ODD[:5], ODD[5:]):
        lake.append("precip_raw", spark.createDataFrame(part, PRECIP_RAW))
    assert as_rows(lake.read("precip_raw").collect()) == with_month(given + ODD)
    version = lake.current("precip_raw").number
    layout.partition_by_month(lake)
    assert lake.current("precip_raw").number == version
    files = len(lake.data_files("precip_raw"))
    assert maintenance.compact_table(lake, "precip_raw") > 1 and len(lake.data_files("precip_raw")) < files
    assert as_rows(lake.read("precip_raw").collect()) == with_month(given + ODD)


def test_a_month_filter_reads_one_month(spark, folder):
    lake = Lake(spark, new_run_dir(spark, "month-test"), folder)
    layout.partition_by_month(lake)
    month = lake.read("precip_raw").where("event_year = 2011 AND event_month = 2")
    plan = month._jdf.queryExecution().executedPlan()
    filters = next(line for line in plan.toString().splitlines() if "PartitionFilters" in line)
    assert "event_year" in filters.split("PartitionFilters")[1].split("PushedFilters")[0]
    read = {r[0].split("/")[-3:-1][0] + r[0].split("/")[-2] for r in month.select(F.input_file_name()).distinct().collect()}
    assert read == {"event_year=2011event_month=2"}


def folded(name):
    name = unicodedata.normalize("NFKC", name)
    return "".join(c for c in name if unicodedata.category(c) != "Cf").strip().upper()


@pytest.mark.parametrize("stopped", [False, True])
def test_merged_stations_keep_their_sums(spark, folder, stopped):
    lake = Lake(spark, new_run_dir(spark, "merge-test"), folder)
    lake.append("job_watermarks", spark.createDataFrame([("other job", 7, 7), ("other job", None, 8)], JOB_WATERMARKS))
    extra = [("rgn:0000017 ", "PR15", 99999, 1, [], "{}", 9), ("ＲＧＮ：0000017", "PR15", 1, 1, [], "{}", 9), (None, "", 1, 1, [], "", 9)]
    lake.append("precip_raw", spark.createDataFrame(extra, PRECIP_RAW))
    run_incremental(lake)
    raw, metrics = lake.read("precip_raw").collect(), lake.read("station_missing_metrics").collect()
    if stopped:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(layout, "missing_percentage", None)  # fails after the raw table is written
            with pytest.raises(TypeError):
                layout.merge_station_variants(lake)
    found = layout.merge_station_variants(lake).collect()
    groups = {}
    for m in metrics:
        groups.setdefault(folded(m.station_id), []).append(m)
    sums = [(s, len(g), sum(m.total_observations for m in g), sum(m.missing_observations for m in g)) for s, g in groups.items()]
    assert as_rows(r[:4] for r in found) == as_rows(sums)
    for r in found:
        assert r.missing_percentage == (r.missing_observations * 100 / r.total_observations if r.total_observations else 0.0)
    assert as_rows(lake.read("station_missing_metrics").drop("last_updated_ts").collect()) == as_rows((r[0], *r[2:5]) for r in found)
    renamed = [(None if r.station_id is None else folded(r.station_id), *r[1:]) for r in raw]
    assert as_rows(lake.read("precip_raw").collect()) == as_rows(renamed)
    others = lake.read("job_watermarks").where("job_name = 'other job'").collect()
    assert as_rows(others) == as_rows([("other job", 7, 7), ("other job", None, 8)])
    assert read_cursor(lake) == lake.high_mark("precip_raw") and not run_incremental(lake).published
