"""The cursor stays where it was put, by hand or by a recount."""

import os

from pluvio import queries as q
from pluvio.plans.incremental import read_cursor, run_incremental, write_cursor
from pluvio.schemas import PRECIP_RAW
from pluvio.session import new_run_dir
from pluvio.sources.lake import Lake


def _rows(spark, *stamps):
    return spark.createDataFrame([("S:1", "PR15", 5, 0, [], "{}", t) for t in stamps], PRECIP_RAW)


def test_an_advanced_cursor_is_kept(spark, data_root):
    lake = Lake(spark, new_run_dir(spark, "cursor"), os.path.join(data_root, "odd"))
    lake.replace("precip_raw", _rows(spark, 10**15))
    run_incremental(lake)
    lake.append("precip_raw", _rows(spark, 10**15 + 1, 10**15 + 2))
    write_cursor(lake, 10**15 + 1)
    before = lake.read("station_missing_metrics").where("station_id = 'S:1'").first().total_observations
    run_incremental(lake)
    assert lake.read("station_missing_metrics").where("station_id = 'S:1'").first().total_observations == before + 1
    assert read_cursor(lake) == 10**15 + 2


def test_a_recount_is_not_counted_again(spark, data_root, monkeypatch):
    lake = Lake(spark, new_run_dir(spark, "recount"), os.path.join(data_root, "sf0.001"))
    monkeypatch.setattr(q, "_lake", lambda *_: lake)
    recount = {r.station_id: r.total_observations for r in q.full_recount_metrics(spark, "").collect()}
    assert not run_incremental(lake).published
    assert recount == {r.station_id: r.total_observations for r in lake.read("station_missing_metrics").collect()}
