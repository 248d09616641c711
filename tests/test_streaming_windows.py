"""Event-time streams: the same results for one file, many files and any order, equal to batch computations."""

import os

import pytest
from pyspark.sql import functions as F

from pluvio import queries as q
from pluvio.operators.timeseries import outage_runs
from pluvio.plans.maintenance import compact_table
from pluvio.session import new_run_dir
from pluvio.sources.lake import Lake
from pluvio.sources.tables import read_table
from pluvio.streaming.metrics import raw_stream
from pluvio.streaming.windows import current_alerts, stream_hourly_counts, stream_outage_alerts

from helpers import as_rows, duck


@pytest.fixture(scope="module")
def shuffled(spark, data_root):
    """The raw table as a folder of five files, with rows in no order."""
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "precip_raw")
    folder = new_run_dir(spark, "folder")
    raw.repartition(5, F.rand(3)).write.parquet(f"{folder}/precip_raw.parquet")
    for name in ("station_missing_metrics", "job_watermarks"):
        read_table(spark, os.path.join(data_root, "sf0.001"), name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_hourly_counts_hold_every_reading(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = q.streaming_hourly_station_counts(spark, folder)
    expected = duck(folder).execute(
        "SELECT station_id, event_time_ms // 3600000 * 3600000 AS h, count(*), count_if(value = 99999), "
        "h + 7 * 3600000 <= (SELECT max(event_time_ms) FROM precip_raw WHERE station_id IS NOT NULL) "
        "FROM precip_raw WHERE station_id IS NOT NULL AND event_time_ms IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert as_rows(got.collect()) == as_rows(expected)


@pytest.mark.parametrize("stream", [stream_hourly_counts, stream_outage_alerts])
def test_batches_do_not_change_the_result(spark, data_root, shuffled, stream):
    whole = stream(Lake(spark, new_run_dir(spark, "one")), spark.readStream.schema(
        read_table(spark, shuffled, "precip_raw").schema).parquet(f"{shuffled}/precip_raw.parquet"))
    single = stream(Lake(spark, new_run_dir(spark, "each")), raw_stream(spark, f"{shuffled}/precip_raw.parquet", max_files=1))
    assert as_rows(whole.collect()) == as_rows(single.collect())


@pytest.mark.parametrize("name", ["streaming_missing_metrics", "streaming_hourly_station_counts", "streaming_outage_alerts"])
def test_a_folder_of_files_gives_what_one_file_gives(spark, data_root, shuffled, name):
    one, many = (getattr(q, name)(spark, d) for d in (os.path.join(data_root, "sf0.001"), shuffled))
    columns = [c for c in one.columns if c != "last_updated_ts"]
    assert one.count() > 0 and as_rows(one.select(columns).collect()) == as_rows(many.select(columns).collect())


def test_each_batch_raises_and_changes_its_alerts(spark, shuffled):
    lake = Lake(spark, new_run_dir(spark, "live"))
    stream_outage_alerts(lake, raw_stream(spark, f"{shuffled}/precip_raw.parquet", max_files=1))
    numbers, counts = [v.number for v in lake.versions("reading_times")], []
    for number in numbers:
        raised = as_rows(current_alerts(lake.read_version("outage_alerts", number)).collect())
        assert raised == as_rows(outage_runs(lake.read_version("reading_times", number), 4).collect())
        counts.append(len(raised))
    assert len(numbers) == 5 and any(counts[:-1]) and lake.read("outage_alerts").where("points = 0").count() > 0


def test_alerts_match_outage_runs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {(r.station_id, r.datatype, r.start_ms): (r.end_ms, r.points)
           for r in q.streaming_outage_alerts(spark, folder).collect()}
    raw = duck(folder).execute(
        "SELECT station_id, datatype, event_time_ms AS t, bool_and(coalesce(value = 99999, false)) AS m FROM precip_raw "
        "WHERE station_id IS NOT NULL AND datatype IS NOT NULL AND event_time_ms IS NOT NULL GROUP BY ALL"
    ).df()
    exp = {}
    for (sid, dt), g in raw.sort_values("t").groupby(["station_id", "datatype"]):
        start, n, last = None, 0, None
        for t, m in [*zip(g.t, g.m), (None, False)]:
            if m:
                start, n, last = (t if n == 0 else start), n + 1, t
            elif n:
                if n >= 4:
                    exp[(sid, dt, int(start))] = (int(last), n)
                n = 0
    assert got == exp


@pytest.mark.parametrize("stream,tables", [
    (stream_hourly_counts, ["hourly_parts"]), (stream_outage_alerts, ["reading_times", "outage_alerts"]),
])
def test_a_stream_goes_on_after_its_tables_are_compacted(spark, data_root, stream, tables):
    raw, landing = read_table(spark, os.path.join(data_root, "sf0.001"), "precip_raw"), new_run_dir(spark, "landing")
    lake, half = Lake(spark, new_run_dir(spark, "compacted")), F.pmod(F.hash("event_time_ms"), F.lit(4))
    for part in range(4):
        raw.where(half == part).coalesce(1).write.parquet(f"{landing}/part={part}")
        found = stream(lake, raw_stream(spark, landing))
        if part == 2:
            assert all(compact_table(lake, t) > 1 for t in tables)
    whole = stream(Lake(spark, new_run_dir(spark, "one")), raw_stream(spark, landing))
    assert as_rows(found.collect()) == as_rows(whole.collect())
