"""The incremental metrics job: runs, resume after a stop, and equality with a recount."""

from pyspark.sql import functions as F

from pluvio.operators.metrics import full_recount
from pluvio.plans.incremental import read_cursor, run_incremental
from pluvio.schemas import PRECIP_RAW
from pluvio.session import new_run_dir
from pluvio.sources.lake import Lake


def raw_rows(spark, rows):
    data = [(s, "PR15", v, 0, [], None, ts) for s, v, ts in rows]
    return spark.createDataFrame(data, PRECIP_RAW)


def metrics(lake):
    return {
        r.station_id: (r.missing_observations, r.total_observations, r.last_updated_ts)
        for r in lake.read("station_missing_metrics").collect()
    }


def test_runs_follow_the_cursor(spark):
    lake = Lake(spark, new_run_dir(spark, "inc-test"))
    assert run_incremental(lake, run_ms=1).published is False
    assert metrics(lake) == {} and read_cursor(lake) == 0

    lake.append("precip_raw", raw_rows(spark, [("A", 1, 100), ("A", 99999, 100), ("B", 5, 100)]))
    run_incremental(lake, run_ms=10)
    assert metrics(lake) == {"A": (1, 2, 10), "B": (0, 1, 10)} and read_cursor(lake) == 100

    lake.append("precip_raw", raw_rows(spark, [("A", 2, 200), ("C", 99999, 200)]))
    run_incremental(lake, run_ms=20)
    assert metrics(lake) == {"A": (1, 3, 20), "B": (0, 1, 10), "C": (1, 1, 20)} and read_cursor(lake) == 200

    before = metrics(lake)
    run_incremental(lake, run_ms=30)
    assert metrics(lake) == before and read_cursor(lake) == 200

    # A row stamped exactly at the cursor is never counted.
    lake.append("precip_raw", raw_rows(spark, [("B", 99999, 200)]))
    run_incremental(lake, run_ms=40)
    assert metrics(lake) == before and read_cursor(lake) == 200


def test_only_cursor_moves_without_stations(spark):
    lake = Lake(spark, new_run_dir(spark, "inc-test"))
    lake.append("precip_raw", raw_rows(spark, [(None, 1, 100)]))
    run_incremental(lake, run_ms=5)
    assert metrics(lake) == {} and read_cursor(lake) == 100


def test_resume_after_stop_does_not_double_count(spark):
    lake = Lake(spark, new_run_dir(spark, "inc-test"))
    lake.append("precip_raw", raw_rows(spark, [("A", 99999, 100), ("A", 1, 100)]))
    run_incremental(lake, run_ms=1, stop_after_metrics=True)
    assert read_cursor(lake) == 0  # stopped before the cursor write
    run_incremental(lake, run_ms=2)
    assert metrics(lake) == {"A": (1, 2, 1)} and read_cursor(lake) == 100


def test_increments_equal_recount(spark, data_root):
    raw = spark.read.schema(PRECIP_RAW).parquet(f"{data_root}/sf0.001/precip_raw.parquet")
    loads = sorted(r[0] for r in raw.where("ingestion_ts IS NOT NULL").select("ingestion_ts").distinct().collect())
    lake = Lake(spark, new_run_dir(spark, "inc-test"))
    cuts = [loads[len(loads) // 3], loads[2 * len(loads) // 3], loads[-1]]
    lo = None
    for hi in cuts:
        part = raw.where((F.col("ingestion_ts") <= hi) if lo is None else ((F.col("ingestion_ts") > lo) & (F.col("ingestion_ts") <= hi)))
        lake.append("precip_raw", part)
        run_incremental(lake, run_ms=hi)
        lo = hi
    got = {r.station_id: (r.total_observations, r.missing_observations) for r in lake.read("station_missing_metrics").collect()}
    exp = {
        r.station_id: (r.total_observations, r.missing_observations)
        for r in full_recount(raw.where("ingestion_ts IS NOT NULL")).collect()
    }
    assert got == exp
