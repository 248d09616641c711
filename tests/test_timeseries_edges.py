"""Time-series operators across day boundaries, against their SQL statements."""

import duckdb
import pytest

from pluvio.operators import timeseries
from pluvio.schemas import PRECIP_RAW
from pluvio.session import new_run_dir

from helpers import as_rows

DAY = 86_400_000
Q = 900_000
M = 99999


def made_up_rows():
    """Invented readings: one hot station over several days, plus a quiet one."""
    rows = []
    t0 = 10 * DAY
    # Outage spanning midnight: last two points of day 10 and first three of day 11 missing.
    for k in range(-4, 6):
        t = t0 + DAY + k * Q
        rows.append(("HOT", "PR15", M if -2 <= k <= 2 else 1, t))
    # A repeated point where one copy is missing and one is not: the point is not missing.
    rows += [("HOT", "PR15", M, t0 + DAY + 10 * Q), ("HOT", "PR15", 0, t0 + DAY + 10 * Q)]
    # Several empty days, then a run that starts a new day and a NULL value (not missing).
    t1 = t0 + 5 * DAY
    rows += [("HOT", "PR15", M, t1 + k * Q) for k in range(3)] + [("HOT", "PR15", None, t1 + 3 * Q)]
    rows += [("HOT", "PRACC", M, t0 + k * DAY) for k in range(4)]
    rows += [("QUIET", "PR15", 5, t0 + 3 * Q), ("QUIET", "PR15", M, t0 + 7 * DAY)]
    return [(s, d, v, t, [], None, 1) for s, d, v, t in rows]


@pytest.fixture(scope="module")
def table(spark):
    path = new_run_dir(spark, "ts-edges") + "/precip_raw.parquet"
    spark.createDataFrame(made_up_rows(), PRECIP_RAW).write.parquet(path)
    return path


@pytest.mark.parametrize(
    "fn,sql",
    [
        (timeseries.outage_runs, timeseries.OUTAGE_RUNS_SQL),
        (timeseries.longest_gap, timeseries.LONGEST_GAP_SQL),
        (timeseries.rolling_day_missing_share, timeseries.ROLLING_DAY_MISSING_SHARE_SQL),
    ],
)
def test_matches_sql(spark, table, fn, sql):
    got = as_rows(fn(spark.read.schema(PRECIP_RAW).parquet(table)).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW precip_raw AS SELECT * FROM read_parquet('{table}/*.parquet')")
    assert got == as_rows(con.execute(sql).fetchall())


def test_outage_across_midnight(spark, table):
    runs = {(r.station_id, r.datatype, r.points) for r in timeseries.outage_runs(spark.read.parquet(table)).collect()}
    assert ("HOT", "PR15", 5) in runs and ("HOT", "PRACC", 4) in runs and ("HOT", "PR15", 3) in runs
