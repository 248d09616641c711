"""Reports without a SQL statement, checked against direct Python versions."""

import json
import os
import unicodedata

import pandas as pd
import pytest

from pluvio import queries as q
from pluvio.operators import increments

from helpers import as_rows, duck


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def raw_pd(folder):
    return duck(folder).execute("SELECT * FROM precip_raw").df()


def _fold(s):
    s = unicodedata.normalize("NFKC", s)
    s = "".join(ch for ch in s if unicodedata.category(ch) != "Cf")
    return s.strip().upper()


def test_station_id_variants(spark, folder, raw_pd):
    ids = raw_pd["station_id"].dropna()
    counts = ids.value_counts()
    groups = {}
    for sid in counts.index:
        groups.setdefault(_fold(sid), []).append(sid)
    exp = [(c, sid, int(counts[sid])) for c, members in groups.items() if len(members) >= 2 for sid in members]
    assert as_rows(q.station_id_variants(spark, folder).collect()) == as_rows(exp)


def _json_int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, float):
        return int(v) if v.is_integer() and -(2**63) <= v < 2**63 else None
    if isinstance(v, str):
        body = v[1:] if v[:1] in "+-" else v
        if body and body.isascii() and body.isdigit():
            n = int(v)
            return n if -(2**63) <= n < 2**63 else None
    return None


def _same_text(doc, key, col):
    if key not in doc:
        return False
    v = doc[key]
    if v is None:
        return col is None
    return isinstance(v, str) and col is not None and v == col


def test_source_record_mismatch(spark, folder, raw_pd):
    unparsable = st = dt = val = 0
    for r in raw_pd.itertuples():
        try:
            doc = json.loads(r.source_record) if r.source_record is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            unparsable += 1
            continue
        st += not _same_text(doc, "station", r.station_id)
        dt += not _same_text(doc, "datatype", r.datatype)
        read = _json_int(doc.get("value"))
        stored = None if pd.isna(r.value) else int(r.value)
        val += read != stored
    got = q.source_record_mismatch(spark, folder).first()
    assert tuple(got) == (len(raw_pd), unparsable, st, dt, val)


def test_approx_estimates_within_bounds(spark, folder, raw_pd):
    rows = raw_pd.dropna(subset=["station_id", "event_time_ms"])
    exact = rows.assign(day=pd.to_datetime(rows.event_time_ms, unit="ms").dt.date).groupby("day").station_id.nunique()
    got = {r.event_day: r.stations_estimate for r in q.approx_distinct_stations_per_day(spark, folder).collect()}
    assert set(got) == set(exact.index)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact.index)

    vals = raw_pd.dropna(subset=["datatype", "value"])
    vals = vals[vals.value != 99999]
    for r in q.approx_value_quantiles(spark, folder).collect():
        xs = vals[vals.datatype == r.datatype].value.astype("int64")
        n = len(xs)
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (xs < v).sum() <= (qq + 0.01) * n and (xs <= v).sum() >= (qq - 0.01) * n

    with_station = raw_pd.dropna(subset=["station_id"])
    n = len(with_station)
    counts = with_station.station_id.value_counts()
    got = {r.station_id: r.rows_estimate for r in q.approx_heavy_stations(spark, folder).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.005 * n and abs(got[s] - counts[s]) <= 0.01 * counts[s] for s in got)


def test_incremental_matches_sql(spark, folder):
    got = q.incremental_missing_metrics(spark, folder).drop("last_updated_ts").collect()
    assert as_rows(got) == as_rows(duck(folder).execute(increments.INCREMENTAL_METRICS_SQL).fetchall())


def test_advance_cursor(spark, folder, raw_pd):
    got = as_rows((r.job_name, r.last_processed_ingestion_ts) for r in q.advance_cursor(spark, folder).collect())
    marks = duck(folder).execute("SELECT job_name, last_processed_ingestion_ts FROM job_watermarks").fetchall()
    hi = int(raw_pd.ingestion_ts.max())
    exp = [m for m in marks if m[0] != "station_missing_metrics"] + [("station_missing_metrics", hi)]
    assert got == as_rows(exp)


def test_hourly_replay(spark, folder, raw_pd):
    marks = duck(folder).execute("SELECT * FROM job_watermarks").df()
    mine = marks[marks.job_name == "station_missing_metrics"].last_processed_ingestion_ts.dropna()
    lo = int(mine.max()) if len(mine) else 0
    stored = set(duck(folder).execute("SELECT station_id FROM station_missing_metrics").df().station_id)
    ts = raw_pd.ingestion_ts.dropna().astype("int64")
    H = 3_600_000
    b, cursor, out, known = (lo // H + 1) * H, lo, [], set(stored)
    while b <= (int(ts.max()) // H + 1) * H:
        below = ts[ts < b]
        hi = int(below.max()) if len(below) else cursor
        sel = raw_pd[(raw_pd.ingestion_ts > cursor) & (raw_pd.ingestion_ts <= hi) & raw_pd.station_id.notna()]
        if len(sel):
            known |= set(sel.station_id)
            out.append((b, cursor, hi, len(sel), sel.station_id.nunique(), len(known)))
        cursor = hi
        b += H
    got = q.replay_increments_hourly(spark, folder).collect()
    assert as_rows(got) == as_rows(out)
    # The runs together count exactly what one catch-up run counts.
    catch_up = raw_pd[(raw_pd.ingestion_ts > lo) & raw_pd.station_id.notna()]
    assert sum(r.rows for r in got) == len(catch_up)


def test_ingestion_lag(spark, folder, raw_pd):
    rows = raw_pd.dropna(subset=["station_id", "event_time_ms", "ingestion_ts"])
    lag = (rows.ingestion_ts - rows.event_time_ms) / 3_600_000.0
    rows = rows.assign(lag=lag)
    got = {r.station_id: r for r in q.ingestion_lag_by_station(spark, folder).collect()}
    assert set(got) == set(rows.station_id)
    for sid, g in rows.groupby("station_id"):
        r = got[sid]
        assert r.readings == len(g)
        assert abs(r.max_lag_hours - g.lag.max()) < 1e-6
        assert r.late_rows == int((g.lag * 3_600_000 > 30 * 86_400_000).sum())
        for qq, v in ((0.5, r.median_lag_hours), (0.95, r.p95_lag_hours)):
            n = len(g)
            assert (g.lag < v).sum() <= (qq + 0.01) * n + 1 and (g.lag <= v).sum() >= (qq - 0.01) * n - 1
