"""Paging rules checked against a direct Python walk over the same rows."""

import json
import os

from pluvio import queries as q
from pluvio.schemas import API_PAGES
from pluvio.sources import pages as P

from helpers import as_rows


def body(records, count=None, raw=None):
    if raw is not None:
        return raw
    doc = {"results": records}
    if count is not None:
        doc = {"metadata": {"resultset": {"offset": 1, "count": count, "limit": 3}}, **doc}
    return json.dumps(doc)


def rec(i):
    return {"station": f"S{i % 2}", "datatype": "PR15", "date": "2011-01-01T00:15:00", "value": i, "attributes": ""}


# Made-up fetch log: page size 3.  Run 1 completes on a short page after a
# retried offset and a truncated body; run 2 has a gap (an offset never
# answered); run 3 pages an exact multiple and ends on {}; run 4 only fails;
# run 5 logs one request twice and has rows past its stop.
ROWS = [
    (1, 1, 1, 3, 1, 500, None),
    (2, 1, 1, 3, 2, 200, body([rec(1), rec(2), rec(3)], count=5)),
    (3, 1, 4, 3, 1, 200, '{"results": [{"station": "S1"'),
    (4, 1, 4, 3, 2, 200, body([rec(4), "x"])),
    (5, 1, 4, 3, 3, 200, body([rec(99)])),
    (6, 2, 1, 3, 1, 200, body([rec(1), rec(2), rec(3)], count=9)),
    (7, 2, 7, 3, 1, 200, body([rec(7)])),
    (8, 3, 1, 3, 1, 200, body([rec(1), rec(2), rec(3)], count=3)),
    (9, 3, 4, 3, 1, 200, "{}"),
    (10, 4, 1, 3, 1, None, None),
    (11, 5, 1, 3, 1, 200, body([rec(5), {"station": ""}], count=2)),
    (11, 5, 1, 3, 1, 200, body([rec(5), {"station": ""}], count=2)),
    (12, 5, 4, 3, 1, 200, body([rec(6)])),
]


def pages_df(spark):
    data = [
        (fid, run, "PRCP_15MIN", "2011-01-01", "2011-01-31", off, lim, att, st, None, b)
        for fid, run, off, lim, att, st, b in ROWS
    ]
    return spark.createDataFrame(data, API_PAGES)


def is_object(text):
    if text is None:
        return False
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def brute_walk():
    seen = {}
    for r in ROWS:
        seen[r[0]] = r
    runs = sorted({r[1] for r in ROWS})
    out = {}
    for run in runs:
        rows = [r for r in seen.values() if r[1] == run]
        usable = {}
        for fid, _, off, lim, att, st, b in sorted(rows, key=lambda r: r[4]):
            if st == 200 and is_object(b) and off not in usable:
                usable[off] = (lim, json.loads(b).get("results") or [])
        if 1 not in usable:
            out[run] = (False, 0, [])
            continue
        L = usable[1][0]
        off, pages, recs = 1, 0, []
        while True:
            if off not in usable:
                out[run] = (False, pages, [])
                break
            res = usable[off][1]
            pages += 1
            recs += [(run, off, i, x) for i, x in enumerate(res)]
            if len(res) < L:
                out[run] = (True, pages, recs)
                break
            off += L
    return out


def test_land_records(spark):
    got = P.land_records(pages_df(spark)).collect()
    exp = [r for done, _, recs in brute_walk().values() if done for r in recs]
    assert sorted((r.run_id, r.req_offset, r.position, json.loads(r.record)) for r in got) == sorted(
        exp, key=lambda r: (r[0], r[1], r[2])
    )


def test_walks(spark):
    got = {r.run_id: (r.completed, r.pages) for r in P.run_walks(pages_df(spark)).collect()}
    assert got == {run: (done, pages) for run, (done, pages, _) in brute_walk().items()}


def test_offset_plan(spark):
    got = sorted(tuple(r) for r in P.offset_plan(pages_df(spark)).collect())
    # count 5 -> 2 pages; 9 -> 3 exact multiple + 1; 3 -> 1 + 1; 2 -> 1; run 4 has no first page.
    assert got == [(1, 1), (1, 4), (2, 1), (2, 4), (2, 7), (2, 10), (3, 1), (3, 4), (5, 1)]


def test_run_counts(spark):
    from pluvio.plans.ingest import run_counts

    got = {r.run_id: (r.completed, r.pages, r.fetched, r.ingested, r.invalid) for r in run_counts(pages_df(spark)).collect()}
    assert got == {
        1: (True, 2, 5, 4, 1),
        2: (False, 1, 0, 0, 0),
        3: (True, 2, 3, 3, 0),
        4: (False, 0, 0, 0, 0),
        5: (True, 1, 2, 1, 1),
    }


def test_audit(spark):
    pages = pages_df(spark)
    delivered = P.land_records(pages).groupBy("run_id").count().withColumnRenamed("count", "delivered")
    got = {r.run_id: tuple(r)[1:] for r in P.run_audit(pages, delivered).collect()}
    assert got[1] == (5, 2, 2, 5, 5, True)
    assert got[2] == (2, 0, 2, 9, 0, False)
    assert got[4] == (1, 1, 1, None, 0, False)
    assert got[5] == (2, 0, 2, 2, 2, True)


def test_invalid_reasons(spark):
    from pluvio.operators.records import checked, invalid_rows

    got = {(r.run_id, r.req_offset, r.position): r.reasons for r in invalid_rows(checked(P.land_records(pages_df(spark)))).collect()}
    assert got == {
        (1, 4, 1): ["not_object"],
        (5, 1, 1): ["datatype", "date", "station", "value"],
    }


def test_sample_pages_land(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    recs = q.land_page_records(spark, path)
    assert as_rows(recs.select("run_id").distinct().collect()) == as_rows(
        q.ingest_run_counts(spark, path).where("completed").select("run_id").collect()
    )
