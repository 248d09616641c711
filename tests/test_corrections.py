"""Replacing dates that were fetched again, and parsing stored source records again."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from pluvio.plans import corrections, layout
from pluvio.schemas import API_PAGES, DAY_MS, PRECIP_RAW
from pluvio.session import new_run_dir
from pluvio.sources.lake import Lake

from helpers import as_rows

DAY0 = 14_975  # 2011-01-01 in days since 1970


def record(day, value, **other):
    at = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(days=DAY0 + day)
    return {"station": "S", "datatype": "PR15", "date": f"{at:%Y-%m-%dT%H:%M:%S}", "value": value, "attributes": " a,,b"} | other


def page(run, start, end, fetched, records, status=200):
    body = json.dumps({"results": records})
    return (run, run, "PRCP_15MIN", start, end, 1, 50, 1, status, datetime(2026, 1, fetched), body)


# Made-up runs: 2 was fetched after 1 and 3; 4 failed; 5 holds no valid record; 6 names no real dates.
PAGES = [
    page(1, "2011-01-01", "2011-01-03", 1, [record(0, 10), record(1, 11), record(2, 12), record(2, 12), record(9, 13)]),
    page(2, "2011-01-02", "2011-01-02", 3, [record(1, 21), record(0, 20), record(1, "x")]),
    page(3, "2011-01-02", "2011-01-04", 2, [record(1, 31), record(3, 33)]),
    page(4, "2011-01-06", "2011-01-06", 4, [record(5, 45)], status=500),
    page(5, "2011-01-07", "2011-01-07", 5, [record(6, None)]),
    page(6, "2011-02-30", "2011-1-9", 6, [record(8, 68)]),
]
STORED = [("S", "PR15", 900 + d, (DAY0 + d) * DAY_MS + ms, ["x"], "{}", 7) for d in range(-1, 10) for ms in (0, DAY_MS - 1)]
STORED += [(None, None, None, None, None, None, None), STORED[0], STORED[4]]


@pytest.mark.parametrize("by_month", [False, True])
def test_refetched_dates_replace_the_stored_ones(spark, by_month):
    lake = Lake(spark, new_run_dir(spark, "refetch-test"))
    lake.append("precip_raw", spark.createDataFrame(STORED, PRECIP_RAW))
    if by_month:
        layout.partition_by_month(lake)
    december = {path for path, _ in lake.data_files("precip_raw") if "event_month=12" in path}
    pages = spark.createDataFrame(PAGES, API_PAGES)
    # Run 3 was fetched after run 1, so 2011-01-03 is its own, and it holds no reading of that date.
    kept = [r[:5] for r in STORED if r[3] is None or r[3] // DAY_MS - DAY0 not in (0, 1, 2, 3)]
    new = [("S", "PR15", v, (DAY0 + d) * DAY_MS, ["a", "b"]) for d, v in ((0, 10), (1, 21), (3, 33))]
    last = 7
    for _ in range(2):
        stamp = corrections.replace_refetched_dates(lake, pages, now_ms=5)
        rows = lake.read("precip_raw").select(PRECIP_RAW.names).collect()
        assert as_rows(r[:5] for r in rows) == as_rows(kept + new)
        assert stamp > last and {r.ingestion_ts for r in rows if r.attributes == ["a", "b"]} == {stamp}
        last = stamp
    assert bool(december) == by_month and december <= set(lake.paths("precip_raw"))


def test_nothing_fetched_changes_nothing(spark):
    lake = Lake(spark, new_run_dir(spark, "refetch-test"))
    lake.append("precip_raw", spark.createDataFrame(STORED, PRECIP_RAW))
    assert corrections.replace_refetched_dates(lake, spark.createDataFrame(PAGES[3:], API_PAGES)) is None
    assert lake.current("precip_raw").number == 1


@pytest.mark.parametrize("by_month", [False, True])
def test_source_records_are_parsed_again(spark, by_month):
    right, t = json.dumps(record(0, 5)), DAY0 * DAY_MS
    # Made-up rows: (stored columns, source record, expected status).
    cases = [
        (("S", "PR15", 5, t, ["a", "b"]), right, "same"),
        (("S", "PR15", 5, t, ["a", "b"]), right, "same"),
        (("S", "PR15", 5, t, ["b", "a"]), right, "changed"),
        (("s", "PR15", 5, t + 40 * DAY_MS, ["a", "b"]), right, "changed"),
        ((None, None, None, None, None), right, "changed"),
        (("S", "PR15", 5, t, None), json.dumps(record(0, 5, attributes=None)), "changed"),
        (("S", "PR15", 5, t, []), json.dumps(record(0, 5, attributes="")), "same"),
        (("S", None, 5, t, None), None, "kept"),
        (("S", "x", None, None, [None]), "{", "kept"),
        (("S", "x", 1, t, []), right + " and more", "kept"),
        (("S", "x", 1, t, []), right + ', "end of text"', "kept"),
        (("S", "x", 1, t, []), json.dumps(record(0, 1.5)), "kept"),
    ]
    lake = Lake(spark, new_run_dir(spark, "reprocess-test"))
    lake.append("precip_raw", spark.createDataFrame([(*c, s, i) for i, (c, s, _) in enumerate(cases)], PRECIP_RAW))
    if by_month:
        layout.partition_by_month(lake)
    found = sorted(corrections.reprocess_source_records(lake).collect(), key=lambda r: r.ingestion_ts)
    for row, (columns, source, status) in zip(found, cases, strict=True):
        flags = [] if source and '"attributes": "' not in source else ["a", "b"]
        flags = [] if source and '"attributes": ""' in source else flags
        expected = columns if status == "kept" else ("S", "PR15", 5, t, flags)
        assert tuple(row) == (*expected, source, row.ingestion_ts, status)
    again = corrections.reprocess_source_records(lake).collect()
    assert as_rows(r[:7] for r in again) == as_rows(r[:7] for r in found) and "changed" not in {r.status for r in again}
    assert as_rows(lake.read("precip_raw").select(PRECIP_RAW.names).collect()) == as_rows(r[:7] for r in found)
