"""Ingest of the sample pages against a direct Python reading of the same rules."""

import json
import os
import re
from datetime import date, datetime, timedelta, timezone

import pytest

from pluvio.operators.records import checked
from pluvio.sources import pages as P
from pluvio.sources.tables import read_pages


def py_epoch_ms(s):
    if not isinstance(s, str) or not s:
        return None
    m = re.fullmatch(r"(\d{4})-?(\d{3})(?:[T ](.+))?", s)
    if m and not re.fullmatch(r"\d{8}", s):
        y, doy, rest = int(m.group(1)), int(m.group(2)), m.group(3)
        try:
            base = date(y, 1, 1) + timedelta(days=doy - 1)
        except ValueError:
            return None
        if base.year != y or doy < 1:
            return None
        s = base.isoformat() + ("T" + rest if rest else "")
    elif re.fullmatch(r"\d{4}(-\d{2})?", s):
        s = s + "-01" * (2 if len(s) == 4 else 1)
    elif re.fullmatch(r"\d{4}-?W\d{2}", s):
        s = s + ("-1" if "-" in s else "1")
    midnight = re.search(r"[T ]24(:?00(:?00([.,]0+)?)?)?(?=$|[Zz+-])", s)
    if midnight:
        s = s[: midnight.start()] + "T00" + s[midnight.start() + 3 + len(midnight.group(1) or ""):]
    try:
        dt = datetime.fromisoformat(s.replace(",", "."))
    except ValueError:
        return None
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    ms = int(dt.timestamp() * 1000) if dt.microsecond == 0 else int(dt.timestamp()) * 1000 + dt.microsecond // 1000
    return ms + (86_400_000 if midnight else 0)


def py_int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, float):
        return int(v) if v.is_integer() and -(2**63) <= v < 2**63 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        return n if -(2**63) <= n < 2**63 else None
    return None


def py_check(text):
    doc = json.loads(text)
    if not isinstance(doc, dict):
        return None
    ok = all(isinstance(doc.get(k), str) and doc.get(k) for k in ("station", "datatype"))
    value = py_int(doc.get("value"))
    ms = py_epoch_ms(doc.get("date"))
    attrs = doc.get("attributes")
    ok = ok and value is not None and ms is not None and (attrs is None or isinstance(attrs, str))
    if not ok:
        return None
    flags = [t.strip() for t in (attrs or "").split(",")]
    return (doc["station"], doc["datatype"], value, ms, [t for t in flags if t])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_rules(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    recs = checked(P.land_records(read_pages(spark, path))).collect()
    assert recs
    for r in recs:
        exp = py_check(r.record)
        if exp is None:
            assert r.reasons, r.record
        else:
            assert not r.reasons, r.record
            assert (r.station_id, r.datatype, r.value, r.event_time_ms, r.attributes) == exp, r.record
            assert json.loads(r.source_record) == json.loads(r.record)
