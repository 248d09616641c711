"""Idempotent re-ingestion against a direct Python computation."""

import json
import os

from pluvio.operators.records import checked
from pluvio.plans.merge import merge_new_readings
from pluvio.session import new_run_dir
from pluvio.sources import pages as P
from pluvio.sources.lake import Lake
from pluvio.sources.tables import read_pages

from helpers import duck


def test_merge_inserts_only_new_readings(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    pages = read_pages(spark, folder)
    valid = [r for r in checked(P.land_records(pages)).collect() if not r.reasons]
    first = {}
    for r in sorted(valid, key=lambda r: (r.run_id, r.req_offset, r.position)):
        first.setdefault((r.station_id, r.datatype, r.event_time_ms, r.value), r)
    held = set(duck(folder).execute(
        "SELECT station_id, datatype, event_time_ms, value FROM precip_raw").fetchall())
    exp = sorted((k, tuple(r.attributes), json.loads(r.source_record) == json.loads(r.record))
                 for k, r in first.items() if k not in held)
    lake = Lake(spark, new_run_dir(spark, "merge-test"), base_dir=folder)
    got = merge_new_readings(lake, pages).collect()
    assert len({r.ingestion_ts for r in got}) <= 1
    assert sorted(((r.station_id, r.datatype, r.event_time_ms, r.value), tuple(r.attributes), True)
                  for r in got) == exp
    assert merge_new_readings(lake, pages).count() == 0
