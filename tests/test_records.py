"""Record validation and normalisation rules, one made-up record per case."""

import json

import pytest

from pluvio.operators.records import checked

BASE = {"date": "2010-01-01T00:15:00", "datatype": "RAIN", "station": "ST000001", "attributes": " g , ,HT,", "value": 99999}


def run(spark, record):
    text = record if isinstance(record, str) else json.dumps(record, ensure_ascii=False)
    df = spark.createDataFrame([(1, 1, 0, text)], "run_id long, req_offset long, position int, record string")
    return checked(df).first()


def test_normalises(spark):
    r = run(spark, BASE)
    assert r.reasons == []
    assert (r.station_id, r.datatype, r.value, r.event_time_ms, r.attributes) == (
        "ST000001", "RAIN", 99999, 1262304900000, ["g", "HT"])
    assert json.loads(r.source_record) == BASE


@pytest.mark.parametrize(
    "change,reasons",
    [
        ({"station": None}, ["station"]),
        ({"station": ""}, ["station"]),
        ({"station": 7}, ["station"]),
        ({"station": " "}, []),
        ({"station": "O'Hare"}, []),
        ({"datatype": None}, ["datatype"]),
        ({"value": "5"}, []),
        ({"value": 5.0}, []),
        ({"value": True}, []),
        ({"value": 5.5}, ["value"]),
        ({"value": "abc"}, ["value"]),
        ({"value": None}, ["value"]),
        ({"value": 2**64}, ["value"]),
        ({"attributes": ["A"]}, ["attributes"]),
        ({"attributes": None}, []),
        ({"extra": "note"}, []),
        ({"date": ""}, ["date"]),
        ({"date": "2010-02-30"}, ["date"]),
        ({"date": 20100101}, ["date"]),
    ],
)
def test_rules(spark, change, reasons):
    assert run(spark, {**BASE, **change}).reasons == reasons


@pytest.mark.parametrize("key", ["station", "datatype", "value", "date"])
def test_absent_key(spark, key):
    rec = {k: v for k, v in BASE.items() if k != key}
    assert run(spark, rec).reasons == [key]


def test_absent_attributes(spark):
    rec = {k: v for k, v in BASE.items() if k != "attributes"}
    r = run(spark, rec)
    assert r.reasons == [] and r.attributes == []


def test_non_object(spark):
    assert run(spark, '"text"').reasons == ["not_object"]
    assert run(spark, "[1, 2]").reasons == ["not_object"]


def test_repeated_key_last_wins(spark):
    # Made-up record with a repeated key; JSON parsers keep the last value.
    r = run(spark, '{"date": "2010-01-01", "datatype": "RAIN", "station": "X", "station": "ST1", "value": 1}')
    assert r.reasons == [] and r.station_id == "ST1"
