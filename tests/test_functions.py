import pytest
from pyspark.sql import functions as F

from pluvio.functions import iso8601_to_epoch_ms, json_integer, split_flags

DATES = {
    "2010-01-01T00:15:00": 1262304900000,
    "2010-01-01T00:15:00Z": 1262304900000,
    "20100101T001500": 1262304900000,
    "2010-01-01T00:15:00+02:00": 1262297700000,
    "2010-01-01T00:15:00-0130": 1262304900000 + 90 * 60000,
    "2010-01-01T00:15:00.1239": 1262304900123,
    "2010-01-01T00:15:00,5": 1262304900500,
    "2010-01-01": 1262304000000,
    "2010-01": 1262304000000,
    "2010": 1262304000000,
    "2009-12-31T24:00:00": 1262304000000,
    "2010-032": 1264982400000,
    "2010032": 1264982400000,
    "2010-W01-1": 1262563200000,
    "2010W011": 1262563200000,
    "2010-W01": 1262563200000,
    "2012-02-29T12": 1330516800000,
    "": None,
    "junk": None,
    "2010-02-30": None,
    "2011-02-29": None,
    "2010-1-1": None,
    "12:30:00": None,
    "2010-01-01T25:00": None,
    "2010-01-01T24:00:01": None,
    "2010-01-01T10:60": None,
    "2010-13-01": None,
    "2010-366": None,
    "2010-01-01T00:15:00+24:00": None,
    "2010-01T10:00": None,
    "2010-01-01T10:00:00Zjunk": None,
}


def test_iso8601(spark):
    df = spark.createDataFrame([(k,) for k in DATES], "s string")
    got = {r.s: r.ms for r in iso8601_to_epoch_ms(df, "s", "ms").collect()}
    assert got == DATES


def test_iso8601_null(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert iso8601_to_epoch_ms(df, "s", "ms").first().ms is None


FLAGS = [
    (None, []),
    ("", []),
    (",,", []),
    (" ", []),
    ("A,B,C", ["A", "B", "C"]),
    (" g , ,HT,", ["g", "HT"]),
    ("A,A", ["A", "A"]),
    ("\tA\n,B C", ["A", "B C"]),
    ("　X ,\x1fY", ["X", "Y"]),
]


def test_split_flags(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(FLAGS)], "i int, s string")
    got = {r.i: r.a for r in df.select("i", split_flags(F.col("s")).alias("a")).collect()}
    assert [got[i] for i in range(len(FLAGS))] == [exp for _, exp in FLAGS]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("5", 5), ('"5"', 5), ("5.0", 5), ("true", 1), ("false", 0), ("1e3", 1000), ('"-7"', -7), ("-3", -3),
        ("5.5", None), ('"abc"', None), ("null", None), ('"5 "', None), ("[1]", None), ('{"a": 1}', None),
        ("18446744073709551616", None), ("9223372036854775807", 9223372036854775807),
        ("-9223372036854775808", -9223372036854775808), ('"9223372036854775808"', None),
    ],
)
def test_json_integer(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(json_integer(F.parse_json("s"))).first()[0] == expected
