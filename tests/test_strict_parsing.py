"""Whole texts only: nothing may follow a JSON object, a number or a date. All texts are made up for the test."""

import pytest

from pluvio.functions import is_json_object_text, json_integer
from pluvio.functions.isotime import with_epoch_ms
from pyspark.sql import functions as F


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' {"a": "}"} \n', True), ("{}", True), ('{"a":1} junk', False), ('{"a":1}{"b":2}', False),
    ('{"a":1},{"b":2}', False), ('{"a":1}]', False), ("[1]", False), ("", False), ('{"a":', False), (None, None),
])
def test_json_objects(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(is_json_object_text(F.col("t"))).first()
    assert row[0] == valid or (valid is None and not row[0])


def test_integers_in_strings_end_with_their_digits(spark):
    rows = spark.createDataFrame([('"5"', 5), ('"5\\n"', None), ('"-3"', -3), ("5.0", 5)], "t string, n long")
    assert [r[0] for r in rows.select(json_integer(F.parse_json("t"))).collect()] == [r.n for r in rows.collect()]


@pytest.mark.parametrize("text, expected", [
    ("2010-W53-1", None), ("2009-W53-1", 1261_958_400_000), ("2010W53", None), ("2015W53", 1451_260_800_000),
    ("2010-01-01T00:15:00\n", None), ("2010-01-01\n", None), ("2010-01-01T00:15:00", 1262_304_900_000),
    ("2010-01-01_00:15", 1262_304_900_000), ("2010-01-01x001500Z", 1262_304_900_000), ("2010-001 00:15", 1262_304_900_000),
    ("2010-01-01é00:15", None), ("2010-01 00:15", None),
])
def test_dates(spark, text, expected):
    assert with_epoch_ms(spark.createDataFrame([(text,)], "t string"), "t", "ms").first().ms == expected
