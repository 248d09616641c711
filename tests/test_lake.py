"""The versioned lake: appends, replaces, deletes and upserts as new versions."""

import os

from pyspark.sql import functions as F

from pluvio import queries as q
from pluvio.schemas import JOB_WATERMARKS
from pluvio.session import new_run_dir
from pluvio.sources.lake import Lake


def rows(lake, name):
    return sorted(tuple(r) for r in lake.read(name).collect())


def test_versions_and_operations(spark):
    lake = Lake(spark, new_run_dir(spark, "lake-test"))
    assert lake.current("job_watermarks") is None and lake.read("job_watermarks").count() == 0
    first = spark.createDataFrame([("a", 1, 10), ("b", None, 10), ("c", 3, 10)], JOB_WATERMARKS)
    lake.append("job_watermarks", first)
    lake.append("job_watermarks", spark.createDataFrame([("d", 4, 11)], JOB_WATERMARKS))
    assert len(rows(lake, "job_watermarks")) == 4
    # Rows where the predicate is NULL stay.
    lake.delete_where("job_watermarks", F.col("last_processed_ingestion_ts") > 2)
    assert rows(lake, "job_watermarks") == [("a", 1, 10), ("b", None, 10)]
    lake.upsert("job_watermarks", spark.createDataFrame([("a", 9, 12), ("e", 5, 12)], JOB_WATERMARKS), ["job_name"])
    assert rows(lake, "job_watermarks") == [("a", 9, 12), ("b", None, 10), ("e", 5, 12)]
    assert [v.number for v in lake.versions("job_watermarks")] == [1, 2, 3, 4]
    # Earlier versions stay readable.
    assert len(lake.read_version("job_watermarks", 2).collect()) == 4


def test_later_versions_inherit_what_writers_did(spark):
    lake = Lake(spark, new_run_dir(spark, "lake-test"))
    rows = spark.createDataFrame([("a", 1, 10)], JOB_WATERMARKS)
    lake.append("job_watermarks", rows, writers={"one": {"batch": 3}})
    lake.append("job_watermarks", rows, writers={"two": {"batch": 1}})
    lake.replace("job_watermarks", rows)
    assert lake.last_step("job_watermarks", "one") == {"batch": 3} and lake.last_step("job_watermarks", "none") == {}


def test_inputs_may_lie_in_another_file_system(spark, data_root):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.elsewhere.link./in", f"file://{os.path.abspath(data_root)}")
    far, near = "viewfs://elsewhere/in/sf0.001", os.path.join(data_root, "sf0.001")
    for query in (q.advance_cursor, q.incremental_missing_metrics):
        found, expected = (query(spark, d).drop("updated_ts", "last_updated_ts").collect() for d in (far, near))
        assert sorted(found, key=repr) == sorted(expected, key=repr)
