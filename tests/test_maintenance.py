"""Table upkeep: versions, orphan files and compaction."""

from pyspark.sql import functions as F

from pluvio.plans import maintenance
from pluvio.schemas import DAY_MS, PRECIP_RAW, SNAPSHOT_FILES, STORAGE_FILES, TABLE_SNAPSHOTS
from pluvio.session import new_run_dir
from pluvio.sources.lake import Lake

NOW = 1_780_272_000_000
H = 3_600_000


def lake_with_metadata(spark):
    lake = Lake(spark, new_run_dir(spark, "upkeep-test"))
    snaps = [(1, "t", None, NOW - 72 * H, "append"), (2, "t", 1, NOW - 48 * H, "append"),
             (3, "t", 2, NOW - 1 * H, "append"), (9, "u", None, NOW - 72 * H, "overwrite")]
    files = [(1, "f1"), (2, "f1"), (2, "f2"), (3, "f1"), (3, "f2"), (3, "f3"), (9, "g1")]
    storage = [("f1", "t", 10, NOW - 72 * H), ("f2", "t", 10, NOW - 48 * H), ("f3", "t", 10, NOW - H),
               ("old", "t", 10, NOW - 48 * H), ("young", "t", 10, NOW - H), ("g1", "u", 5, NOW - 72 * H)]
    lake.replace("table_snapshots", spark.createDataFrame(snaps, TABLE_SNAPSHOTS))
    lake.replace("snapshot_files", spark.createDataFrame(files, SNAPSHOT_FILES))
    lake.replace("storage_files", spark.createDataFrame(storage, STORAGE_FILES))
    return lake


def test_expire_keeps_current(spark):
    lake = lake_with_metadata(spark)
    expired = sorted(r.snapshot_id for r in maintenance.expire_versions(lake, NOW, DAY_MS).collect())
    assert expired == [1, 2]
    assert sorted(r.snapshot_id for r in lake.read("table_snapshots").collect()) == [3, 9]


def test_orphans_respect_age_and_references(spark):
    lake = lake_with_metadata(spark)
    removed = sorted(r.file_path for r in maintenance.remove_orphan_files(lake, NOW, DAY_MS).collect())
    assert removed == ["old"]
    left = sorted(r.file_path for r in lake.read("storage_files").collect())
    assert left == ["f1", "f2", "f3", "g1", "young"]


def test_failing_step_does_not_stop_others(spark):
    def boom():
        raise RuntimeError("made-up failure")

    out = maintenance.run_steps([("a", boom), ("b", lambda: 3), ("c", lambda: 0)])
    assert [(r.step, r.status, r.affected) for r in out] == [("a", "failed", 0), ("b", "ok", 3), ("c", "ok", 0)]


def test_compaction_keeps_rows(spark, data_root):
    raw = spark.read.schema(PRECIP_RAW).parquet(f"{data_root}/sf0.001/precip_raw.parquet")
    lake = Lake(spark, new_run_dir(spark, "upkeep-test"))
    for i in range(4):
        lake.append("precip_raw", raw.where(F.pmod(F.hash("source_record", "ingestion_ts"), F.lit(4)) == i).repartition(5))
    before = len(lake.data_files("precip_raw"))
    rewritten = maintenance.compact_table(lake, "precip_raw")
    after = len(lake.data_files("precip_raw"))
    assert rewritten == before and after < before
    assert lake.read("precip_raw").exceptAll(raw).isEmpty() and raw.exceptAll(lake.read("precip_raw")).isEmpty()


def test_orphans_are_judged_by_the_references_at_the_start(spark):
    lake = lake_with_metadata(spark)
    # "gone" is held by an expired version only, so it is no orphan yet.
    lake.append("snapshot_files", spark.createDataFrame([(1, "gone")], SNAPSHOT_FILES))
    lake.append("storage_files", spark.createDataFrame([("gone", "t", 10, NOW - 72 * H)], STORAGE_FILES))
    lake.append("precip_raw", spark.createDataFrame([], PRECIP_RAW))
    found = maintenance.maintain(lake, "t", "precip_raw", NOW)
    assert [(r.step, r.status, r.affected) for r in found] == [
        ("expire_versions", "ok", 2), ("remove_orphan_files", "ok", 1), ("compact_files", "ok", 0)
    ]
    following = maintenance.maintain(lake, "t", "no_such_table", NOW)
    assert [r.affected for r in following[:2]] == [0, 1]


def test_a_large_file_waits_for_the_small_ones(spark):
    lake = Lake(spark, new_run_dir(spark, "gradual"))
    for rows in (200_000, 10, 10):
        lake.append("numbers", spark.range(rows).coalesce(1))
    large = max(lake.data_files("numbers"), key=lambda file: file[1])
    assert maintenance.compact_table(lake, "numbers", gradual=True) == 2
    assert large in lake.data_files("numbers") and len(lake.data_files("numbers")) == 2
    assert lake.read("numbers").count() == 200_020
