"""Plans over the lake's storage metadata: versions, referenced and stored files.

Inputs are three metadata tables: ``table_snapshots`` (one row per committed
version), ``snapshot_files`` (version -> data file) and ``storage_files``
(files found in storage).  Everything is joins and aggregations keyed by
table or path; no listing or path lookup runs on the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.schemas import DAY_MS

#: Compaction target file size and the "small file" limit (75 % of target).
TARGET_FILE_BYTES = 536_870_912
SMALL_FILE_BYTES = 402_653_184


def current_versions(snapshots: DataFrame) -> DataFrame:
    """Per table: the snapshot with the greatest commit time (ties: greater id)."""
    return snapshots.groupBy("table_name").agg(
        F.max(F.struct("committed_ms", "snapshot_id")).getField("snapshot_id").alias("current_id")
    )


def expired_versions(snapshots: DataFrame, as_of_ms: int, retention_ms: int = DAY_MS) -> DataFrame:
    """Versions older than the retention threshold, except each table's current one."""
    threshold = as_of_ms - retention_ms
    return (
        snapshots.join(current_versions(snapshots), "table_name")
        .where((F.col("snapshot_id") != F.col("current_id")) & (F.col("committed_ms") < F.lit(threshold)))
        .select("table_name", "snapshot_id", "committed_ms")
    )


EXPIRED_VERSIONS_SQL = """
WITH cur AS (SELECT table_name, arg_max(snapshot_id, (committed_ms, snapshot_id)) AS current_id
             FROM table_snapshots GROUP BY table_name)
SELECT s.table_name, s.snapshot_id, s.committed_ms FROM table_snapshots s JOIN cur USING (table_name)
WHERE s.snapshot_id <> cur.current_id AND s.committed_ms < 1780185600000
"""


def orphan_files(storage: DataFrame, referenced: DataFrame, as_of_ms: int, retention_ms: int = DAY_MS) -> DataFrame:
    """Stored files no version references, last modified before the retention threshold."""
    threshold = as_of_ms - retention_ms
    refs = referenced.select("file_path").distinct()
    return (
        storage.where(F.col("modified_ms") < F.lit(threshold))
        .join(refs, "file_path", "left_anti")
        .select("file_path", "table_name", "size_bytes", "modified_ms")
    )


ORPHAN_FILES_SQL = """
SELECT file_path, table_name, size_bytes, modified_ms FROM storage_files
WHERE modified_ms < 1780185600000 AND file_path NOT IN (SELECT file_path FROM snapshot_files)
"""


def _live_files(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    cur = current_versions(snapshots)
    return files.join(cur, files["snapshot_id"] == cur["current_id"]).select("table_name", "file_path").distinct()


def compaction_candidates(snapshots: DataFrame, files: DataFrame, storage: DataFrame,
                          target: int = TARGET_FILE_BYTES, small: int = SMALL_FILE_BYTES,
                          min_files: int = 5) -> DataFrame:
    """Per table: small live files worth rewriting and how many files they would become."""
    sizes = storage.select("file_path", "size_bytes")
    live = _live_files(snapshots, files).join(sizes, "file_path")
    cand = live.where(F.col("size_bytes") < F.lit(small))
    return (
        cand.groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("candidate_files"), F.sum("size_bytes").cast("bigint").alias("candidate_bytes"))
        .where((F.col("candidate_files") >= min_files) | (F.col("candidate_bytes") > F.lit(target)))
        .withColumn(
            "planned_files",
            F.greatest(F.ceil(F.col("candidate_bytes") / F.lit(target)), F.lit(1)).cast("bigint"),
        )
    )


COMPACTION_CANDIDATES_SQL = """
WITH cur AS (SELECT table_name, arg_max(snapshot_id, (committed_ms, snapshot_id)) AS current_id
             FROM table_snapshots GROUP BY table_name),
live AS (SELECT DISTINCT cur.table_name, f.file_path FROM snapshot_files f JOIN cur ON f.snapshot_id = cur.current_id),
c AS (SELECT live.table_name, s.size_bytes FROM live JOIN storage_files s USING (file_path)
      WHERE s.size_bytes < 402653184)
SELECT table_name, count(*)::BIGINT AS candidate_files, sum(size_bytes)::BIGINT AS candidate_bytes,
       greatest(ceil(sum(size_bytes) / 536870912), 1)::BIGINT AS planned_files
FROM c GROUP BY table_name HAVING count(*) >= 5 OR sum(size_bytes) > 536870912
"""


def storage_usage(snapshots: DataFrame, files: DataFrame, storage: DataFrame) -> DataFrame:
    """Per table of storage: all, live, referenced and orphaned files with bytes."""
    live = _live_files(snapshots, files).withColumn("is_live", F.lit(True))
    refs = files.select("file_path").distinct().withColumn("is_ref", F.lit(True))
    s = (
        storage.join(live, ["table_name", "file_path"], "left")
        .join(refs, "file_path", "left")
        .select(
            "table_name",
            "size_bytes",
            F.coalesce("is_live", F.lit(False)).alias("is_live"),
            F.coalesce("is_ref", F.lit(False)).alias("is_ref"),
        )
    )

    def bytes_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("size_bytes"))), F.lit(0)).cast("bigint")

    return s.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"),
        bytes_where(F.lit(True)).alias("bytes"),
        F.count_if("is_live").cast("bigint").alias("live_files"),
        bytes_where(F.col("is_live")).alias("live_bytes"),
        F.count_if("is_ref").cast("bigint").alias("referenced_files"),
        F.count_if(~F.col("is_ref")).cast("bigint").alias("orphan_files"),
        bytes_where(~F.col("is_ref")).alias("orphan_bytes"),
    )


STORAGE_USAGE_SQL = """
WITH cur AS (SELECT table_name, arg_max(snapshot_id, (committed_ms, snapshot_id)) AS current_id
             FROM table_snapshots GROUP BY table_name),
live AS (SELECT DISTINCT cur.table_name, f.file_path FROM snapshot_files f JOIN cur ON f.snapshot_id = cur.current_id),
s AS (SELECT st.table_name, st.size_bytes,
             EXISTS (SELECT 1 FROM live l WHERE l.table_name = st.table_name AND l.file_path = st.file_path) AS is_live,
             EXISTS (SELECT 1 FROM snapshot_files f WHERE f.file_path = st.file_path) AS is_ref
      FROM storage_files st)
SELECT table_name, count(*)::BIGINT AS files, coalesce(sum(size_bytes), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE is_live)::BIGINT AS live_files,
       coalesce(sum(size_bytes) FILTER (WHERE is_live), 0)::BIGINT AS live_bytes,
       count(*) FILTER (WHERE is_ref)::BIGINT AS referenced_files,
       count(*) FILTER (WHERE NOT is_ref)::BIGINT AS orphan_files,
       coalesce(sum(size_bytes) FILTER (WHERE NOT is_ref), 0)::BIGINT AS orphan_bytes
FROM s GROUP BY table_name
"""


def file_changes(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Per version: files added and removed relative to its parent, and files live."""
    own = files.select("snapshot_id", "file_path").distinct()
    links = snapshots.select("snapshot_id", "parent_id")
    mine = own.join(links, "snapshot_id")
    parent_files = own.select(F.col("snapshot_id").alias("parent_id"), "file_path")
    added = mine.join(parent_files, ["parent_id", "file_path"], "left_anti").groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("files_added")
    )
    removed = (
        links.join(parent_files, "parent_id")
        .join(own, ["snapshot_id", "file_path"], "left_anti")
        .groupBy("snapshot_id")
        .agg(F.count(F.lit(1)).alias("files_removed"))
    )
    live = own.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("files_live"))
    return (
        snapshots.select("snapshot_id", "table_name", "operation")
        .join(added, "snapshot_id", "left")
        .join(removed, "snapshot_id", "left")
        .join(live, "snapshot_id", "left")
        .select(
            "snapshot_id",
            "table_name",
            "operation",
            F.coalesce("files_added", F.lit(0)).cast("bigint").alias("files_added"),
            F.coalesce("files_removed", F.lit(0)).cast("bigint").alias("files_removed"),
            F.coalesce("files_live", F.lit(0)).cast("bigint").alias("files_live"),
        )
    )


FILE_CHANGES_SQL = """
WITH own AS (SELECT DISTINCT snapshot_id, file_path FROM snapshot_files)
SELECT s.snapshot_id, s.table_name, s.operation,
  (SELECT count(*) FROM own o WHERE o.snapshot_id = s.snapshot_id
     AND NOT EXISTS (SELECT 1 FROM own p WHERE p.snapshot_id = s.parent_id AND p.file_path = o.file_path))::BIGINT AS files_added,
  (SELECT count(*) FROM own p WHERE p.snapshot_id = s.parent_id
     AND NOT EXISTS (SELECT 1 FROM own o WHERE o.snapshot_id = s.snapshot_id AND o.file_path = p.file_path))::BIGINT AS files_removed,
  (SELECT count(*) FROM own o WHERE o.snapshot_id = s.snapshot_id)::BIGINT AS files_live
FROM table_snapshots s
"""


def reclaimable_bytes(snapshots: DataFrame, files: DataFrame, storage: DataFrame,
                      as_of_ms: int, retention_ms: int = DAY_MS) -> DataFrame:
    """Per table: files (and bytes) referenced only by versions that would expire."""
    expired = expired_versions(snapshots, as_of_ms, retention_ms).select("snapshot_id").withColumn("exp", F.lit(True))
    refs = (
        files.join(snapshots.select("snapshot_id", "table_name"), "snapshot_id")
        .join(expired, "snapshot_id", "left")
        .withColumn("exp", F.coalesce("exp", F.lit(False)))
    )
    kept_paths = refs.where(~F.col("exp")).select("file_path").distinct()
    reclaim = (
        refs.where("exp").select("table_name", "file_path").distinct()
        .join(kept_paths, "file_path", "left_anti")
        .join(storage.select("file_path", "size_bytes"), "file_path", "left")
    )
    per_table = reclaim.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("reclaimable_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("reclaimable_bytes"),
    )
    return (
        snapshots.select("table_name").distinct()
        .join(per_table, "table_name", "left")
        .select(
            "table_name",
            F.coalesce("reclaimable_files", F.lit(0)).cast("bigint").alias("reclaimable_files"),
            F.coalesce("reclaimable_bytes", F.lit(0)).cast("bigint").alias("reclaimable_bytes"),
        )
    )


RECLAIMABLE_BYTES_SQL = """
WITH cur AS (SELECT table_name, arg_max(snapshot_id, (committed_ms, snapshot_id)) AS current_id
             FROM table_snapshots GROUP BY table_name),
e AS (SELECT s.snapshot_id FROM table_snapshots s JOIN cur USING (table_name)
      WHERE s.snapshot_id <> cur.current_id AND s.committed_ms < 1780185600000),
refs AS (SELECT f.file_path, s.table_name, f.snapshot_id IN (SELECT snapshot_id FROM e) AS exp
         FROM snapshot_files f JOIN table_snapshots s USING (snapshot_id)),
r AS (SELECT DISTINCT table_name, file_path FROM refs WHERE exp
      AND file_path NOT IN (SELECT file_path FROM refs WHERE NOT exp)),
agg AS (SELECT r.table_name, count(*) AS n, coalesce(sum(st.size_bytes), 0) AS b
        FROM r LEFT JOIN storage_files st USING (file_path) GROUP BY r.table_name)
SELECT t.table_name, coalesce(agg.n, 0)::BIGINT AS reclaimable_files, coalesce(agg.b, 0)::BIGINT AS reclaimable_bytes
FROM (SELECT DISTINCT table_name FROM table_snapshots) t LEFT JOIN agg USING (table_name)
"""


def ancestry(snapshots: DataFrame) -> DataFrame:
    """Each table's version chain from its current version back through parent links.

    Binary lifting: level k maps every version to its ancestor 2**k links up,
    built from level k-1 by one self-join, so a chain of n versions needs
    about log2(n) rounds rather than n.  The chain is then expanded from the
    current versions top-down: applying level k to the set reached so far
    adds the ancestors 2**k further, and after level 0 every distance is
    covered.  Each level is checkpointed to cut the self-join lineage.
    """
    from pluvio.session import checkpoint_root

    checkpoint_root(snapshots.sparkSession)
    nodes = snapshots.select("snapshot_id", "table_name", "parent_id", "committed_ms")
    ids = nodes.select(F.col("snapshot_id").alias("parent_id"))
    level = (
        nodes.join(ids, "parent_id", "left_semi")
        .select("snapshot_id", F.col("parent_id").alias("anc"))
        .checkpoint(eager=True)
    )
    levels = []
    span, limit = 1, max(nodes.count(), 1)
    while True:
        levels.append((level, span))
        if span >= limit:
            break
        nxt = (
            level.alias("a")
            .join(level.alias("b"), F.col("a.anc") == F.col("b.snapshot_id"))
            .select(F.col("a.snapshot_id").alias("snapshot_id"), F.col("b.anc").alias("anc"))
            .checkpoint(eager=True)
        )
        if nxt.isEmpty():
            break
        level, span = nxt, span * 2
    chain = current_versions(snapshots).select(
        "table_name", F.col("current_id").alias("snapshot_id"), F.lit(0).alias("depth")
    )
    for lvl, dist in reversed(levels):
        up = chain.join(lvl, "snapshot_id").select(
            "table_name", F.col("anc").alias("snapshot_id"), (F.col("depth") + F.lit(dist)).alias("depth")
        )
        chain = chain.unionByName(up).groupBy("table_name", "snapshot_id").agg(F.min("depth").alias("depth"))
        chain = chain.checkpoint(eager=True)
    return chain.join(nodes.select("snapshot_id", "committed_ms"), "snapshot_id").select(
        "table_name", "snapshot_id", F.col("depth").cast("int").alias("depth"), "committed_ms"
    )


ANCESTRY_SQL = """
WITH RECURSIVE cur AS (SELECT table_name, arg_max(snapshot_id, (committed_ms, snapshot_id)) AS current_id
                       FROM table_snapshots GROUP BY table_name),
walk(table_name, snapshot_id, depth, parent_id) AS (
  SELECT c.table_name, s.snapshot_id, 0, s.parent_id FROM cur c JOIN table_snapshots s ON s.snapshot_id = c.current_id
  UNION ALL
  SELECT w.table_name, s.snapshot_id, w.depth + 1, s.parent_id FROM walk w JOIN table_snapshots s
    ON s.snapshot_id = w.parent_id WHERE w.depth < 100000)
SELECT w.table_name, w.snapshot_id, min(w.depth)::INTEGER AS depth, s.committed_ms
FROM walk w JOIN table_snapshots s USING (snapshot_id) GROUP BY w.table_name, w.snapshot_id, s.committed_ms
"""
