"""Session defaults and the shared scratch folder.

Jobs that write (new table versions, stream checkpoints, quarantine tables)
put their output under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
(HDFS, S3, ...).  Only a local-mode session without the setting gets a
private temporary folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC times, adaptive execution and skew
#: handling, and partition sizes that fit executor memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

#: Lets Python workers, which live as long as their executor, give large blocks back as soon as these are free.
WORKER_MEMORY = {"MALLOC_MMAP_THRESHOLD_": "1000000", "MALLOC_TRIM_THRESHOLD_": "1000000", "ARROW_DEFAULT_MEMORY_POOL": "system"}


def build_session(master: str | None = None, app_name: str = "pluvio", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    share_package_with_workers(spark)
    return spark


def share_package_with_workers(spark: SparkSession) -> None:
    """Let Python workers import this package: add its folder to their ``PYTHONPATH``.

    Pandas UDFs, ``mapInPandas`` and ``applyInPandasWithState`` functions
    from this package are shipped by reference and imported in the workers.
    This covers local mode and clusters where the code sits on a shared
    path; elsewhere ship it with ``--py-files`` or install it on the nodes.
    The workers also get ``WORKER_MEMORY``, where the session sets nothing else.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])
    for name, value in WORKER_MEMORY.items():
        env.setdefault(name, value)


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone: day boundaries and timestamps are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_json_semantics(spark: SparkSession) -> None:
    """Parse JSON objects with repeated keys as most parsers do: the last value wins.

    Spark's variant parser otherwise returns NULL for the whole document, which
    would reject a page over one repeated key inside a single record.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session runs
    in local mode, a private temporary folder is created and recorded as the
    checkpoint folder; on a cluster an unset value is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage visible to all executors"
        )
    root = tempfile.mkdtemp(prefix="pluvio-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def start_with_state_partitions(spark: SparkSession, start, partitions: int | None = None):
    """Start a stateful streaming query with a chosen number of state partitions.

    The count is taken from ``spark.sql.shuffle.partitions`` when the query
    first starts and is then fixed by its checkpoint, so it is set only for
    the call to ``start`` (default: twice the cluster's cores).
    """
    partitions = partitions or 2 * spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return start()
    finally:
        spark.conf.set(key, previous)
