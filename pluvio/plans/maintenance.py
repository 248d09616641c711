"""Table upkeep over the lake: expire versions, remove orphan files, compact.

Expiry and orphan removal act on the storage metadata tables: expired
versions are dropped from ``table_snapshots`` and ``snapshot_files``, removed
files from ``storage_files``, each as a new version, and the removed files are
logged in ``removed_files`` for the storage owner to delete.  Compaction
rewrites the small data files of a lake table into fewer files.
"""

from __future__ import annotations

import math
import time
import zlib
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.operators.storage import SMALL_FILE_BYTES, TARGET_FILE_BYTES, expired_versions, orphan_files
from pluvio.schemas import DAY_MS, SNAPSHOT_FILES, STORAGE_FILES, TABLE_SNAPSHOTS
from pluvio.sources.lake import Lake, Version
from pluvio.sources.tables import local_rows


@dataclass
class StepResult:
    step: str
    status: str
    affected: int
    error: str | None = None


def expire_versions(lake: Lake, as_of_ms: int, retention_ms: int = DAY_MS,
                    table_name: str | None = None) -> DataFrame:
    """Drop expired versions from the history and return them."""
    snaps = lake.read("table_snapshots")
    expired = expired_versions(snaps, as_of_ms, retention_ms)
    if table_name is not None:
        expired = expired.where(F.col("table_name") == F.lit(table_name))
    expired = expired.checkpoint(eager=True)
    ids = expired.select("snapshot_id")
    if not expired.isEmpty():
        lake.replace("table_snapshots", snaps.join(ids, "snapshot_id", "left_anti"))
        lake.replace("snapshot_files", lake.read("snapshot_files").join(ids, "snapshot_id", "left_anti"))
    return expired


def remove_orphan_files(lake: Lake, as_of_ms: int, retention_ms: int = DAY_MS,
                        table_name: str | None = None, references: Version | None = None) -> DataFrame:
    """Remove unreferenced files older than the retention from the listing; return them.

    ``references`` is the version of ``snapshot_files`` that counts (default: the current one).
    """
    storage = lake.read("storage_files")
    references = references or lake.current("snapshot_files")
    orphans = orphan_files(storage, lake.read_files("snapshot_files", references), as_of_ms, retention_ms)
    if table_name is not None:
        orphans = orphans.where(F.col("table_name") == F.lit(table_name))
    orphans = orphans.checkpoint(eager=True)
    if not orphans.isEmpty():
        lake.append("removed_files", orphans.withColumn("removed_at_ms", F.lit(int(time.time() * 1000))))
        lake.replace("storage_files", storage.join(orphans.select("file_path"), "file_path", "left_anti"))
    return orphans


def compact_table(lake: Lake, name: str, target_bytes: int = TARGET_FILE_BYTES,
                  small_bytes: int = SMALL_FILE_BYTES, gradual: bool = False) -> int:
    """Rewrite the table's small data files into ceil(bytes / target) files, in each of its partitions.

    Large files stay as they are, and so does a partition's only small one.  In a
    table without partitions ``coalesce`` merges input splits into the planned
    number of tasks without a shuffle, so rows, their values and their order
    within each input file are unchanged.  Returns the number of files rewritten.
    The new version keeps the properties of the one before.

    A table that is compacted after every load would be rewritten whole each time.
    With ``gradual`` a file waits until the smaller ones together have grown to its size,
    so a row is rewritten only as often as the table doubles.
    """
    current = lake.current(name) or Version(0, lake.base_paths(name))
    files, groups = lake.data_files(name), defaultdict(dict)
    for path, size in files:
        if size < small_bytes:
            partition = tuple(part for part in path.split("/") if part.split("=")[0] in current.partitions)
            groups[partition][path] = size
    planned, chosen = 0, set()
    for group in groups.values():
        if gradual:
            group = _grown_together(group)
        fewer = max(1, math.ceil(sum(group.values()) / target_bytes))
        if fewer < len(group):
            planned += fewer
            chosen.update(group)
    if not chosen:
        return 0
    rows = lake.read_files(name, current, sorted(chosen))
    props = {**current.props, "operation": "replace", "rewritten_files": len(chosen)}
    lake.rewrite(name, [p for p, _ in files if p not in chosen], rows.coalesce(planned), props)
    return len(chosen)


def _grown_together(sizes: dict[str, int]) -> dict[str, int]:
    """The smallest files, up to the largest one that the others among them outweigh."""
    ordered = sorted(sizes.items(), key=lambda item: item[1])
    while ordered and ordered[-1][1] > sum(size for _, size in ordered[:-1]):
        ordered.pop()
    return dict(ordered)


def run_steps(steps) -> list[StepResult]:
    """Run (name, callable) steps in order; a failing step does not stop the others."""
    out = []
    for name, fn in steps:
        try:
            out.append(StepResult(name, "ok", int(fn())))
        except Exception as exc:  # each step reports its own failure
            out.append(StepResult(name, "failed", 0, f"{type(exc).__name__}: {exc}"))
    return out


def maintain(lake: Lake, table_name: str, lake_table: str, as_of_ms: int,
             retention_ms: int = DAY_MS, gradual: bool = False) -> list[StepResult]:
    """Expire versions, remove orphan files and compact one table, reporting each step.

    Orphans are judged by the references at the start: files that only a version
    expired here holds are left to the next upkeep.
    """
    references = lake.current("snapshot_files") or Version(0, lake.base_paths("snapshot_files"))
    return run_steps(
        [
            ("expire_versions", lambda: expire_versions(lake, as_of_ms, retention_ms, table_name).count()),
            ("remove_orphan_files",
             lambda: remove_orphan_files(lake, as_of_ms, retention_ms, table_name, references).count()),
            ("compact_files", lambda: compact_table(lake, lake_table, gradual=gradual)),
        ]
    )


def record_storage(lake: Lake, names: list[str], committed: Callable[[str], list] | None = None) -> None:
    """Bring the storage metadata up to the lake's own tables ``names``.

    Versions committed since the last call are added to ``table_snapshots`` and
    ``snapshot_files``; ``storage_files`` becomes the present listing, without
    files that upkeep has already given up.  ``committed`` lists the files of a version's
    folder; these never change, so a caller may remember them from call to call.
    """
    committed = committed or cache(lake.list_files)
    recorded = lake.last_step("table_snapshots", "record")
    snapshots, references, stored = [], [], []
    for name in names:
        stored += [(path, name, size, changed) for path, size, changed in lake.list_files(f"{lake.root}/{name}/data")]
        first = zlib.crc32(name.encode()) << 31
        for version in lake.versions(name, after=recorded.get(name, 0)):
            number, parent = first + version.number, first + version.number - 1 if version.number > 1 else None
            operation = version.props.get("operation", "append")
            snapshots.append((number, name, parent, version.committed_ms, operation))
            references += [(number, path) for place in version.paths for path, _, _ in committed(place)]
            recorded = {**recorded, name: version.number}
    lake.append("snapshot_files", local_rows(lake.spark, references, SNAPSHOT_FILES))
    lake.append("table_snapshots", local_rows(lake.spark, snapshots, TABLE_SNAPSHOTS), writers={"record": recorded})
    listing = local_rows(lake.spark, stored, STORAGE_FILES)
    if lake.current("removed_files"):
        listing = listing.join(lake.read("removed_files").select("file_path"), "file_path", "left_anti")
    lake.replace("storage_files", listing)


def steps_frame(lake: Lake, results: list[StepResult]) -> DataFrame:
    return lake.spark.createDataFrame(
        [(r.step, r.status, r.affected) for r in results], "step string, status string, affected bigint"
    )
