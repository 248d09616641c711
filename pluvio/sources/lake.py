"""A versioned Parquet lake over a shared folder.

Each table lives in ``<root>/<table>/``.  Data is written once into
``data/load=<id>/`` folders and never rewritten in place.  A table version is a
small manifest ``_versions/<n>.json`` listing the data folders that make up
the table, plus free-form properties.  A replacing write lists one new
folder; an append lists the previous folders plus the new one.  Readers take
the highest manifest, so a version becomes visible only once its data is
complete, and overwriting a table that the plan reads is never needed.

A table may be partitioned by columns derived from its own, such as the month of
a reading.  Later writes keep the partitioning, and a filter on these columns
reads only the partitions it needs.

Every manifest also carries what each repeating writer (a stream, a daily load)
last did.  Later versions inherit it whoever writes them, so a writer can tell from
the newest manifest alone whether its last step took effect: the record and the rows
become visible together.

A table without manifests reads its *base*: the given table of the same name
in ``base_dir``.  This lets a job start from supplied tables and write its
results next to them without touching the inputs.

The layout assumes one writer per table at a time.  Deleting files is left to
the storage owner: upkeep jobs here produce plans and new manifests.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.schemas import TABLES
from pluvio.session import checkpoint_root
from pluvio.sources.tables import table_path


@dataclass
class Version:
    """One committed table version."""

    number: int
    paths: list[str]
    props: dict = field(default_factory=dict)
    committed_ms: int = 0
    #: What each repeating writer last did, by its name.
    writers: dict[str, dict] = field(default_factory=dict)
    #: Partition columns: name to (type, SQL expression).
    partitions: dict[str, list[str]] = field(default_factory=dict)


class Lake:
    """Versioned tables under ``root``, starting from the given tables in ``base_dir``."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir.rstrip("/") if base_dir else None
        checkpoint_root(spark)
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def _at(self, path: str):
        """A Hadoop path and the file system that holds it; inputs may lie in another one than the lake."""
        where = self._Path(path)
        return where, where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    # -- metadata ---------------------------------------------------------
    def _versions_dir(self, name: str) -> str:
        return f"{self.root}/{name}/_versions"

    def _numbers(self, name: str) -> list[int]:
        path, fs = self._at(self._versions_dir(name))
        if not fs.exists(path):
            return []
        files = [status.getPath().getName() for status in fs.listStatus(path)]
        return sorted(int(f[:-5]) for f in files if f.endswith(".json") and f[:-5].isdigit())

    def _version(self, name: str, number: int) -> Version:
        return Version(**self.get_json(f"{self._versions_dir(name)}/{number}.json"))

    def versions(self, name: str, after: int = 0) -> list[Version]:
        """All committed versions of a table with a number above ``after``, oldest first."""
        return [self._version(name, n) for n in self._numbers(name) if n > after]

    def current(self, name: str) -> Version | None:
        """The newest version; no older manifest is read."""
        numbers = self._numbers(name)
        return self._version(name, numbers[-1]) if numbers else None

    def last_step(self, name: str, writer: str) -> dict:
        """What ``writer`` last did to the table, empty if nothing."""
        current = self.current(name)
        return current.writers.get(writer, {}) if current else {}

    def get_json(self, path: str) -> dict | None:
        """A small JSON document stored under the lake, or None."""
        where, fs = self._at(path)
        if not fs.exists(where):
            return None
        java = self.spark.sparkContext._jvm.java.io
        stream = fs.open(where)
        try:
            reader = java.BufferedReader(java.InputStreamReader(stream, "UTF-8"))
            return json.loads("".join(iter(reader.readLine, None)))
        finally:
            stream.close()

    def _put_json(self, path: str, doc: dict) -> None:
        """Store a document; fails if one is already there."""
        where, fs = self._at(path)
        out = fs.create(where, False)
        try:
            out.write(bytearray(json.dumps(doc).encode("utf-8")))
        finally:
            out.close()

    def put_json_once(self, path: str, doc: dict) -> dict:
        """Store ``doc`` at ``path`` unless a document is already there; return the stored one."""
        existing = self.get_json(path)
        if existing is not None:
            return existing
        self._put_json(path, doc)
        return doc

    def commit(self, name: str, paths: list[str], props: dict | None = None, writers: dict[str, dict] | None = None,
               partitions: dict[str, list[str]] | None = None) -> Version:
        """Make ``paths`` the table's content; fails if another writer took the version number."""
        current = self.current(name) or Version(0, [])
        version = Version(
            current.number + 1, paths, props or {}, int(time.time() * 1000), {**current.writers, **(writers or {})},
            current.partitions if partitions is None else partitions,
        )
        self._put_json(f"{self._versions_dir(name)}/{version.number}.json", asdict(version))
        return version

    # -- data -------------------------------------------------------------
    def base_paths(self, name: str) -> list[str]:
        if self.base_dir is None:
            return []
        path = table_path(self.base_dir, name)
        where, fs = self._at(path)
        return [path] if fs.exists(where) else []

    def paths(self, name: str) -> list[str]:
        cur = self.current(name)
        return cur.paths if cur else self.base_paths(name)

    def read_version(self, name: str, number: int) -> DataFrame:
        """The rows of one committed version (0 is the base table)."""
        return self.read_files(name, self._version(name, number) if number else None)

    def read(self, name: str) -> DataFrame:
        """The table's current rows, read with its declared schema."""
        return self.read_files(name, self.current(name))

    def read_files(self, name: str, version: Version | None, paths: list[str] | None = None) -> DataFrame:
        """Some files or folders of a version (all, if not named); without a version, of the base table."""
        paths = paths or (version.paths if version else self.base_paths(name))
        schema = TABLES.get(name)
        reader = self.spark.read
        if version and version.partitions:
            reader = reader.option("basePath", f"{self.root}/{name}/data")
            if schema is not None:
                schema = T.StructType(list(schema.fields))
                for column, (kind, _) in version.partitions.items():
                    schema.add(column, kind)
        if schema is not None:
            if not paths:
                return self.spark.createDataFrame([], schema)
            reader = reader.schema(schema)
        # Tables without a declared schema carry it in their files.
        rows = reader.parquet(*paths)
        return rows.drop("load") if version and version.partitions else rows

    def write_data(self, name: str, df: DataFrame, num_files: int | None = None,
                   partition_by: list[str] | None = None) -> str:
        """Write ``df`` into a new data folder of the table; nothing is committed yet."""
        target = f"{self.root}/{name}/data/load={int(time.time() * 1000)}-{uuid.uuid4().hex[:12]}"
        if num_files is not None:
            df = df.repartition(num_files)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def _write(self, name: str, df: DataFrame, partitions: dict[str, list[str]], num_files: int | None = None,
               extra: Sequence[str] = ()) -> str:
        """Write rows the way the table is laid out; a large partition gets several files."""
        df = df.select([*(f.name for f in TABLES[name].fields), *extra]) if name in TABLES else df
        if not partitions:
            return self.write_data(name, df, num_files)
        df = df.withColumns({column: F.expr(value).cast(kind) for column, (kind, value) in partitions.items()})
        return self.write_data(name, df.hint("rebalance", *partitions), partition_by=list(partitions))

    def _partitions(self, name: str) -> dict[str, list[str]]:
        current = self.current(name)
        return current.partitions if current else {}

    def replace(self, name: str, df: DataFrame, props: dict | None = None, num_files: int | None = None,
                writers: dict[str, dict] | None = None, partitions: dict[str, list[str]] | None = None,
                extra: Sequence[str] = ()) -> Version:
        """Write ``df`` as the table's whole content in a new version.

        ``partitions`` (column to type and SQL expression) changes how the table is partitioned.
        ``extra`` columns stand in the files beside the declared ones; reading the table leaves them out.
        """
        partitions = self._partitions(name) if partitions is None else partitions
        return self.commit(name, [self._write(name, df, partitions, num_files, extra)], props, writers, partitions)

    def append(self, name: str, df: DataFrame, props: dict | None = None,
               writers: dict[str, dict] | None = None) -> Version:
        """Add ``df``'s rows to the table in a new version."""
        previous = self.paths(name)
        return self.commit(name, previous + [self._write(name, df, self._partitions(name))], props, writers)

    def rewrite(self, name: str, kept: list[str], rows: DataFrame, props: dict | None = None) -> Version:
        """Replace all files but ``kept`` by ``rows`` in a new version."""
        return self.commit(name, kept + [self._write(name, rows, self._partitions(name))], props)

    def append_folder(self, name: str, path: str, props: dict | None = None,
                      writers: dict[str, dict] | None = None) -> Version:
        """Add the rows of a folder already written: as it is, or sorted into the table's partitions."""
        if self._partitions(name):
            return self.append(name, self.spark.read.schema(TABLES[name]).parquet(path), props, writers)
        return self.commit(name, self.paths(name) + [path], props, writers)

    def delete_where(self, name: str, condition, props: dict | None = None) -> Version:
        """Remove rows where ``condition`` is true (rows where it is NULL stay), as a new version."""
        keep = self.read(name).where(~F.coalesce(condition, F.lit(False)))
        return self.replace(name, keep, props)

    def upsert(self, name: str, rows: DataFrame, keys: list[str], props: dict | None = None) -> Version:
        """Replace the rows whose key appears in ``rows`` and add the new ones, as a new version.

        Keys compare exactly; the anti-join and the union move each side once.
        """
        kept = self.read(name).join(rows.select(*keys).distinct(), keys, "left_anti")
        return self.replace(name, kept.unionByName(rows.select(kept.columns)), props)

    def high_mark(self, name: str = "precip_raw", column: str = "ingestion_ts") -> int:
        """Largest ``column`` value of the table, 0 when empty.

        Writers that append record the table's high mark in the manifest
        (``high_mark``); when the current version carries it, no data is
        read.  Otherwise it is computed with one aggregation over the column.
        """
        cur = self.current(name)
        if cur is not None and "high_mark" in cur.props:
            return int(cur.props["high_mark"])
        value = self.read(name).agg(F.max(column)).first()[0]
        return int(value or 0)

    def data_files(self, name: str) -> list[tuple[str, int]]:
        """(path, bytes) of every Parquet data file in the current version."""
        return [(path, size) for place in self.paths(name) for path, size, _ in self.list_files(place)]

    def file_names(self, rows: DataFrame) -> set[str]:
        """The data files in column ``file_path``, as Spark's file metadata has it, named as in ``data_files``."""
        uri = self.spark.sparkContext._jvm.java.net.URI
        found = rows.select("file_path").distinct().collect()
        return {self._Path(uri(row.file_path)).toString() for row in found}

    def list_files(self, place: str) -> list[tuple[str, int, int]]:
        """(path, bytes, modified) of a data file, or of all data files in and below a folder."""
        where, fs = self._at(place)
        if not fs.exists(where):
            return []
        found, files = [], fs.listFiles(where, True)
        while files.hasNext():
            status = files.next()
            if not status.getPath().getName().startswith(("_", ".")):
                found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
        return found
