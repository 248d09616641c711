"""Token ids in compact files: fixed-size blocks of ids, split into byte planes and compressed.

A file holds, in this order: for each block of ids its four byte planes, each
compressed with zstandard; the document ids and token counts, likewise as
planes of 64-bit integers; a chunk index (JSON: the compressed size of every
plane, block by block); and the index's length in eight bytes.
"""

from __future__ import annotations

import json
import uuid
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pluvio.llm.common import texts_of
from pluvio.llm.tokens import byte_level_file, file_encoder, pack_ids
from pluvio.session import new_run_dir, share_package_with_workers

#: Ids in a block.
BLOCK = 1 << 18

FILES = pa.schema([("path", pa.string()), ("first_doc", pa.int64()), ("documents", pa.int64()), ("tokens", pa.int64())])
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def to_planes(values: np.ndarray, level: int = 3) -> list[bytes]:
    """The first, second, ... bytes of all values, each plane compressed."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return [zstandard.ZstdCompressor(level=level).compress(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes], dtype: str) -> np.ndarray:
    raw = [np.frombuffer(zstandard.ZstdDecompressor().decompress(p), np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(raw, axis=1)).reshape(-1).view(dtype)


class TokenFile:
    """Writes one file block by block; only the block at hand and the document list are in memory."""

    def __init__(self, path: str, block: int = BLOCK):
        system, inner = fs.FileSystem.from_uri(path)
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        self.out, self.block, self.waiting, self.held = system.open_output_stream(inner), 4 * block, [], 0
        self.docs, self.counts, self.index = [], [], []

    def add(self, doc: int, ids: bytes) -> None:
        self.docs.append(doc)
        self.counts.append(len(ids) // 4)
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= self.block:
            ready = b"".join(self.waiting)
            whole = len(ready) - len(ready) % self.block
            for at in range(0, whole, self.block):
                self._write(np.frombuffer(ready[at : at + self.block], "<u4"))
            self.waiting, self.held = [ready[whole:]], len(ready) - whole

    def _write(self, values: np.ndarray) -> None:
        planes = to_planes(values)
        self.index.append([len(p) for p in planes])
        self.out.write(b"".join(planes))

    def close(self) -> None:
        if self.held:
            self._write(np.frombuffer(b"".join(self.waiting), "<u4"))
        for column in (self.docs, self.counts):
            self._write(np.array(column, "<i8"))
        index = json.dumps(self.index).encode()
        self.out.write(index + len(index).to_bytes(8, "little"))
        self.out.close()


def read_token_file(path: str):
    """Yield ``(doc_id, ids)`` of every document of a file in order, reading one block at a time."""
    system, inner = fs.FileSystem.from_uri(path)
    with system.open_input_file(inner) as source:
        size = source.size()
        length = int.from_bytes(source.read_at(8, size - 8), "little")
        index = json.loads(source.read_at(length, size - 8 - length))
        starts = np.cumsum([0, *(sum(sizes) for sizes in index)]).tolist()

        def chunk(i: int, dtype: str) -> np.ndarray:
            data, planes = source.read_at(starts[i + 1] - starts[i], starts[i]), []
            for n in index[i]:
                planes.append(data[:n])
                data = data[n:]
            return from_planes(planes, dtype)

        docs, counts = chunk(len(index) - 2, "<i8"), chunk(len(index) - 1, "<i8")
        block, ready, at = 0, b"", 0
        for doc, count in zip(docs.tolist(), counts.tolist()):
            parts = [ready[at : at + 4 * count]]
            at += 4 * count
            while at > len(ready):
                at -= len(ready)
                ready = chunk(block, "<u4").tobytes()
                block += 1
                parts.append(ready[:at])
            yield doc, b"".join(parts)


def write_token_files(
    docs: DataFrame,
    folder: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode whole texts, each followed by ``end_id``, and write them in ascending id order.

    Returns the written list of files: path, first_doc, documents, tokens and
    ``start``, the tokens in all files before.  Files are named anew in every
    attempt of a task and count only when listed, so a lost executor leaves at
    most files that nobody reads.  ``folder`` must be shared by the cluster
    (default: the checkpoint folder).  Null texts are empty; rows without an
    id take no part; repeated rows are written each.
    """
    spark, path = docs.sparkSession, tokenizer or byte_level_file()
    folder = folder or new_run_dir(spark, "tokens")
    target = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    target = target.replace("file:/", "file:///", 1) if target.startswith("file:/") and not target.startswith("file://") else target
    end = pack_ids([end_id])
    share_package_with_workers(spark)

    def write(batches):
        out = name = None
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                encoded = file_encoder(path, keeps_space=True)(part["text"].to_pylist())
                for doc, ids in zip(part["doc_id"].to_pylist(), encoded):
                    if out is None:
                        name = f"{target}/{uuid.uuid4().hex}.planes"
                        out = TokenFile(name)
                    out.add(doc, ids + end)
        if out is not None:
            out.close()
            row = [[name], [out.docs[0]], [len(out.docs)], [sum(out.counts)]]
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, FILES)], schema=FILES)

    ordered = texts_of(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, from_arrow_schema(FILES)).write.parquet(f"{target}/files")
    files = spark.read.schema(from_arrow_schema(FILES)).parquet(f"{target}/files")
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame) -> DataFrame:
    """Read listed files back: doc_id, start, n_tokens and ids_crc32 of every document."""

    def read(batches):
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                for doc, ids in read_token_file(path):
                    rows.append((doc, start, len(ids) // 4, zlib.crc32(ids)))
                    start += len(ids) // 4
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=DOCUMENTS)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=DOCUMENTS)

    spread = max(1, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return files.select("path", "start").repartition(spread, "path").mapInArrow(read, from_arrow_schema(DOCUMENTS))
