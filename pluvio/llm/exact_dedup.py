"""Exact duplicates: group by a 128-bit content hash, then compare the texts inside groups."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.common import join_ids, keep, map_texts, texts_of

DIGESTS = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary()), ("text_sha256", pa.string())])


def content_hash(text: bytes) -> bytes:
    """The 128-bit hash that documents are grouped by."""
    return hashlib.md5(text, usedforsecurity=False).digest()


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[bytes], bytes] = content_hash,
) -> DataFrame:
    """One row per document: which copy of its text stays, and how many there are.

    Texts are equal when identical after lower-casing A-Z only; a null text is
    an empty one.  Of equal texts the largest id stays.  Columns: doc_id,
    keep_id, group_size, kept, text_sha256 (of the lower-cased text).
    Rows without an id take no part; repeated rows of one id count as copies
    and share its verdict.  An empty table gives an empty result.

    Only digests are shuffled for most documents.  The texts of documents
    that share a digest are compared byte for byte, as a grouping key, so a
    group of any size collapses before the shuffle; texts that collide are
    grouped by text instead.
    """
    texts = texts_of(docs, id_col, text_col)

    def hashed(ids: list[int], batch: list[str]) -> dict:
        lowered = [t.encode().lower() for t in batch]
        return {
            "doc_id": ids,
            "digest": [digest(t) for t in lowered],
            "text_sha256": [hashlib.sha256(t).hexdigest() for t in lowered],
        }

    marked = keep(map_texts(texts, hashed, DIGESTS), "digests")
    groups = marked.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    shared = keep(groups.where("group_size > 1").join(marked, "digest").select("doc_id", "digest").distinct(), "shared")
    members = join_ids(texts, shared, "inner").withColumn("text", _ascii_lower("text"))
    variants = members.groupBy("digest", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    several = variants.groupBy("digest").count().where("count > 1").select("digest")
    collisions = keep(variants.join(several, "digest"), "collisions")
    found = marked.join(groups, "digest")
    if not collisions.isEmpty():
        apart = members.join(collisions, ["digest", "text"]).select("doc_id", "keep_id", "group_size").distinct()
        found = found.join(collisions.select("digest").distinct(), "digest", "left_anti").unionByName(
            marked.join(collisions.select("digest").distinct(), "digest", "left_semi").join(apart, "doc_id")
        )
    return found.select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each text: those whose text another document keeps go, and so do further
    rows of the id that keeps it; all columns stay."""
    copies = exact_duplicates(docs, id_col, text_col).where("group_size > 1").select("doc_id", "kept", "text_sha256")
    copies = keep(copies, "copies")
    dropped = copies.where("NOT kept").select("doc_id").distinct()
    left = join_ids(docs, keep(dropped, "dropped"), "left_anti", id_col)
    stored = copies.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1")
    again = keep(stored.select("doc_id").distinct(), "stored-again")
    if again.isEmpty():
        return left
    several = join_ids(left, again, "left_semi", id_col).withColumn(SAME, _ascii_lower(F.coalesce(text_col, F.lit(""))))
    return join_ids(left, again, "left_anti", id_col).unionByName(several.dropDuplicates([id_col, SAME]).drop(SAME))


#: The compared text, named so that it does not meet the documents' own columns.
SAME = "__same_text"


def _ascii_lower(column: str | Column) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
