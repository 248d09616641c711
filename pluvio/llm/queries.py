"""The corpus operators applied to given tables; every function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm import (
    decontamination, exact_dedup, neighbours, packing, prefix_bpe, quality, simhash, substring_dedup, token_files, toxicity, url_reputation,
)
from pluvio.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, chosen by their id: their labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    vectors = _read(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    decoded = prefix_bpe.decode_ids(prefix_bpe.encode_texts(_read(spark, data_dir, "documents")))
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds."""
    return substring_dedup.deduplicated_texts(_read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from trusted good ones."""
    docs = _read(spark, data_dir, "documents")
    trusted = _read(spark, data_dir, "labels").where("quality = 1").where(~held_out())
    scores = quality.quality_scores(docs, trusted)
    return _judged(scores, 0.3)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled ones."""
    docs = _read(spark, data_dir, "documents")
    return _judged(toxicity.toxicity_scores(docs, toxicity_model(spark, docs, data_dir)), 0.5)


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicWords | None:
    return toxicity.fit_toxicity(docs, _read(spark, data_dir, "labels").where(~held_out()))


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and the reputation of its host."""
    return url_reputation.judge_urls(_read(spark, data_dir, "pages"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_dedup.exact_duplicates(_read(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_read(spark, data_dir, "documents"))


def written_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files, and report each document as read back."""
    return token_files.read_documents(token_files.write_token_files(_read(spark, data_dir, "documents")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(_read(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words stand in passages of benchmark items, and in which."""
    found = decontamination.benchmark_passages(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", decontamination.covered_words("passages").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )
