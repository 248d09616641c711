"""Turns raw documents into packed training sequences, in stages that build on each other.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables, and
returns a DataFrame; ``run`` writes each stage's result and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.llm import exact_dedup, packing, simhash, substring_dedup, toxicity
from pluvio.llm.common import keep
from pluvio.llm.queries import toxicity_model
from pluvio.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; it learns from the labelled ones."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that an earlier document holds."""
    return substring_dedup.drop_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all that is left and place it in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("passage dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
