"""Turns raw documents into packed training sequences, stage by stage.

``STAGES`` names the stages in order. Each takes the session, the documents that
its predecessor kept and the dataset folder, and returns a DataFrame. All but
the last return documents in their original columns. ``run`` applies them to the
documents of a folder, each stage reading the Parquet files that the one before
has written to the shared checkpoint folder.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadlens.llm import mixing, packing, queries, simhash, toxicity
from loadlens.session import checkpoint_root
from loadlens.llm.tokens import word_vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model scores below 0.5."""
    model = toxicity.fit_toxicity(docs, queries.training_labels(spark, root))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id."""
    return simhash.first_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the source weights 1, 2, 3 ask for, up to three times each."""
    return mixing.mixed_documents(docs, weights=(1, 2, 3))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, word_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, root)
