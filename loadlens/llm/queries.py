"""Jobs over the tables of a dataset folder, one function per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loadlens.llm import (
    digests, jaccard, lengths, licenses, manifest, mixing, neighbours, packing, resampling, sharding, simhash, toxicity,
    urls)
from loadlens.llm.tokens import word_vocabulary


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens, a row per piece."""
    return packing.pack_documents(_table(spark, root, "documents"), word_vocabulary())


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, root, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def context_budget(spark: SparkSession, root: str) -> DataFrame:
    """Per source, what each context limit keeps of the documents' tokens."""
    histogram = lengths.length_histogram(_table(spark, root, "documents"), word_vocabulary())
    return lengths.context_totals(histogram)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it is in."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity labels to learn from; a fifth of the ids is kept for measuring."""
    return _table(spark, root, "labels").where(~held_out()).select("doc_id", "toxic")


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from the labels that are not held out."""
    docs = _table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, root))
    return (docs.select("doc_id", held_out().alias("held_out"),
                        toxicity.toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    return mixing.mix_report(_table(spark, root, "documents"), weights=(1, 2, 3))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def text_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents and of edited versions, with their likeness."""
    return digests.edited_digests(_table(spark, root, "documents"))


URL_LIST = [("net", "/", "block"), ("example.net", "/en/", "allow"),
            ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's verdict by the listed hosts and paths; unlisted pages are allowed."""
    listed = spark.createDataFrame(URL_LIST, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, root, "pages"), listed)


def shared_text_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of word shingles and the group it shares most of them with."""
    return jaccard.similar_documents(_table(spark, root, "documents"))


def target_sample(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the twentieth that is drawn by it."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"), percent=5)


def verified_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof in the dataset's hash tree, checked against what a recipient might hold.

    To show that the proofs tell changed texts, every fifth document, by a hash of
    its id, is checked as if it had arrived in lower case.
    """
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    received = F.when(changed, manifest.leaf_digest("doc_id", "source", "lang", "n_chars", lower))
    docs = _table(spark, root, "documents").withColumn("received", received)
    proofs = manifest.manifest(docs, carried=("received",))
    again = manifest.folded(F.coalesce("received", "leaf"), F.col("siblings"))
    return (proofs.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("siblings")).alias("proof_sha256"),
                          again.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
