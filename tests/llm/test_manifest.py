import hashlib

import pytest
from pyspark.sql import functions as F

from loadlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(nodes):
    """Root and, per node, the siblings on each level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            first = i // 16 * 16
            proof.append((*nodes[first:i], *nodes[i + 1:first + 16]))
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], proofs


def plain_manifest(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(row), row[0]))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, _, leaf, _ in sorted(sources[s], key=lambda r: r[:3])]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    return sorted((leaf, -1 if doc_id is None else doc_id, trees[s][0], root, digest("".join(h for level in proof + top for h in level)))
                  for s, top in zip(names, above)
                  for (_, _, leaf, doc_id), proof in zip(sorted(sources[s], key=lambda r: r[:3]), trees[s][1]))


@pytest.fixture(scope="module")
def rows():
    """Sources of 1 to 5,000 rows: one node alone, runs cut short, several blocks and a lone last leaf."""
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "é": 256, "z": 257, "hot": 4097}
    found = [(i, source, None if i % 7 == 0 else "en", i, ["Text", None, "", "ÄB c"][i % 4] and f"Text {i} é", "clash")
             for source, size in sizes.items() for i in range(len(source or "") * 10_000, len(source or "") * 10_000 + size)]
    return found + [(None, "b", None, None, None, None), (None, "b", None, None, None, None), (20_001, "b", "x", 1, "again", None)]


def test_equals_a_plain_tree(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.manifest(docs).select("leaf", F.coalesce("doc_id", F.lit(-1)), "subroot", "root",
                                           manifest.proof_digest(F.col("siblings")))
    assert sorted(map(tuple, found.collect())) == plain_manifest(rows)


def test_proofs_lead_from_a_document_to_the_root(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("other", manifest.leaf_digest("doc_id", F.lit("changed")))
    found = manifest.manifest(docs, carried=("other",))
    held = found.select((manifest.folded(F.col("leaf"), F.col("siblings")) == F.col("root")).alias("right"),
                        (manifest.folded(F.col("other"), F.col("siblings")) == F.col("root")).alias("wrong"))
    assert held.where("right and not wrong").count() == len(rows)


def test_small_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.manifest(none).count() == 0
    only = manifest.manifest(spark.createDataFrame([(4, None, None, None, None, None)], SCHEMA)).first()
    assert only.leaf == only.subroot == only.root == plain_leaf((4, None, None, None, None)) and only.siblings == []
