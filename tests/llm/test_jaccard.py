import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadlens.llm import jaccard


def plain_set(text, size=4):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(sets):
    """Index of the first set that each set is linked to, by comparing all pairs."""
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def invented(rng, families=25):
    """Texts made up for the test: families of edited copies, short texts and passages that many quote."""
    passage = " ".join(f"quote{i}" for i in range(60))
    texts = [None, "", " \n", "one", "One", "two words", "a b c d", "a b c d e", "A B C D"]
    for f in range(families):
        base = [f"f{f}w{i}" for i in range(rng.choice([6, 9, 30, 100, 400]))]
        for _ in range(rng.choice([1, 2, 3, 12])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40 * 2)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy) + (" " + passage if rng.random() < 0.4 else ""))
    return texts + texts[10:14]


@pytest.mark.parametrize("text", [None, " \t", "one", "One two", "a b c d a b c d a b", "É é x\x85y\tz w v u"])
def test_shingle_set(text):
    assert len(jaccard.shingle_set(text)) == len(plain_set(text))


def test_groups_equal_comparing_all_pairs(make_docs):
    texts = invented(random.Random(7))
    rows = {r.doc_id: r for r in jaccard.similar_documents(make_docs(list(enumerate(texts)))).collect()}
    sets = [plain_set(t) for t in texts]
    assert [rows[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert [rows[i].component_id for i in range(len(texts))] == plain_groups(sets)


@pytest.mark.parametrize("most", [200, 3000])
def test_crowded_regions_are_cut_without_losing_links(spark, most):
    """All sets start in one region, far more than a task may hold."""
    rng = random.Random(most)
    texts = [t for t in invented(rng, 12) if t and t.strip()]
    hashes = {tuple(jaccard.shingle_set(t).view(np.int64).tolist()) for t in texts}
    rows = [(i, list(h)) for i, h in enumerate(sorted(hashes))]
    sets = spark.createDataFrame(rows, jaccard.SETS)
    places = sets.select(F.lit(1).cast("long").alias("region"), "set_id", F.size("shingles").cast("long").alias("n_shingles"))
    links = {(r.a, r.b) for r in jaccard.all_links(places, sets, most).collect()}
    members = [set(h) for _, h in rows]
    assert all(100 * len(members[a] & members[b]) >= 85 * len(members[a] | members[b]) for a, b in links)
    root = list(range(len(rows)))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    assert root == plain_groups(members)


def test_missing_and_repeated_ids(make_docs):
    body = " ".join(f"w{i}" for i in range(200))
    docs = make_docs([(None, body), (7, body + " end"), (9, None), (None, None), (3, "other text"), (3, "other text"), (5, body)])
    found = sorted((r.doc_id or -1, r.component_id or -1) for r in jaccard.similar_documents(docs).collect())
    assert found == [(-1, -1), (-1, 5), (3, 3), (3, 3), (5, 5), (7, 5), (9, 9)]
    assert jaccard.similar_documents(make_docs([])).count() == 0
