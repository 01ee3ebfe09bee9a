import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from loadlens.llm import simhash
from loadlens.llm.components import connected_components


def plain_fingerprint(text, size=4):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=4):
    """Least index that each index is linked to."""
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= distance:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root] if new < old else [old if r == new else r for r in root]
    return root


@pytest.mark.parametrize("text", [None, "", " \n", "one", "One two THREE", "a b c d", "a b c d e a b c d e", "É é Ünï  x\x85y\tz w"])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_anchors_are_all_within_two_bits():
    nearest, _ = simhash._codewords_near()
    every = (np.unique(nearest)[:, None] | np.arange(64) << 15).ravel()
    values = np.random.default_rng(5).integers(0, 1 << 21, 200)
    for value, row in zip(values, simhash.anchors(values)):
        found = row[row >= 0].tolist()
        assert sorted(found) == sorted(every[np.bitwise_count(every ^ value) <= 2].tolist())


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 2])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, crowded):
    """Fingerprints stand for texts here, so that chains and bit distances can be chosen."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(11)
    prints = [0, 0b1111, 0b11111]
    for _ in range(40):
        prints.append(rng.getrandbits(64))
        for _ in range(rng.randrange(6)):
            changed = prints[-1]
            for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5, 6])):
                changed ^= 1 << bit
            prints.append(changed)
    prints += prints[:20]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long").repartition(4)
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, words: docs)
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(table).collect()}
    assert [found[i] for i in range(len(prints))] == components(prints)


def test_crowded_anchors_are_split_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 30)
    rng = random.Random(3)
    near = [sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(60)]
    far = [rng.getrandbits(42) << 21 for _ in range(240)]
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in near + far})
    rows = [(anchor, p) for p in prints for anchor in (0, 1 << 21)]
    groups = {}
    for r in simhash.split_crowded(spark.createDataFrame(rows, "anchor long, fingerprint long")).collect():
        groups.setdefault(r.anchor, set()).add(r.fingerprint)
    assert max(map(len, groups.values())) <= 90
    for i, a in enumerate(prints):
        for b in prints[:i]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                assert any(a in g and b in g for g in groups.values())


def test_documents(make_docs):
    body = " ".join(f"w{i}" for i in range(300))
    docs = make_docs([(4, body), (2, body + " end"), (9, body), (5, "other text here now"), (None, ""), (7, None), (5, "other text here now")])
    found = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(-1, 7), (2, 2), (4, 2), (5, 5), (5, 5), (7, 7), (9, 2)]
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 5, 7]
    assert simhash.near_duplicates(make_docs([])).count() == 0


def test_kept_rows_do_not_depend_on_how_files_are_split(spark, make_docs, tmp_path):
    """As when cores come or go between the fingerprints and the result."""
    texts = [" ".join(f"d{i // 2}w{j}" for j in range(50)) for i in range(40)]
    make_docs(list(enumerate(texts)), parts=8).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "8")
        kept = simhash.first_of_each_group(docs)
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 40, 2))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(100, i) for i in range(70, 99)] + [(3, 3)]
    random.Random(2).shuffle(links)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    found = {**{r: r for r in found.values()}, **found}
    assert {found[i] for i in range(20, 61)} == {20} and {found[i] for i in [*range(70, 99), 100]} == {70}
