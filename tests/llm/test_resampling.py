import hashlib
import math
import random
import re
import zlib
from collections import Counter

from loadlens.llm import resampling


def plain_features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def plain_sample(docs, target, percent):
    """(doc_id, n_features, weight, score, rank) by a loop over all documents."""
    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % 10_000 for t in texts for f in plain_features(t)[0])

    s, t = counts(text for _, text in docs), counts(target)
    all_s, all_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(10_000)]
    rows = []
    for doc_id, text in docs:
        features, words = plain_features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10_000] for f in features)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(features), weight, score, words))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    rank = {id(r): i + 1 for i, r in enumerate(able[:len(able) * percent // 100])}
    return sorted((-1 if r[0] is None else r[0], *r[1:4], rank.get(id(r), 0)) for r in rows)


def found(sample):
    return sorted((-1 if r.doc_id is None else r.doc_id, r.n_features, r.weight, r.score, r["rank"] or 0) for r in sample.collect())


def test_equals_a_loop_over_all_documents(make_docs):
    rng = random.Random(3)
    words = ["Alpha", "beta", "Ünï", "9", "x-y", "delta\n", "日本", "ZETA"]
    docs = [(i, " ".join(rng.choices(words, weights=[1 + i % 5, 2, 1, 1, 1, 1, 1, 3], k=rng.choice([0, 2, 19, 20, 60, 300]))))
            for i in range(300)]
    docs += [(300, None), (301, ""), (302, "... !"), (None, "beta " * 30)]
    target = ["alpha beta " * 40, None, "zeta ünï"]
    sample = resampling.resample(make_docs(docs), make_docs(list(enumerate(target))), 10)
    assert found(sample) == plain_sample(docs, target, 10)


def test_long_texts_are_read_in_stretches(monkeypatch):
    text = "One two, three4 é five " * 50
    whole = sorted(zlib.crc32(f.encode()) % 10_000 for f in plain_features(text)[0])
    for size in (1, 5, 17, 100, 10_000):
        monkeypatch.setattr(resampling, "BYTES_AT_ONCE", size)
        parts = list(resampling.feature_buckets(text))
        assert sum(n for n, _ in parts) == 250 and sorted(b for _, found in parts for b in found) == whole


def test_highest_rows_among_many_ties(spark):
    rows = [(i, None if i % 50 == 0 else i // 3, (i * 7919) % 11) for i in range(500)]
    table = spark.createDataFrame(rows, "_row long, doc_id long, score long").repartition(6)
    order = sorted(rows, key=lambda r: (-r[2], r[1] is None, r[1] or 0, r[0]))
    for many in (0, 1, 2, 47, 250, 499, 500):
        assert {r._row for r in resampling.highest(table, many).collect()} == {r[0] for r in order[:many]}


def test_repeated_documents_and_empty_tables(make_docs):
    twice = resampling.resample(make_docs([(5, "same words " * 20)] * 4), make_docs([]), 50)
    assert sorted(r["rank"] or 0 for r in twice.collect()) == [0, 0, 1, 2]
    assert resampling.resample(make_docs([]), make_docs([(1, "a b")]), 50).count() == 0
