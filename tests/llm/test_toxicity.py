"""Toxic texts here are harmless invented words: "grobnak" and "vilz" stand for insults."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loadlens.llm import toxicity

CALM = [f"w{i}" for i in range(200)]


def made_up(count, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words, toxic = rng.choices(CALM, k=rng.randrange(5, 80)), int(rng.random() < 0.3)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Grobnak!", "vilz,"])
        rows.append((i, " ".join(words), toxic))
    return rows


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    h, mix = [xxh64_intdigest(w.encode()) for w in words], (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
    pairs = [a * mix[0] % 2**64 ^ b for a, b in zip(h, h[1:])] + [a * mix[1] % 2**64 ^ b for a, b in zip(h, h[2:])]
    return sorted({x * mix[2] % 2**64 >> 44 for x in h + pairs})


@pytest.mark.parametrize("text", [None, "", "one", "Two words", "É, é! A-b c_d 9 a b c d a b"])
def test_features_equal_hashing_one_by_one(text):
    assert toxicity.features(text).tolist() == plain_features(text)


def test_fit_equals_a_loop_over_coordinates():
    """FTRL-proximal as published, one coordinate at a time."""
    rows, alpha, beta, l1 = made_up(60, 3), 2.0, 1.0, 4.0
    z, n, bias, bias_n = defaultdict(float), defaultdict(float), 0.0, 0.0

    def weight(i):
        return 0.0 if abs(z[i]) <= l1 else -(z[i] - math.copysign(l1, z[i])) * alpha / (beta + math.sqrt(n[i]))

    for _ in range(3):
        for _, text, toxic in rows:
            w = {i: weight(i) for i in plain_features(text)}
            error = 1 / (1 + math.exp(-sum(w.values()) - bias)) - toxic
            for i in w:
                z[i] += error - (math.sqrt(n[i] + error**2) - math.sqrt(n[i])) / alpha * w[i]
                n[i] += error**2
            bias_n += error**2
            bias -= alpha / (beta + math.sqrt(bias_n)) * error
    model = toxicity.fit_ftrl([toxicity.features(t) for _, t, _ in rows], [toxic for _, _, toxic in rows])
    kept = {i: weight(i) for i in sorted(z) if weight(i)}
    assert model.coordinates.tolist() == list(kept) and model.bias == pytest.approx(bias)
    assert model.weights.tolist() == pytest.approx(list(kept.values()))


def test_held_out_texts_are_told_apart(make_docs, spark):
    rows = made_up(700, 1)
    docs = make_docs([(i, text) for i, text, _ in rows] + [(900, None), (901, ""), (902, "calm " * 30000 + "vilz")])
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 500] + [(3, None), (None, 1), (9999, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert 0 < len(model.weights) < 400
    score = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model)).collect()}
    right = sum((score[i] >= 0.5) == t for i, _, t in rows if i >= 500)
    assert right >= 190 and score[900] == score[901] < 0.5 < score[902]


def test_repeated_documents_do_not_change_the_model(make_docs, spark):
    rows = made_up(200, 2)
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    texts = [(i, text) for i, text, _ in rows]
    once, often = (toxicity.fit_toxicity(make_docs(docs), labels) for docs in (texts, texts + texts[:50] * 4))
    assert once.bias == often.bias and (once.weights == often.weights).all()


def test_long_training_texts_leave_room_for_fewer(make_docs, spark):
    rows = made_up(200, 4)
    texts = {i: " ".join(f"{text} {n}" for n in range(40)) if i % 20 == 0 else text for i, text, _ in rows}
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    bound, total, fitting = 12_000, 0, 0
    for r in labels.orderBy(F.xxhash64("doc_id")).collect():
        total += len(plain_features(texts[r.doc_id]))
        fitting += total <= bound
    assert 20 < fitting < 180
    docs = make_docs(list(texts.items()))
    bounded = toxicity.fit_toxicity(docs, labels, training_features=bound)
    fewer = toxicity.fit_toxicity(docs, labels, training_rows=fitting)
    assert bounded.bias == fewer.bias and (bounded.weights == fewer.weights).all()


def test_without_labels_every_score_is_zero(make_docs, spark):
    docs = make_docs([(1, "vilz"), (2, None)])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r[0] for r in docs.select(toxicity.toxicity_score(F.col("text"), model)).collect()} == {0.0}
