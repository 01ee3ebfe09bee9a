import hashlib
import math
import random

import pytest

from loadlens.llm.digests import digest, edited_digests, likeness

WORDS = [f"{a}{b}{c}" for a in ("ka", "ri", "mon", "té") for b in ("lu", "sha", "pe") for c in ("n", "st", "ro", "ö")]


def prose(seed, words=300):
    return " ".join(random.Random(seed).choices(WORDS[seed % 3::3], k=words))


def plain_digest(text):
    """Length step and quartiles per bucket, by a loop over every three bytes."""
    raw, counts = text.encode(), [0] * 128
    for a, b, c in zip(raw, raw[1:], raw[2:]):
        mixed = (a * 0x9E3779B1 + b * 0x85EBCA77 + c * 0xC2B2AE3D) % 2**32
        counts[(mixed ^ mixed >> 15) * 0x27D4EB2F % 2**32 >> 25] += 1
    edges = [sorted(counts)[i] for i in (31, 63, 95)]
    step = min(255, int(math.log(len(raw)) / math.log(1.2)) + 1) if raw else 0
    return step, [sum(n > edge for edge in edges) for n in counts]


@pytest.mark.parametrize("text", ["", "a", "abc", "é" * 500, prose(4), prose(5, 9000)])
def test_digest_and_likeness_equal_counting_one_by_one(text, monkeypatch):
    monkeypatch.setattr("loadlens.llm.digests.BYTES_AT_ONCE", 1000)
    step, quartiles = plain_digest(text)
    assert digest(text) == f"{step:02x}" + "".join(f"{int(''.join(f'{q:02b}' for q in quartiles), 2):064x}")
    other_step, others = plain_digest(prose(7))
    apart = abs(step - other_step) + sum(abs(a - b) for a, b in zip(quartiles, others))
    assert likeness(digest(text), digest(prose(7))) == pytest.approx(max(0, 1 - apart / 160))


def test_edited_texts_in_a_ring_by_descending_id(make_docs):
    texts = {i: prose(i, 5 * i) for i in range(40)} | {40: None, 41: "", 42: "é", 43: prose(1, 4000)}
    order = sorted(texts, reverse=True)
    rows = {r.doc_id: r for r in edited_digests(make_docs(list(texts.items()))).collect()}
    assert set(rows) == set(texts)
    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, other, r = texts[doc_id] or "", texts[following] or "", rows[doc_id]
        edited = text[:len(text) - len(text) // 2] + other[:len(text) // 2]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (digest(text), digest(edited))
        assert r.near_edited == pytest.approx(likeness(digest(text), digest(edited)))
        assert r.near_next == pytest.approx(likeness(digest(text), digest(other)))


def test_few_and_repeated_rows(make_docs):
    one = edited_digests(make_docs([(1, "abcd")])).collect()
    assert [(r.near_edited < 1 or r.fingerprint == r.edited_fingerprint, r.near_next) for r in one] == [(True, 1.0)]
    assert one[0].edited_sha256 == hashlib.sha256(b"abab").hexdigest()
    assert edited_digests(make_docs([(1, "a"), (1, "a"), (None, "b"), (None, None)])).count() == 4
    assert edited_digests(make_docs([])).count() == 0


def test_likeness_falls_with_the_share_of_changed_text():
    for seed in range(20):
        text, other = prose(seed), prose(seed + 1)
        half = text[:len(text) // 2] + other[len(text) // 2:]
        assert 1.0 == likeness(digest(text), digest(text)) > likeness(digest(text), digest(half)) > likeness(digest(text), digest(other)) >= 0
