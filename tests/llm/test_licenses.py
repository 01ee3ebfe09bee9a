import math
import random
import re

import pytest

from loadlens.llm.licenses import CONTAINMENT, PHRASES, TEMPLATES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [
    None, "", " ., ", "Plain prose.\nReleased under the MIT License.",
    "Licensed under CC BY-NC 4.0. cc by nc cc by nc", "under the mit\nlicense under the MIT license",
    "Apache License, Version 2", "LICENSED by us, under version 2.0 of the Apache License", "cc byé nc",
    "The GNU General license, version 3: this public work is, was and stays licensed under it",
    "By the GNU General license, version 3, this public work is licensed under", "Licensed under version 2.0 of the Apache License",
    "This work is licensed under the GNU General Public License, version 3.\n" * 3 + "é" * 9,
    "This work is licensed under the General Public License, version 3.",
    "word " * 3000 + "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
]


def expected(text, templates=TEMPLATES):
    words = WORD.findall((text or "").lower())
    starts = {p: [i for i in range(len(words)) if words[i:i + len(p.split())] == p.split()] for p in PHRASES}
    places = [i for found in starts.values() for i in found]
    base = {PHRASES[p] for p, found in starts.items() if found}
    labels, best = set(base), float(bool(base))
    for label, template in templates:
        template = WORD.findall(template.lower())
        wanted, length = set(template), len(template) + len(template) // 4
        for i in range(len(words)):
            shared = len(wanted & set(words[i:i + length]))
            if shared >= math.ceil(len(wanted) * CONTAINMENT):
                labels.add(label)
                best = max(best, shared / len(wanted))
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), pytest.approx(best))


def test_labels_equal_comparing_every_passage_with_every_template(make_docs):
    rows = scan_licenses(make_docs([*enumerate(TEXTS), (3, TEXTS[3])])).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert tuple(r)[1:] == expected(TEXTS[r.doc_id]), TEXTS[r.doc_id]


def test_rows_that_share_an_id_have_labels_of_their_own(make_docs):
    texts = ["Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "Plain prose."]
    for doc_id in (1, None):
        rows = scan_licenses(make_docs([(doc_id, text) for text in texts])).collect()
        assert sorted(r.labels for r in rows) == ["", "cc-by-nc", "mit"]


def test_no_documents(make_docs):
    assert scan_licenses(make_docs([])).count() == 0
    assert scan_licenses(make_docs([(None, "cc by nc")])).first().labels == "cc-by-nc"


# Made up for the test: the usual notices, wrapped as in source files.
WRAPPED = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and",
    "bsd-3": "Redistribution and use in source and binary forms, with or without\n# modification, are permitted",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy",
    "gpl-3": "This work is licensed under the GNU General\nPublic License version 3",
}


def test_notices_wrapped_over_lines(make_docs):
    for before in (0, 35, 75):
        rows = scan_licenses(make_docs([(i, "word " * before + t) for i, t in enumerate(WRAPPED.values())])).collect()
        assert [r.labels for r in sorted(rows, key=lambda r: r.doc_id)] == list(WRAPPED)


def test_words_far_apart_are_no_notice(make_docs):
    text = (" word" * 100).join(["released", " under", " the", " mit", " license"])
    assert scan_licenses(make_docs([(1, text)])).first().labels == ""


def test_sentences_that_only_mention_the_words_have_no_label(make_docs):
    texts = ["The MIT group released its tools under the Apache License.",
             "Released under the GNU license by students of the MIT lab.", "Released under the Apache license by MIT."]
    assert {r.labels for r in scan_licenses(make_docs(list(enumerate(texts)))).collect()} == {""}


def test_templates_of_any_length_come_from_a_table(make_docs, spark):
    """Whole license texts, made up for the test; copies lack or swap some of their words."""
    rng = random.Random(5)
    texts = {f"own-{n}": [f"w{rng.randrange(n)}" for _ in range(n)] for n in (3, 30, 90, 700)}
    docs = []
    for words in texts.values():
        for lost in (0.0, 0.05, 0.3):
            copy = [w if rng.random() >= lost else "x" for w in words]
            at = rng.randrange(len(copy))
            docs.append("before " * rng.randrange(200) + " ".join(copy[at:] + copy[:at]) + " after" * 50)
    table = [(label, " ".join(words)) for label, words in texts.items()] + [("empty", " ")]
    templates = spark.createDataFrame(table, "label string, text string")
    rows = scan_licenses(make_docs(list(enumerate(docs))), templates).collect()
    assert len({r.labels for r in rows}) > 4
    for r in rows:
        assert tuple(r)[1:] == expected(docs[r.doc_id], table[:-1])
