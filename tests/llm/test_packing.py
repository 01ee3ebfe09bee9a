import zlib

import numpy as np
from tokenizers import Tokenizer

from loadlens.llm import packing
from loadlens.llm.lengths import context_totals, length_histogram
from loadlens.llm.tokens import WordEncoder, word_vocabulary

TEXTS = ["One cat, two cats.", None, "", " \n\t ", "Straße übergroß déjà-vu don't 42!", "漢字 <|endoftext|> é Σας",
         "word " * 900, "One cat, two cats.", "x" * 5000]


def plain_ids(text):
    tokenizer = Tokenizer.from_file(word_vocabulary())
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_give_the_ids_of_the_whole_text():
    words = WordEncoder(word_vocabulary())
    for text in [*TEXTS, "a\x1cb \x85c　d", "K ²³ ŉ ß", "l'été, c'est-à-dire...", "(it's) 've"]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == plain_ids(text)


def test_pieces_restore_every_document(make_docs):
    window = 256
    docs = make_docs(list(enumerate(TEXTS)) + [(0, TEXTS[0]), (None, "no id")])
    rows = packing.pack_documents(docs, word_vocabulary(), window).collect()
    for number, text in enumerate(TEXTS):
        ids = np.array([*plain_ids(text), 2], dtype="<u4")
        pieces = sorted({(r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == number})
        assert sum(length for _, length, _ in pieces) == len(ids)
        for start, length, checksum in pieces:
            assert zlib.crc32(ids[start:start + length].tobytes()) == checksum
    assert sum(r.doc_id == 0 for r in rows) == 2 and sum(r.doc_id is None for r in rows) == 1
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= window


def test_each_piece_takes_the_tightest_open_window():
    rng = np.random.default_rng(3)
    lengths = np.sort(rng.integers(1, 65, 400))[::-1]
    numbers, offsets = packing.best_fit_decreasing(lengths, 64)
    room = []
    for length, number, offset in zip(lengths, numbers, offsets):
        fitting = [r for r in room if r >= length]
        if fitting:
            assert room[number] == min(fitting)
        else:
            assert number == len(room)
            room.append(64)
        assert offset == 64 - room[number]
        room[number] -= length


def test_empty_table(make_docs):
    assert packing.pack_documents(make_docs([]), word_vocabulary()).count() == 0
    assert context_totals(length_histogram(make_docs([]), word_vocabulary())).count() == 0


def test_context_totals_equal_counting_every_document(make_docs):
    docs = [(i, "cat " * n, source) for i, (n, source) in
            enumerate([(3, "a"), (3, "a"), (7, "a"), (0, "a"), (5, None), (1, None)])] + [(9, None, None)]
    rows = context_totals(length_histogram(make_docs(docs), word_vocabulary())).collect()
    lengths = {s: [len(plain_ids(t)) for _, t, of in docs if of == s] for s in ("a", None)}
    assert {(r.source, r.tokens) for r in rows} == {(s, n) for s, found in lengths.items() for n in found}
    for r in rows:
        every = lengths[r.source]
        assert r.documents == every.count(r.tokens) and r.tokens_total == sum(every)
        assert r.documents_cut == sum(n > r.tokens for n in every)
        assert r.tokens_kept == sum(min(n, r.tokens) for n in every)
        assert r.share_fitting == sum(n <= r.tokens for n in every) / len(every)
