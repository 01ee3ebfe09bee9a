import random
import zlib
from collections import Counter

from loadlens.llm.sharding import shard_by_bytes, write_shards

TEXTS = ["a" * 50, "é" * 20, None, "", "b" * 400, *("c" * n for n in range(60))]


def test_shards_are_contiguous_and_balanced(make_docs):
    rows = shard_by_bytes(make_docs(list(enumerate(TEXTS))), 4).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    for r in rows:
        raw = (TEXTS[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    shards = [r.shard for r in rows]
    assert shards == sorted(shards) and set(shards) == {0, 1, 2, 3}
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for s in range(4):
        assert [r.slot for r in rows if r.shard == s] == list(range(shards.count(s)))


def test_shards_equal_one_pass_over_all_documents(make_docs):
    """A document's shard is where its middle byte falls among equal parts of all bytes."""
    rng = random.Random(6)
    docs = [(i * 3 % 500, "x" * rng.choice([0, 5, 80, 3000])) for i in range(500)]
    for shards in (1, 7, 16):
        total, before, expected, slots = sum(len(t) + 1 for _, t in docs), 0, [], Counter()
        for doc_id, text in sorted(docs):
            shard = (2 * before + len(text) + 1) * shards // (2 * total)
            expected.append((doc_id, shard, slots[shard]))
            before, slots[shard] = before + len(text) + 1, slots[shard] + 1
        rows = shard_by_bytes(make_docs(docs, parts=5), shards).collect()
        assert sorted((r.doc_id, r.shard, r.slot) for r in rows) == expected


def test_repeated_and_missing_ids_get_slots_of_their_own(make_docs):
    rows = shard_by_bytes(make_docs([(None, "x"), (None, "x"), (7, "same"), (7, "same"), (7, "other")]), 2).collect()
    assert len(rows) == 5 and len({(r.shard, r.slot) for r in rows}) == 5
    assert shard_by_bytes(make_docs([]), 2).count() == 0


def test_written_shards_hold_all_documents(make_docs, spark, tmp_path):
    docs = make_docs(list(enumerate(TEXTS)))
    write_shards(docs, shard_by_bytes(docs, 3), f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert sorted((r.doc_id, r.text) for r in back) == list(enumerate(TEXTS))


def test_written_shards_replace_columns_of_the_same_name(make_docs, spark, tmp_path):
    docs = make_docs([(1, "a"), (None, "b"), (2, None)]).withColumnsRenamed({"source": "shard", "size": "slot"})
    write_shards(docs, shard_by_bytes(docs, 2), f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(back.columns) == ["doc_id", "shard", "slot", "text"]
    assert {(r.doc_id, r.text) for r in back.collect()} == {(1, "a"), (None, "b"), (2, None)}
