import itertools

import pytest
from pyspark.sql import functions as F

from loadlens.llm.mixing import capped_targets, mix_report, mixed_documents, route_words


def test_targets_share_by_weight_up_to_the_limit():
    assert capped_targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert capped_targets([590, 10, 0], [1, 2, 3]) == [570, 30, 0]
    assert capped_targets([], []) == [] and capped_targets([0, 0], [1, 2]) == [0, 0]


def cost(passes, size):
    return sum(k * min(max(passes - k * size, 0), size) for k in range(3))


def test_flow_fills_quotas_at_least_cost():
    """All ways to send units of three overlapping patterns to two sources."""
    patterns = {"x": (2, ["a"]), "xy": (3, ["a", "b"]), "y": (1, ["b"])}
    for quotas in ({"a": 4, "b": 4}, {"a": 7, "b": 1}, {"a": 1, "b": 9}, {"a": 12, "b": 9}):
        best = None
        for x, xa, xb, y in itertools.product(range(7), range(10), range(10), range(4)):
            if xa + xb <= 9 and x + xa <= quotas["a"] and y + xb <= quotas["b"]:
                key = (-(x + xa + xb + y), cost(x, 2) + cost(xa + xb, 3) + cost(y, 1))
                best = min(best or key, key)
        taken = route_words(patterns, quotas)
        assert (-sum(taken.values()), sum(cost(taken[p], size) for p, (size, _) in patterns.items())) == best


def test_every_source_meets_its_target(make_docs):
    docs = [(i, "w \t" * (i % 9), None if i % 10 == 0 else f"s{i % 3}" if i % 4 else "Z") for i in range(900)]
    rows = mix_report(make_docs([*docs, (1000, None, "s1"), (1001, " \n", "only empty")])).collect()
    assert len(rows) == 902
    by_source = {}
    for r in rows:
        text, source = next(((t, s) for i, t, s in docs if i == r.doc_id), ("", None))
        assert r["size"] == len(text.split()) and r.taken in {k * r["size"] for k in range(4)}
        if r.doc_id < 1000:
            by_source.setdefault(source, []).append(r)
    total = sum(r["size"] for r in rows)
    weight = dict(zip(["Z", "only empty", "s0", "s1", "s2", None], [1, 2, 3, 1, 2, 3]))
    sizes = {s: sum(r["size"] for r in rs) for s, rs in by_source.items()} | {"only empty": 0}
    targets = dict(zip(weight, capped_targets([sizes[s] for s in weight], list(weight.values()))))
    assert sum(targets.values()) == pytest.approx(total)
    for source, found in by_source.items():
        assert {(r.source_size, r.target) for r in found} == {(sizes[source], targets[source])}
        assert abs(sum(r.taken for r in found) - targets[source]) <= 8


def test_rows_without_an_id_are_told_apart_by_their_text(make_docs):
    docs = make_docs([(None, f"w{i} " * 5, "ab"[i % 2]) for i in range(400)])
    rows = mix_report(docs, weights=(1, 3)).collect()
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 5


def test_mixed_documents_repeat_as_reported(make_docs):
    docs = make_docs([(i, "w " * (i % 5 + 1), "ab"[i % 7 == 0]) for i in range(300)])
    wanted = {r.doc_id: r.taken // r["size"] for r in mix_report(docs).collect()}
    mixed = mixed_documents(docs)
    ids = [r.doc_id for r in mixed.collect()]
    assert mixed.columns == docs.columns and {i: ids.count(i) for i in range(300)} == wanted
    assert mixed_documents(make_docs([])).count() == 0 == mix_report(make_docs([])).count()


def test_documents_of_several_sources_serve_any_of_them(make_docs):
    sources = ["a", "a,b", "a", "b,a,b"]
    docs = make_docs([(i, "w " * 5, sources[i % 4]) for i in range(400)]).withColumn("source", F.split("source", ","))
    assert sorted(r.doc_id for r in mixed_documents(docs, weights=(1, 1)).collect()) == list(range(400))
    mixed = mixed_documents(docs, weights=(1, 3))
    taken = [r.doc_id % 2 for r in mixed.collect()]
    assert mixed.schema == docs.schema
    assert abs(taken.count(0) - 100) <= 1 and abs(taken.count(1) - 300) <= 1


def test_documents_without_sources_are_a_source_of_their_own(make_docs):
    docs = make_docs([(i, "w " * 5, "abc"[i % 3]) for i in range(300)]).withColumn(
        "source", F.when(F.col("source") == "a", F.array("source")).when(F.col("source") == "b", F.array().cast("array<string>")))
    taken = [r.doc_id % 3 for r in mixed_documents(docs, weights=(1, 1)).collect()]
    assert abs(taken.count(0) - 150) <= 1 and abs(taken.count(1) + taken.count(2) - 150) <= 1
