import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from loadlens.llm import neighbours


def test_finds_the_nearest_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 40)
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((2000, 24)).astype("f4") + 3 * rng.standard_normal((12, 24)).astype("f4")[rng.integers(0, 12, 2000)]
    vectors[50:80] = vectors[0]
    odd = [(5000, None), (5100, []), (5200, [0.0] * 24), (5300, [float("nan")] * 24), (5400, [1.0, None]),
           (5500, [float("inf"), 1.0]), (None, [1.0] * 24), (6000, [1.0, 2.0]), (6001, [1.0, 3.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd,
                                  "vec_id long, embedding array<float>").withColumn("rank", F.lit("clash"))
    rows = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0, k=10).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == {*range(0, 2000, 100), 6000} and found[6000] == [(1, 6001, 1.0)]
    wide, right = vectors.astype("f8"), 0
    for query in range(0, 2000, 100):
        distance = np.sqrt(((wide - wide[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(2000), distance))[:10]
        assert [rank for rank, _, _ in found[query]] == list(range(1, 11))
        assert all(np.isclose(score, distance[i], rtol=1e-12) for _, i, score in found[query])
        right += len({i for _, i, _ in found[query]} & set(best.tolist()))
    assert right >= 0.99 * 200
    assert [i for _, i, _ in found[0]] == list(range(50, 60))


def test_a_repeated_query_is_searched_for_once(spark):
    rows = [(0, [1.0, 1.0]), (0, [1.0, 1.0]), (1, [1.0, 2.0]), (2, [1.0, 4.0]), (3, [1.0, 9.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 0, k=2).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 3.0)]


def test_cells_hold_the_neighbours_of_clustered_vectors():
    """Few of many cells are visited, and codes alone rarely lose a neighbour."""
    rng = np.random.default_rng(6)
    vectors = 4 * rng.standard_normal((40, 32))[rng.integers(0, 40, 4000)] + rng.standard_normal((4000, 32))
    cells = neighbours.fit_cells(vectors[:1280], 40, k=10)
    assert 1 <= cells.visits <= 10
    cell, codes, norms, own = neighbours.encode(vectors, cells)
    table = pd.DataFrame({"vec_id": np.arange(4000), "same": 0, "code": [c.tobytes() for c in codes], "norm": norms, "own": own})
    asked = pd.concat(neighbours._asked(cells)(iter([pd.DataFrame({"vec_id": np.arange(0, 4000, 100), "embedding": list(vectors[::100])})])))
    found, compared = set(), 0
    for one, wanted in asked.groupby("cell"):
        near = neighbours.possible_neighbours(table[cell == one], wanted, k=10)
        found |= set(zip(near["query_id"], near["vec_id"]))
        compared += len(near)
    right = 0
    for query in range(0, 4000, 100):
        distance = ((vectors - vectors[query]) ** 2).sum(axis=1)
        right += sum((query, i) in found for i in np.argsort(distance)[1:11])
    assert right >= 0.95 * 400 and compared < 0.1 * 40 * 4000


def test_many_equal_vectors_do_not_hide_others(spark):
    rows = [(i, [1.0, 2.0]) for i in range(1, 400)] + [(500, [1.0, 2.5]), (0, [1.0, 2.6])] + [(501, [1.0, 2.7])] * 3
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id").isin(0, 3), k=6).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found] == [500, 501, 501, 501, 1, 2] + [1, 2, 4, 5, 6, 7]


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(table, F.lit(True)).count() == 0
