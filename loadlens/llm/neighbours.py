"""Nearest neighbours by randomly rotated one-bit codes.

A bounded sample of the vectors gives the centres of coarse cells. Each vector is
encoded once: its offset from the nearest centre is scaled to length one and
turned by a random rotation into at least ``BITS`` dimensions, and the signs of
the coordinates are its code. Two numbers complete it: the offset's length and
the code's inner product with its vector.

A query is rotated likewise, rounded to four bits a coordinate and sent to the
cells nearest to it. There, counts of common bits estimate its inner product
with every code, with an error that the number of bits bounds. The bounds on the
distance decide which vectors can be among the nearest. Only these are fetched
and compared by their original coordinates, so no full vector moves before that.

How many cells a query visits is measured on the sample: enough to hold
``CELL_RECALL`` of the neighbours there. Vectors in clusters need few. Where
vectors hardly cluster, queries visit most cells, and the work grows with
queries times vectors, though only on codes.

Of equal vectors, only as many as can be among the nearest are compared. Crowded
cells are split, so a task holds at most ``BLOCK`` codes and ``BLOCK`` / 8 queries.

Vectors that are null, zero or empty, or hold null or non-finite components,
and rows without an id take no part. Distances exist between vectors of one
length only; the cells serve the most frequent length, and any other length has
one cell. Rows that share the query's id are not its neighbours, and an id that
repeats is searched for once, by the least of its vectors. An empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from loadlens.session import stored

BITS = 512
BLOCK = 1 << 18
SEED = 42
#: Estimates may err by this many deviations before a neighbour can be missed.
DEVIATIONS = 1.5
MOST_CELLS = 2048
SAMPLED_PER_CELL = 32
CELL_RECALL = 0.98
#: Rows encoded at once.
CHUNK = 1024
PLANES = 4

CODED = "length int, cell int, vec_id long, same long, code binary, norm double, own double"
ASKED = "length int, cell int, query_id long, planes binary, low double, step double, norm double"
FOUND = "query_id long, vec_id long, same long, nearest double, farthest double"


@dataclass(frozen=True)
class Cells:
    """Centres for vectors of one length, and how many of the nearest a query visits."""

    centres: np.ndarray
    visits: int

    def of_length(self, length: int) -> Cells:
        """These cells, or a single one around zero for vectors of another length."""
        return self if self.centres.shape[1] == length else Cells(np.zeros((1, length)), 1)


@lru_cache(maxsize=4)
def _signs(bits: int) -> np.ndarray:
    return np.random.default_rng(SEED).choice([-1.0, 1.0], (3, bits))


def rotated(vectors: np.ndarray) -> np.ndarray:
    """The vectors, padded with zeros to a power of two and turned by one random rotation.

    Three rounds of random signs and a Hadamard transform need no stored matrix.
    """
    rows, length = vectors.shape
    bits = max(BITS, 1 << (length - 1).bit_length())
    out = np.zeros((rows, bits))
    out[:, :length] = vectors
    for signs in _signs(bits):
        out *= signs
        half = 1
        while half < bits:
            pairs = out.reshape(rows, -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            half *= 2
        out = out.reshape(rows, bits) / np.sqrt(bits)
    return out


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1), 0)


def fit_cells(sample: np.ndarray, cells: int, k: int) -> Cells:
    """Centres by k-means, and the visits that find the sample's own neighbours.

    Neighbours in a sample lie farther away than among all vectors, so the
    visits err towards too many. Equal vectors count once: equal centres would
    part them by chance.
    """
    sample = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
    centres = sample[:cells].copy()
    for _ in range(5):
        cell = squared_distances(sample, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, sample)
        sizes = np.bincount(cell, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    cell = squared_distances(sample, centres).argmin(axis=1)
    asked = sample[-256:]
    near = np.argsort(squared_distances(asked, sample), axis=1)[:, 1:k + 1]
    place = np.argsort(np.argsort(squared_distances(asked, centres), axis=1), axis=1)
    visits = np.take_along_axis(place, cell[near], axis=1) + 1
    return Cells(centres, int(np.quantile(visits, CELL_RECALL, method="higher")) if visits.size else len(centres))


def encode(vectors: np.ndarray, cells: Cells) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cells, packed sign bits, distances from the centre, and codes' inner products with their vectors."""
    cell = squared_distances(vectors, cells.centres).argmin(axis=1)
    offsets = vectors - cells.centres[cell]
    norms = np.linalg.norm(offsets, axis=1)
    turned = rotated(offsets / np.where(norms > 0, norms, 1)[:, None])
    own = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
    return cell, np.packbits(turned > 0, axis=1), norms, np.where(norms > 0, own, 1)


def rounded(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows as ``low + step * n`` with n from 0 to 15: the bits of n in packed planes, low and step."""
    low = turned.min(axis=1)
    step = (turned.max(axis=1) - low) / (2**PLANES - 1)
    n = np.rint((turned - low[:, None]) / np.where(step > 0, step, 1)[:, None]).astype(np.uint8)
    return np.stack([np.packbits(n >> p & 1, axis=1) for p in range(PLANES)], axis=1), low, step


def _by_length(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    for batch in batches:
        for _, rows in batch.groupby(batch["embedding"].map(len)):
            for at in range(0, len(rows), CHUNK):
                part = rows.iloc[at:at + CHUNK]
                yield part, np.stack(part["embedding"]).astype(np.float64)


def _coded(cells: Cells):
    def encode_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, vectors in _by_length(batches):
            cell, codes, norms, own = encode(vectors, cells.of_length(vectors.shape[1]))
            yield pd.DataFrame({"length": vectors.shape[1], "cell": cell, "vec_id": rows["vec_id"].to_numpy(),
                                "same": rows["same"].to_numpy(), "code": [c.tobytes() for c in codes],
                                "norm": norms, "own": own})

    return encode_rows


def _asked(cells: Cells):
    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each cell that a query visits."""
        for rows, vectors in _by_length(batches):
            here = cells.of_length(vectors.shape[1])
            visited = np.argsort(squared_distances(vectors, here.centres), axis=1)[:, :here.visits]
            for query_id, vector, cell in zip(rows["vec_id"], vectors, visited):
                for at in range(0, len(cell), CHUNK):
                    some = cell[at:at + CHUNK]
                    offsets = vector - here.centres[some]
                    norms = np.linalg.norm(offsets, axis=1)
                    planes, low, step = rounded(rotated(offsets / np.where(norms > 0, norms, 1)[:, None]))
                    yield pd.DataFrame({"length": len(vector), "cell": some, "query_id": query_id,
                                        "planes": [p.tobytes() for p in planes], "low": low, "step": step,
                                        "norm": norms})

    return visit


def _words(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype=np.uint64).reshape(len(packed), -1)


def possible_neighbours(codes: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """The codes that can be among each query's ``k`` nearest, with bounds on their squared distances."""
    if codes.empty or asked.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "same": [], "nearest": [], "farthest": []})
    bits = _words(codes["code"])
    size = bits.shape[1] * 64
    ones = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    ids, same, norms, own = (codes[c].to_numpy() for c in ("vec_id", "same", "norm", "own"))
    error = DEVIATIONS * np.sqrt(np.maximum(1 - own**2, 0)) / own / np.sqrt(size - 1)
    found = []
    for query, planes in zip(asked.itertuples(), _words(asked["planes"])):
        common, total = np.zeros(len(bits), dtype=np.int64), 0
        for p, plane in enumerate(planes.reshape(PLANES, -1)):
            common += np.bitwise_count(bits & plane).sum(axis=1, dtype=np.int64) << p
            total += int(np.bitwise_count(plane).sum()) << p
        product = query.low * (2 * ones - size) + query.step * (2 * common - total)
        middle = norms**2 + query.norm**2 - 2 * norms * query.norm * product / np.sqrt(size) / own
        spread = 2 * norms * query.norm * error + 1e-9 * (norms**2 + query.norm**2)
        other = np.flatnonzero(ids != query.query_id)
        if len(other) > k:
            reach = np.partition((middle + spread)[other], k - 1)[k - 1]
            other = other[(middle - spread)[other] <= reach]
        found.append((np.full(len(other), query.query_id), ids[other], same[other],
                      (middle - spread)[other], (middle + spread)[other]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "same", "nearest", "farthest"),
                                 map(np.concatenate, zip(*found)))))


def usable(vectors: DataFrame) -> DataFrame:
    """The distinct ``vec_id`` and ``embedding`` that take part, with a hash of the vector and their number."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .select(F.col("vec_id").cast("long"), F.xxhash64("embedding").alias("same"), "embedding")
            .groupBy("vec_id", "same").agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies")))


def sampled_cells(rows: DataFrame, k: int) -> Cells:
    """Cells for the most frequent length, a quarter of the square root of its vectors in number."""
    length = F.size("embedding")
    common = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), "length").first()
    if common is None:
        return Cells(np.zeros((1, 1)), 1)
    cells = min(MOST_CELLS, max(1, int(common["count"]**0.5 / 4)))
    sample = (rows.where(length == common["length"]).orderBy(F.xxhash64("vec_id", "same"), "vec_id", "same")
              .limit(cells * SAMPLED_PER_CELL).select("embedding").toPandas())
    return fit_cells(np.stack(sample["embedding"]).astype(np.float64), cells, k)


def _in_blocks(codes: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``part`` and ``asked_part``, so that every query of a cell meets all its codes once."""
    sizes = (codes.groupBy("length", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
             .join(asked.groupBy("length", "cell").agg(F.ceil(F.count("*") / (BLOCK / 8)).alias("asked_parts")),
                   ["length", "cell"]))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    def one(n: str, *key: str) -> Column:
        return F.pmod(F.xxhash64(*key), F.col(n))

    return (codes.join(sizes, ["length", "cell"]).withColumn("part", one("parts", "vec_id", "same"))
            .withColumn("asked_part", every("asked_parts")).drop("parts", "asked_parts"),
            asked.join(sizes, ["length", "cell"]).withColumn("asked_part", one("asked_parts", "query_id"))
            .withColumn("part", every("parts")).drop("parts", "asked_parts"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the rows to
    search for. ``score`` is the Euclidean distance; ties go to the smaller id.
    """
    rows = stored(usable(vectors))
    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    cells = sampled_cells(rows, k)
    equal = Window.partitionBy("length", "cell", "same", "norm").orderBy("vec_id")
    codes = stored(rows.select("vec_id", "same", "embedding").mapInPandas(_coded(cells), CODED)
                   .withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy"))
    asked = stored(queries.mapInPandas(_asked(cells), ASKED))
    left, right = _in_blocks(codes, asked)
    block = ["length", "cell", "part", "asked_part"]
    possible = (left.groupBy(*block).cogroup(right.groupBy(*block))
                .applyInPandas(lambda some, wanted: possible_neighbours(some, wanted, k), FOUND))

    bounds = Window.partitionBy("query_id").orderBy("farthest").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    pairs = (possible.withColumn("reach", F.nth_value("farthest", k).over(bounds))
             .where(F.col("reach").isNull() | (F.col("nearest") <= F.col("reach")))
             .select("query_id", "vec_id", "same"))
    wanted = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    squares = F.zip_with("embedding", "query", lambda a, b: (a.cast("double") - b.cast("double"))**2)
    score = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    scored = (pairs.join(rows, ["vec_id", "same"]).join(wanted, "query_id")
              .select("query_id", "vec_id", score.alias("score"),
                      F.explode(F.sequence(F.lit(1).cast("long"), F.least("copies", F.lit(k))))))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
