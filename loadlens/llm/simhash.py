"""Near-duplicate documents by SimHash fingerprints and covering anchors.

A fingerprint has 64 bits; a bit is set if more than half of the hashes of a
document's word shingles have it. Two documents are near duplicates if their
fingerprints differ in at most ``DISTANCE`` bits.

Finding all such pairs: bits 0 to 62 form three blocks of 21. Four differing
bits leave at least one block with at most one, so it is enough to find
fingerprints that agree in a block up to one bit. A covering code provides the
anchors of a block: the codewords of the perfect Hamming code on 15 bits, with
the other 6 bits free, lie within one bit of every block value. Each
fingerprint goes to every anchor within that radius plus the one bit allowed,
so two fingerprints that should meet share the anchor nearest to either.
Fingerprints are compared only with others at the same anchor, over all 64
bits, and each anchor hands on links that join its groups, not all pairs.

An anchor with more than ``CROWDED`` fingerprints is covered a second time: the
43 bits outside its block form five parts, of which four differing bits leave
one unchanged, so fingerprints meet again where they agree in a part. Whatever
is still crowded is cut into chunks, and every two chunks meet in a group.

Equal fingerprints are compared once, whatever the number of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from loadlens.llm.components import connected_components
from loadlens.session import stored

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
BLOCKS = 3
BLOCK_BITS = 21
CROWDED = 1 << 13
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text; 0 if it has no words. Only A-Z are lower-cased."""
    from xxhash import xxh64_intdigest

    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    ends = np.cumsum([len(w) + 1 for w in found]).tolist()
    joined = b" ".join(found)
    last = ends[words - 1:] or ends[-1:]
    starts = [0, *ends][:len(last)]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(last), HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        hashes = np.array([xxh64_intdigest(joined[a:b - 1], SEED)
                           for a, b in zip(starts[part], last[part])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(last), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint``, the 64 bits as a signed long."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "fingerprint": found.view(np.int64)})

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(of_batches, "doc_id long, fingerprint long"))


@lru_cache(maxsize=1)
def _codewords_near() -> tuple[np.ndarray, np.ndarray]:
    """Per 15-bit value: the codeword within one bit, and all 8 slots of those within two.

    The position numbers 1 to 15 of the set bits of a codeword XOR to 0. In
    any other value their XOR is the number of the bit to flip. Codewords two
    bits away flip a pair of positions with that XOR; a codeword has none, and
    its slots repeat the codeword itself.
    """
    value = np.arange(1 << 15)
    syndrome = np.zeros_like(value)
    for position in range(1, 16):
        syndrome ^= np.where(value >> (position - 1) & 1, position, 0)
    flip = np.concatenate([[0], 1 << np.arange(15)])
    nearest = value ^ flip[syndrome]
    within_two = [nearest]
    for first in range(1, 16):
        second = first ^ syndrome
        pair = (second > first) & (syndrome > 0)
        within_two.append(np.where(pair, value ^ flip[first] ^ flip[second], -1))
    slots = np.sort(np.stack(within_two, axis=1), axis=1)[:, -8:]
    return nearest, np.where(slots < 0, nearest[:, None], slots)


def anchors(values: np.ndarray) -> np.ndarray:
    """Anchors within two bits of 21-bit block values: one row per value, -1 for none."""
    nearest, within_two = _codewords_near()
    coded, free = values & 0x7FFF, values >> 15
    exact = nearest[coded] == coded
    near = within_two[coded] | (free << 15)[:, None]
    near[exact, 1:] = -1
    one = [nearest[coded] | (free ^ 1 << i) << 15 for i in range(6)]
    two = [np.where(exact, coded | (free ^ 1 << i ^ 1 << j) << 15, -1)
           for i in range(6) for j in range(i)]
    return np.concatenate([near, np.stack(one + two, axis=1)], axis=1)


def _at_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Copies of each fingerprint for every block's anchors."""
    for batch in batches:
        prints = batch["fingerprint"].to_numpy()
        for block in range(BLOCKS):
            near = anchors(prints >> (BLOCK_BITS * block) & (1 << BLOCK_BITS) - 1)
            row, slot = np.nonzero(near >= 0)
            yield pd.DataFrame({"anchor": near[row, slot] | block << BLOCK_BITS,
                                "fingerprint": prints[row]})


def _crowded(placed: DataFrame) -> DataFrame:
    return stored(placed.groupBy("anchor").agg(F.count("*").alias("size")).where(F.col("size") > CROWDED))


def _parts(block: int) -> list[int]:
    """Masks, as signed longs, of five parts of the bits outside a block."""
    outside = [b for b in range(64) if b >= BLOCKS * BLOCK_BITS or b // BLOCK_BITS != block]
    masks = [sum(1 << b for b in outside[part::DISTANCE + 1]) for part in range(DISTANCE + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def split_crowded(placed: DataFrame) -> DataFrame:
    """``placed`` with crowded anchors replaced by groups of at most about twice ``CROWDED`` fingerprints.

    All fingerprints within ``DISTANCE`` bits that share an anchor share a group
    as well. Groups are told apart by hashes; two that collide cost some
    comparisons more and lose nothing. The broadcast tables hold a row per
    crowded anchor at most, of which there are 3 * 2^17.
    """
    crowded = _crowded(placed)
    masks = F.array(*[F.array(*map(F.lit, _parts(block))) for block in range(BLOCKS)])
    mask = F.posexplode(masks[F.shiftright("anchor", BLOCK_BITS).cast("int")]).alias("part", "mask")
    again = (placed.join(F.broadcast(crowded), "anchor", "left_semi").select("*", mask)
             .select(F.xxhash64("anchor", "part", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("anchor"),
                     "fingerprint"))
    still = _crowded(again)
    chunks = F.ceil(F.col("size") / CROWDED)
    own = F.pmod(F.xxhash64("fingerprint"), chunks)
    pairs = (again.join(still, "anchor")
             .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("other"))
             .select(F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("anchor"),
                     "fingerprint"))
    return (placed.join(F.broadcast(crowded), "anchor", "left_anti")
            .unionByName(again.join(still, "anchor", "left_anti")).unionByName(pairs))


def link_groups(anchor: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that join all fingerprints within ``distance`` at the same anchor.

    Rows of an anchor stand together. Every row meets the one ``step`` places
    on, for growing steps, as long as both are at one anchor. Rows that earlier
    links have joined already need no further link, and an anchor whose rows are
    all joined is done.
    """
    bounds = np.flatnonzero(np.diff(anchor)) + 1
    sizes = np.diff(np.concatenate([[0], bounds, [len(anchor)]]))
    end = np.repeat(np.cumsum(sizes), sizes)
    start = end - np.repeat(sizes, sizes)
    joined = np.arange(len(anchor))
    at, step, found = np.arange(len(anchor)), 1, []
    while len(at := at[at + step < end[at]]):
        close = np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= distance
        a = at[close]
        a = a[joined[a] != joined[a + step]]
        if len(a):
            found.append((prints[a], prints[a + step]))
            parent = np.arange(len(anchor))
            one, other = joined[a], joined[a + step]
            np.minimum.at(parent, np.maximum(one, other), np.minimum(one, other))
            while (up := parent[parent] != parent).any():
                parent[up] = parent[parent[up]]
            joined = parent[joined]
            apart = np.add.reduceat(joined != start, np.concatenate([[0], bounds]))
            at = at[np.repeat(apart, sizes)[at] > 0]
        step += 1
    if not found:
        return prints[:0], prints[:0]
    return tuple(np.concatenate(side) for side in zip(*found))


def _links(distance: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by anchor; the last anchor of a batch may go on in the next."""
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = rows["anchor"].to_numpy() == rows["anchor"].iloc[-1]
            rest, rows = rows[last], rows[~last]
            a, b = link_groups(rows["anchor"].to_numpy(), rows["fingerprint"].to_numpy(), distance)
            yield pd.DataFrame({"a": a, "b": b})
        if rest is not None:
            a, b = link_groups(rest["anchor"].to_numpy(), rest["fingerprint"].to_numpy(), distance)
            yield pd.DataFrame({"a": a, "b": b})

    return compare


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the least ``doc_id`` that links of at most ``distance``
    bits (4 at most) reach, over any number of steps. Null and empty texts have
    fingerprint 0 and are linked like any other. Null ids take part but are
    never a ``component_id``, unless a component has no other. Repeated rows
    come back as often as they occur; an empty table gives no rows.
    """
    if distance > DISTANCE:
        raise ValueError(f"three blocks find differences of at most {DISTANCE} bits")
    prints = stored(fingerprints(docs, words))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    placed = stored(first.select("fingerprint")).mapInPandas(_at_anchors, "anchor long, fingerprint long")
    links = (split_crowded(placed).repartition("anchor").sortWithinPartitions("anchor", "fingerprint")
             .mapInPandas(_links(distance), "a long, b long"))
    roots = connected_components(links)
    member = (first.join(roots, first.fingerprint == roots.node, "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    least = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = member.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """The rows of ``docs`` without near copies: each group keeps its least ``doc_id``.

    Of rows that share that id, and of groups without any id, one stays. Rows
    are told apart by numbers stored with them: a second scan may split the
    files differently and would number them anew.
    """
    numbered = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")))
    found = near_duplicates(numbered.select(F.col("row").alias("doc_id"), "doc.text"), words, distance)
    named = found.alias("f").join(numbered.select("row", F.col("doc.doc_id").alias("id")).alias("d"),
                                  F.col("f.doc_id") == F.col("d.row"))
    kept = named.groupBy("component_id").agg(F.min_by("row", F.struct(F.col("id").isNull(), "id", "row")).alias("row"))
    return numbered.join(kept, "row", "left_semi").select("doc.*")
