"""Packs tokenized documents into training sequences of one length.

Every document becomes its token ids and an end mark. Documents longer than a
sequence are first cut into full windows; what remains is placed by best-fit
decreasing: pieces from long to short, each into the open window with the
least room that still holds it. A segment tree indexed by remaining room finds
that window in logarithmic time.

Pieces are packed in groups of about ``GROUP_PIECES``, dealt by hash. A group
fits into one task at any corpus size, and with thousands of pieces of all
lengths in each, only its last few windows stay partly empty.

Null and empty texts give a document of the end mark alone. Repeated rows are
packed as often as they occur. An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from loadlens.session import stored
from loadlens.llm.tokens import encoder

GROUP_PIECES = 50_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = PIECES + ", sequence_id long, offset long"


class OpenWindows:
    """Windows that still have room, found by the least room that suffices."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._any = bytearray(2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, number: int, room: int) -> None:
        self._by_room[room].append(number)
        node = self._leaves + room
        while node and not self._any[node]:
            self._any[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Number and room of the tightest window that holds ``length``, now closed."""
        node = self._leaves + length
        while not self._any[node]:
            while node & 1:  # a right child: nothing larger under this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._any[2 * node])
        room = node - self._leaves
        number = self._by_room[room].pop()
        if not self._by_room[room]:
            self._any[node] = 0
            node >>= 1
            while node and not (self._any[2 * node] or self._any[2 * node + 1]):
                self._any[node] = 0
                node >>= 1
        return number, room


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; ``lengths`` descend and fit the window."""
    numbers = np.empty(len(lengths), dtype=np.int64)
    offsets = np.empty(len(lengths), dtype=np.int64)
    windows, opened = OpenWindows(window), 0
    for i, length in enumerate(lengths.tolist()):
        found = windows.take(length)
        if found is None:
            found, opened = (opened, window), opened + 1
        number, room = found
        numbers[i], offsets[i] = number, window - room
        if room > length:
            windows.add(number, room - length)
    return numbers, offsets


def cut_documents(docs: DataFrame, vocabulary: str, window: int, end_id: int) -> DataFrame:
    """One row per piece: where it starts in its document, its length and checksum."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array):
                ids = words.encode(None if text is pd.NA else text) + end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at:at + 4 * window]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def pack_documents(docs: DataFrame, vocabulary: str, window: int = 4096,
                   end_id: int = 2) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    ``docs`` needs ``doc_id`` and ``text``; ``vocabulary`` is a ``tokenizers``
    file that the executors can read at the same path. ``start`` and
    ``length`` count ids of the document, end mark included.
    """
    pieces = stored(cut_documents(docs, vocabulary, window, end_id))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start", "ids_crc32"],
                                  ascending=[False, True, True, True], ignore_index=True)
        numbers, offsets = best_fit_decreasing(group["length"].to_numpy(), window)
        first = int(group["_group"].iloc[0]) << 32
        return group.drop(columns="_group").assign(sequence_id=first + numbers, offset=offsets)

    # The partition takes part in the hash so that a document repeated many
    # times spreads over the groups.
    dealt = F.pmod(F.xxhash64("doc_id", "start", F.spark_partition_id()), F.lit(groups))
    return (pieces.withColumn("_group", dealt).groupBy("_group").applyInPandas(pack, PACKED))
