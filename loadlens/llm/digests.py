"""Fixed-length text digests that stay close when texts are partly alike.

Every three neighbouring bytes of the UTF-8 text count towards one of
``BUCKETS`` buckets. A digest holds the text's length on a logarithmic scale and
for each bucket the quartile its count falls into, so it does not depend on the
text's length otherwise. Two digests are compared by the sum of their quartile
steps, bounded at what unrelated texts reach.

Null texts count as empty. Texts under three bytes have no counts and differ by
their length alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from loadlens.session import stored

BUCKETS = 128
LENGTH_BASE = 1.2
#: Mean quartile steps per bucket between independent digests: likeness 0.
UNRELATED = 1.25
BYTES_AT_ONCE = 1 << 22


def digest(text: str | None) -> str:
    """Hexadecimal digest: two digits of length, then two bits per bucket."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(raw) - 2, BYTES_AT_ONCE):
        part = raw[at:at + BYTES_AT_ONCE + 2].astype(np.uint32)
        mixed = part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA77) + part[2:] * np.uint32(0xC2B2AE3D)
        counts += np.bincount((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(25), minlength=BUCKETS)
    ranked = np.sort(counts)
    quartile = sum((counts > ranked[BUCKETS * q // 4 - 1]).astype(np.uint8) for q in (1, 2, 3))
    fours = quartile.reshape(-1, 4)
    packed = fours[:, 0] << 6 | fours[:, 1] << 4 | fours[:, 2] << 2 | fours[:, 3]
    length = min(255, int(np.log(max(1, len(raw))) / np.log(LENGTH_BASE)) + (len(raw) > 0))
    return f"{length:02x}{packed.tobytes().hex()}"


def likeness(one: str, other: str) -> float:
    """1 for equal digests, down to 0 for as many differences as unrelated texts have."""
    a, b = (np.frombuffer(bytes.fromhex(x), dtype=np.uint8) for x in (one, other))
    steps = sum(np.abs((a[1:] >> s & 3).astype(int) - (b[1:] >> s & 3)).sum() for s in (0, 2, 4, 6))
    steps += abs(int(a[0]) - int(b[0]))
    return max(0.0, float(1 - steps / (UNRELATED * BUCKETS)))


def edited_row(doc_id: int | None, text: str, own: str, following: str, next_digest: str) -> tuple:
    """One row of ``edited_digests``: the text's second half gives way to its successor's start."""
    replaced = len(text) // 2
    edited = text[:len(text) - replaced] + following[:replaced]
    changed = own if edited == text else digest(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own, changed,
            likeness(own, changed), likeness(own, next_digest))


COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")
EDGE = "first_text string, last_id long, last_text string"


def _frame(rows: list[tuple]) -> pd.DataFrame:
    """Rows with plain objects, so that ids stay whole numbers beside nulls."""
    return pd.DataFrame(rows, columns=COLUMNS, dtype=object)


def edited_digests(docs: DataFrame) -> DataFrame:
    """Digests of every text and of an edited version of it.

    The edit replaces the last half of a text (rounded down, in code points) by
    as many of the first code points of the next document, or all it has.
    Documents follow each other by descending ``doc_id``, nulls last and equal
    ids by text; after the last comes the first. ``near_edited`` and
    ``near_next`` say how alike the digest is to those of the edited text and
    of the next document. An empty table gives no rows.

    Texts are shuffled once, by ranges of ids. Only the last document of each
    partition needs a text from elsewhere; these few are completed afterwards.
    """
    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = None
        columns = [*COLUMNS, "first_text", "last_id", "last_text"]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                doc_id, text = None if doc_id is pd.NA else doc_id, text or ""
                own = digest(text)
                if last:
                    rows.append(edited_row(*last, text, own))
                else:
                    first = text
                last = doc_id, text, own
            yield pd.DataFrame([(*row, None, None, None) for row in rows], columns=columns, dtype=object)
        if last:
            edge = [None] * len(COLUMNS) + [first, last[0], last[1]]
            yield pd.DataFrame([edge], columns=columns, dtype=object)

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _frame([edited_row(None if pd.isna(doc_id) else int(doc_id), text, digest(text), following,
                                     digest(following))
                          for doc_id, text, following in zip(batch["last_id"], batch["last_text"], batch["first_text"])])

    order = [F.desc_nulls_last("doc_id"), F.xxhash64("text")]
    found = stored(docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order)
                   .sortWithinPartitions(*order, "text").mapInPandas(neighbours, f"{SCHEMA}, {EDGE}")
                   .withColumn("part", F.spark_partition_id()))
    # One row per partition of the shuffle, so the windows without a key stay small.
    edges = found.where("first_text is not null").select("part", "first_text", "last_id", "last_text")
    parts = edges.select("part")
    follows = parts.select(F.col("part"), F.coalesce(
        F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy())).alias("next"))
    pairs = (edges.select("part", "last_id", "last_text").join(follows, "part")
             .join(edges.select(F.col("part").alias("next"), "first_text"), "next")
             .select("last_id", "last_text", "first_text"))
    return (found.where("first_text is null").select(*COLUMNS)
            .unionByName(pairs.mapInPandas(complete, SCHEMA)))
