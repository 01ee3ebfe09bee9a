"""Exact token counts of a corpus for every context limit.

Documents are counted by encoded length. That histogram has at most one row per
group and length, however many documents there are, and its suffix sums answer
how many tokens a context limit keeps, how many documents it cuts and which
share of documents fits.

Null and empty texts have length 0; a null group is a group of its own;
repeated rows count as often as they occur. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from loadlens.llm.tokens import encoder


def length_histogram(docs: DataFrame, vocabulary: str, group: str = "source") -> DataFrame:
    """Documents per group and token count: ``group``, ``tokens``, ``documents``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(vocabulary)
        for batch in batches:
            tokens = [len(words.encode(text)) // 4 for text in batch["text"]]
            found = pd.DataFrame({"grp": batch["grp"], "tokens": tokens})
            yield found.groupby(["grp", "tokens"], dropna=False).size().reset_index(name="documents")

    counted = (docs.select(F.col(group).cast("string").alias("grp"), "text")
               .mapInPandas(count, "grp string, tokens long, documents long"))
    return (counted.groupBy("grp", "tokens").agg(F.sum("documents").alias("documents"))
            .withColumnRenamed("grp", group))


def context_totals(histogram: DataFrame, group: str = "source") -> DataFrame:
    """What each context limit keeps, one row per group and occurring length.

    ``tokens`` is the limit. ``documents`` have exactly that length and
    ``documents_cut`` exceed it; ``tokens_kept`` is the group's total when
    longer documents are cut at the limit, ``tokens_total`` that without a
    limit, and ``share_fitting`` the share of documents that fit, so the
    smallest limit with at least q there is the q-quantile of the lengths.
    A limit between two occurring lengths a < b keeps ``tokens_kept`` at a plus
    ``documents_cut`` at a for each token above a.
    """
    whole = Window.partitionBy(group)
    longer = whole.orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    mass = F.col("documents") * F.col("tokens")
    cut = F.coalesce(F.sum("documents").over(longer), F.lit(0))
    beyond = F.coalesce(F.sum(mass).over(longer), F.lit(0))
    every = F.sum("documents").over(whole)
    return (histogram
            .withColumns({"documents_cut": cut, "_beyond": beyond, "_every": every,
                          "tokens_total": F.sum(mass).over(whole)})
            .select(group, "tokens", "documents", "documents_cut",
                    (F.col("tokens_total") - F.col("_beyond")
                     + F.col("documents_cut") * F.col("tokens")).alias("tokens_kept"),
                    "tokens_total",
                    ((F.col("_every") - F.col("documents_cut")) / F.col("_every"))
                    .alias("share_fitting")))
