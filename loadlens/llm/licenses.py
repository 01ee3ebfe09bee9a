"""License notices in texts: fixed phrases, and an exact set-similarity join.

Phrases count where their words stand one after another. The join goes further:
it finds every passage that contains at least ``CONTAINMENT`` of a license
template's distinct words, in any order. A passage is at most a quarter longer than
the template, so words that merely occur in the same sentence are no notice.
Templates may be single sentences or whole license texts.

Texts are compared in blocks, whatever their line breaks. Blocks overlap by half and are at least
twice as long as the passages looked for, so each passage lies whole in one of them.
The join compares few blocks. Words are ordered from rare to frequent over the
blocks themselves. A block that holds n of a template's m words must hold one of
the template's first m - n + 1 in that order (prefix), enough template words in
all (length), and enough of both behind the first word they share (position).
What is left is searched for the passage itself.

Text is lower-cased; words are runs of letters, digits and all non-ASCII
characters. Null and empty texts have no words. Every row gets the labels of its
own text, also where ids repeat or are null. An empty table gives no rows.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, functions as F

from loadlens.session import stored

CONTAINMENT = 0.9
BLOCK_WORDS = 80
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Sentences by which texts declare a license, and its label.
TEMPLATES = [
    ("apache-2", "licensed under the apache license version 2 0"),
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("bsd-3", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-4", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl-3", "you can redistribute it and or modify it under the terms of the gnu general public license version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]


@dataclass(frozen=True)
class Template:
    """A license's distinct words, how many of them a passage needs, and the lengths of passages and blocks."""

    label: str
    words: tuple[str, ...]
    need: int
    passage: int
    block: int


def prepare_templates(templates: list[tuple[str, str]], containment: float) -> list[Template]:
    found = []
    for label, text in templates:
        words = [w for w in re.split(SEPARATORS, text.lower()) if w]
        distinct, passage, block = tuple(sorted(set(words))), len(words) + len(words) // 4, BLOCK_WORDS
        while passage > block // 2:
            block *= 2
        if words:
            found.append(Template(label, distinct, math.ceil(len(distinct) * containment), passage, block))
    return found


def _words_in(text: Column) -> Column:
    """Number of words in space-separated text."""
    text = F.trim(text)
    return F.when(text == "", 0).otherwise(F.size(F.split(text, " +")))


def _phrase(plain: Column, phrase: str) -> tuple[Column, Column, Column]:
    """Places of a phrase, and its smallest and largest start.

    ``plain`` has one space around each word. Only texts with the phrase are
    looked at closer, with two spaces between words, so that a phrase right
    behind another does not share one with it.
    """
    occurs = F.contains(plain, F.lit(f" {phrase} "))
    spaced = F.replace(plain, F.lit(" "), F.lit("  "))
    padded = f" {phrase.replace(' ', '  ')} "
    places = ((F.length(spaced) - F.length(F.replace(spaced, F.lit(padded), F.lit("")))) / len(padded)).cast("long")
    return (F.when(occurs, places).otherwise(0),
            F.when(occurs, _words_in(F.substring_index(spaced, padded, 1))),
            F.when(occurs, _words_in(spaced) - _words_in(F.substring_index(spaced, padded, -1)) - len(phrase.split())))


def _marks(templates: list[Template]) -> list[str]:
    """Words of which a text needs at least one to contain any template.

    A template of n words, m of them needed, cannot do without all of any
    n - m + 1; its longest serve here.
    """
    marks = set()
    for t in templates:
        marks.update(sorted(t.words, key=lambda w: (-len(w), w))[:len(t.words) - t.need + 1])
    return sorted(marks)


def similar_blocks(blocks: DataFrame, templates: list[Template]) -> DataFrame:
    """Pairs of a block and a template that a passage of it contains: ``block``, ``label``, ``share``.

    ``block`` is an array of words, with an empty one for each that no template has.
    """
    counts = blocks.select(F.explode(F.array_distinct("block")).alias("word")).groupBy("word").count()
    # At most one row per word of the templates, whatever the corpus.
    frequency = {r["word"]: r["count"] for r in counts.collect()}
    order = sorted({w for t in templates for w in t.words}, key=lambda w: (frequency.get(w, 0), w))
    rank = {word: i for i, word in enumerate(order)}
    prefixes = []
    for t in templates:
        words = sorted(rank[w] for w in t.words)
        prefixes += [(word, at, t.label, words, len(words), t.need, t.passage, t.block)
                     for at, word in enumerate(words[:len(words) - t.need + 1])]
    wanted = blocks.sparkSession.createDataFrame(
        prefixes, "word int, at int, label string, template array<int>, n int, need int, passage int, size int")

    least = min(t.need for t in templates)
    rank_of = F.create_map(*(F.lit(x) for pair in rank.items() for x in pair))
    places = F.transform("block", lambda w: F.when(w != "", rank_of[w]))
    begun = (blocks.withColumn("places", places)
             .withColumn("words", F.array_sort(F.array_compact(F.array_distinct("places")))).where(F.size("words") >= least)
             .select("size", "block", "places", "words",
                     F.posexplode(F.slice("words", 1, F.size("words") - least + 1)).alias("block_at", "word")))
    # The first word they share lies at these places; the rest lies behind it.
    reachable = F.least(F.col("n") - F.col("at"), F.size("words") - F.col("block_at")) + F.least("at", "block_at")
    passages = F.transform(F.sequence(F.lit(1), F.size("places")), lambda at: F.size(
        F.array_intersect("template", F.slice("places", at, F.col("passage")))))
    return (begun.join(wanted, ["size", "word"]).where((F.size("words") >= F.col("need")) & (reachable >= F.col("need")))
            .where(F.size(F.array_intersect("words", "template")) >= F.col("need"))
            .select("size", "block", "places", "label", "template", "n", "need", "passage").distinct()
            .withColumn("shared", F.array_max(passages)).where("shared >= need")
            .select("size", "block", "label", (F.col("shared") / F.col("n")).alias("share")))


def scan_licenses(docs: DataFrame, templates: DataFrame | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """Per document the phrases and templates found in its whole text.

    ``templates`` has one row per license text, ``label`` and ``text``, and must fit the driver; without it,
    ``TEMPLATES`` are used. ``n_base`` counts the phrases' places, ``first_word`` and
    ``last_word`` are their smallest and largest start, ``base_labels`` their labels. ``labels``
    adds those of the templates. ``score`` is 1 if a phrase occurs, else the
    largest share of a template that a passage contains.
    """
    given = TEMPLATES if templates is None else [(r.label, r.text) for r in templates.select("label", "text").collect()]
    known = prepare_templates(given, containment)
    vocabulary = F.array(*(F.lit(w) for w in sorted({w for t in known for w in t.words})))
    marks = _marks(known)
    marked = reduce(or_, (F.contains("lower", F.lit(w)) for w in marks))
    wanted = F.array(*(F.lit(w) for w in marks))

    def blocks_of(words: Column, size: int) -> Column:
        """The blocks of one length that may hold a template of theirs."""
        least = min(t.need for t in known if t.block == size)
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size // 2, F.lit(1)), F.lit(size // 2))
        blocks = F.filter(F.transform(starts, lambda at: F.slice(words, at, size)), lambda block: F.arrays_overlap(
            block, wanted) & (F.size(F.array_intersect(vocabulary, block)) >= least))
        return F.transform(blocks, lambda block: F.struct(F.lit(size).alias("size"), F.transform(
            block, lambda w: F.when(F.array_contains(vocabulary, w), w).otherwise("")).alias("block")))

    # Inside an array of one, the text is split once and not again for each block.
    sizes = sorted({t.block for t in known})
    candidates = F.flatten(F.transform(F.array(F.split(F.trim("plain"), " ")), lambda words: F.concat(
        *(blocks_of(words, size) for size in sizes))))
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace("lower", SEPARATORS, " ")), F.lit(" "))
    spaces = F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit("")))
    found = {label: _phrase(F.col("plain"), phrase) for phrase, label in PHRASES.items()}
    rows = stored(
        docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("lower"))
        .select("doc_id", "lower", plain.alias("plain"))
        .select("doc_id", F.monotonically_increasing_id().alias("row"),
                F.when(F.col("plain") == "  ", 0).otherwise(spaces - 1).cast("long").alias("n_words"),
                reduce(add, (places for places, _, _ in found.values())).alias("n_base"),
                F.least(*(first for _, first, _ in found.values())).cast("long").alias("first_word"),
                F.greatest(*(last for _, _, last in found.values())).cast("long").alias("last_word"),
                F.array_compact(F.array(*(F.when(places > 0, label) for label, (places, _, _) in found.items())))
                .alias("base"),
                F.when(marked, F.array_distinct(candidates)).alias("blocks")))
    blocks = rows.where(F.size("blocks") > 0).select("row", F.inline("blocks"))
    # Equal blocks are compared once, however many documents hold them.
    held = similar_blocks(blocks.select("size", "block").distinct(), known)
    labelled = (blocks.join(held, ["size", "block"]).groupBy("row")
                .agg(F.collect_set("label").alias("more"), F.max("share").alias("share")))
    more = F.coalesce("more", F.array().cast("array<string>"))
    return rows.join(labelled, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", more)), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
