"""Finding licence notices in texts.

Two ways, both exact.  Fixed phrases and short notices are looked up where their
words stand one after the other.  Longer notices, which people reword and cut, are found by a
set-similarity join: a block of text matches a notice when it contains at least
``threshold`` of the notice's different words.  Notices are wrapped anywhere, so a
block is a line with as many of the words after it as the longest notice has.  Longer lines
are cut into pieces of that length, which makes no block longer than two notices.

The join does not compare every block with every notice.  Words are ordered by
how often the corpus uses them, rarest first.  A block that reaches the threshold
must share one of a notice's rarest words (prefix filter), have enough words
(length filter), and have enough words left behind the first one shared
(position filter).  Only pairs that pass are counted out in full.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.common import read

#: Phrases and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening words of common licence notices, by label.
NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, "
    "are permitted provided that the following conditions are met",
    "creative-commons": "This work is licensed under a Creative Commons International License",
    "gpl": "This work is licensed under the GNU General Public License, version 3",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy "
    "of this software and associated documentation files",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

_NAMES = {
    "apache": ["apache", "apache 2 0", "apache software"],
    "bsd": ["bsd", "new bsd", "modified bsd", "simplified bsd", "2 clause bsd", "3 clause bsd", "bsd 2 clause", "bsd 3 clause"],
    "creative-commons": ["creative commons", "creative commons attribution"],
    "gpl": ["gpl", "gnu gpl", "gnu general public"],
    "mit": ["mit", "expat"],
    "mpl": ["mpl", "mozilla public"],
    "unlicense": [],
}
_OPENINGS = ["under the", "under a", "under the terms of the"]

#: Notices of a few words, by label, such as "Released under the MIT License"; all words count.
SHORT_NOTICES = {
    label: [f"{opening} {name} license" for opening in _OPENINGS for name in names] for label, names in _NAMES.items()
}
SHORT_NOTICES["mit"] += ["the mit license mit", "license mit"]
SHORT_NOTICES["unlicense"] += ["under the unlicense", "license unlicense"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{_BETWEEN}]+"


def _word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def phrase_places(text: Column, phrases: dict[str, str] = PHRASES) -> dict[str, Column]:
    """Columns n_words, n_base, first_word, last_word and found (sorted labels) for ``text``.

    Places are counted in words from 0; without any place they are null.
    """
    words = _word_count(text)
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in phrases.items():
        parts = phrase.split()
        in_a_row = f"[{_BETWEEN}]+".join(parts)
        pattern = f"(?i)(?<=^|[{_BETWEEN}]){in_a_row}(?=$|[{_BETWEEN}])"
        # Most texts lack the words; that is found out faster without looking behind every character.
        count = F.when(text.rlike(f"(?i){in_a_row}"), F.regexp_count(text, F.lit(pattern))).otherwise(0)
        # The text around the places: what precedes the first and follows the last.
        around = F.split(text, pattern, -1)
        counts.append(count)
        firsts.append(F.when(count > 0, _word_count(F.get(around, F.lit(0)))))
        lasts.append(F.when(count > 0, words - _word_count(F.element_at(around, -1)) - len(parts)))
        labels.append(F.when(count > 0, F.lit(label)))
    return {
        "n_words": words,
        "n_base": sum(counts[1:], counts[0]).cast("long"),
        "first_word": F.least(*firsts),
        "last_word": F.greatest(*lasts),
        "found": F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))),
    }


def _short_labels(lower: Column) -> Column:
    """Labels of the short notices in a lower-case text; each of them has ``licens`` in it."""
    found = []
    for label, notices in SHORT_NOTICES.items():
        either = "|".join(f"[{_BETWEEN}]+".join(notice.split()) for notice in notices)
        found.append(F.when(lower.rlike(f"(?<=^|[{_BETWEEN}])(?:{either})(?=$|[{_BETWEEN}])"), F.lit(label)))
    labels = F.when(F.contains(lower, F.lit("licens")), F.array_compact(F.array(*found)))
    return F.coalesce(labels, F.array().cast("array<string>"))


def _words(text: str) -> list[str]:
    """Different lower-case words of a notice."""
    cleaned = "".join(c.lower() if c.isascii() and c.isalnum() or ord(c) > 127 else " " for c in text)
    return sorted({*cleaned.split()})


def notice_matches(
    blocks: DataFrame, notices: dict[str, str] = NOTICES, threshold: float = 0.8
) -> DataFrame:
    """Blocks that contain at least ``threshold`` of a notice's words: row, block, label, containment.

    ``blocks`` has row, block (its first line), place (that line's number among those
    with words, pieces of long lines counted singly), own and known: the different words of the line, and of the whole
    block, that occur in any notice.  Other words cannot match and do not count
    towards lengths.  Where blocks overlap, a notice belongs to the last that has
    most of it, and to every line that matches without the words after it.
    """
    spark = blocks.sparkSession
    needed = {label: ceil(threshold * len(_words(text)) - 1e-9) for label, text in notices.items()}
    words = [
        (label, word, needed[label], len(_words(text)))
        for label, text in notices.items()
        for word in _words(text)
    ]
    notice_words = spark.createDataFrame(words, "label string, word string, needed int, size int")
    ranks = (
        blocks.select(F.explode("known").alias("word"))
        .groupBy("word")
        .count()
        .select("word", F.row_number().over(Window.orderBy("count", "word")).alias("rank"))
    )  # at most as many rows as the notices have words
    by_rarity = Window.partitionBy("label").orderBy("rank")
    prefixes = (
        notice_words.join(ranks, "word")
        .withColumn("place", F.row_number().over(by_rarity) - 1)
        .where("place <= size - needed")
    )
    order = ranks.agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("r")).select(
        F.transform("r", lambda x: x["word"]).alias("by_rank")
    )
    ordered = blocks.withColumn("known", F.array_intersect(order.scalar(), "known"))
    wanted = notice_words.groupBy(F.col("label").alias("of")).agg(F.collect_list("word").alias("wanted"))
    in_text = Window.partitionBy("row", "label").orderBy("line")
    return (
        ordered.select("row", "block", F.col("place").alias("line"), "own", "known", F.posexplode("known").alias("at", "word"))
        .join(F.broadcast(prefixes), "word")
        .where(
            (F.size("known") >= F.col("needed"))
            & (F.size("known") - F.col("at") >= F.col("needed"))
            & (F.col("size") - F.col("place") >= F.col("needed"))
        )
        .join(F.broadcast(wanted), F.col("label") == F.col("of"))
        .withColumn("shared", F.size(F.array_intersect("known", "wanted")))
        .where("shared >= needed")
        .withColumn("alone", F.size(F.array_intersect("own", "wanted")) >= F.col("needed"))
        .select("row", "block", "line", "label", "alone", (F.col("shared") / F.col("size")).alias("containment"))
        .distinct()
        .withColumn("before", F.lag(F.struct("line", "containment")).over(in_text))
        .withColumn("after", F.lead(F.struct("line", "containment")).over(in_text))
        .withColumn(
            "better",
            ((F.col("before.line") == F.col("line") - 1) & (F.col("before.containment") > F.col("containment")))
            | ((F.col("after.line") == F.col("line") + 1) & (F.col("after.containment") >= F.col("containment"))),
        )
        .where(F.col("alone") | ~F.coalesce("better", F.lit(False)))
        .select("row", "block", "label", "containment")
    )


def _may_match(text: Column, notices: dict[str, str], threshold: float) -> Column:
    """False only for lower-case texts that lack too many words of every notice.

    Of any words one more than may be missing, a match has at least one; long words are rare.
    """
    needles = set()
    for notice in notices.values():
        words = sorted(_words(notice), key=len, reverse=True)
        needles |= {*words[: len(words) - ceil(threshold * len(words) - 1e-9) + 1]}
    return reduce(or_, [F.contains(text, F.lit(word)) for word in sorted(needles)])


def _blocks(lines: Column, vocabulary: list[str], span: int) -> Column:
    """Each of ``lines`` (block, words) with the ``span`` words after it, reduced to known words."""
    known = F.array(*map(F.lit, vocabulary))

    def block(line: Column, place: Column) -> Column:
        after = F.transform(F.slice(lines, place + 2, span), lambda other: F.slice(other["words"], 1, span))
        after = F.slice(F.flatten(after), 1, span)
        own = F.array_intersect(line["words"], known)
        return F.struct(
            line["block"].alias("block"),
            place.alias("place"),
            own.alias("own"),
            F.array_union(own, F.array_intersect(after, known)).alias("known"),
        )

    return F.transform(lines, block)


def find_licenses(
    docs: DataFrame, notices: dict[str, str] = NOTICES, threshold: float = 0.8
) -> DataFrame:
    """Licence phrases and notices of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base, first_word and last_word of the phrases,
    base_labels, labels (with those of short and long notices), score and notices, an array of
    (block, label, containment), block being its first line, counted from 0.  The score is 1 where a
    phrase or short notice stands, else the highest containment found, else 0.  A null text has no
    words; repeated rows and null ids are kept; other columns are not looked at.
    """
    vocabulary = sorted({w for text in notices.values() for w in _words(text)})
    least = min(ceil(threshold * len(_words(t)) - 1e-9) for t in notices.values())
    span = max(len(text.split()) for text in notices.values())

    def of_line(line: Column, number: Column) -> Column:
        return F.struct(number.alias("block"), F.regexp_extract_all(line, F.lit(WORD), F.lit(0)).alias("words"))

    def pieces(line: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(line["words"]), F.lit(span))
        cut = F.transform(starts, lambda at: F.struct(line["block"], F.slice(line["words"], at, span).alias("words")))
        return F.when(F.size(line["words"]) > span, cut).otherwise(F.array(line))

    text = F.coalesce("text", F.lit(""))
    lower = F.translate(text, _UPPER, _LOWER)
    lines = F.filter(F.transform(F.split(lower, "\n"), of_line), lambda line: F.size(line["words"]) > 0)
    lines = F.when(_may_match(lower, notices, threshold), F.flatten(F.transform(lines, pieces)))
    places = phrase_places(text)
    blocks = F.filter(_blocks(F.col("lines"), vocabulary, span), lambda block: F.size(block["known"]) >= least)
    # Counts and the few blocks with enough known words: the texts are read once.
    rows = (
        docs.select("doc_id", lines.alias("lines"), _short_labels(lower).alias("short"), *[c.alias(n) for n, c in places.items()])
        .select("doc_id", blocks.alias("blocks"), "short", *places)
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    blocks = rows.select("row", F.explode("blocks").alias("b")).select("row", "b.*")
    matched = (
        notice_matches(blocks, notices, threshold)
        .groupBy(F.col("row").alias("in_row"))
        .agg(F.sort_array(F.collect_list(F.struct("block", "label", "containment"))).alias("notices"))
    )
    labels = F.array_sort(F.array_union(F.array_union("found", "short"), F.coalesce("notices.label", F.array().cast("array<string>"))))
    best = F.coalesce(F.array_max("notices.containment"), F.lit(0.0))
    return rows.join(matched, F.col("row") == F.col("in_row"), "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("found", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when((F.col("n_base") > 0) | (F.size("short") > 0), 1.0).otherwise(best).alias("score"),
        "notices",
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every stored document."""
    return find_licenses(read(spark, tables_dir, "documents")).drop("notices")
