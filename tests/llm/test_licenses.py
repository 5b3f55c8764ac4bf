from __future__ import annotations

import random
import re
from math import ceil

import pytest

from patronage.llm.licenses import NOTICES, PHRASES, SHORT_NOTICES, find_licenses
from tests.llm.conftest import odd_rows, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain(text, threshold):
    found = WORD.findall(lowered(text))
    places = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(found))
        if found[i : i + len(phrase.split())] == phrase.split()
    ]
    matches = set()
    lines = [(i, WORD.findall(line)) for i, line in enumerate(lowered(text).split("\n")) if WORD.search(line)]
    span = max(len(notice.split()) for notice in NOTICES.values())
    lines = [(i, own[at : at + span]) for i, own in lines for at in range(0, len(own), span)]
    for label, notice in NOTICES.items():
        want = {*WORD.findall(lowered(notice))}
        least, shared = ceil(threshold * len(want) - 1e-9), [0]
        for at, (_, own) in enumerate(lines):
            after = [word for _, other in lines[at + 1 : at + 1 + span] for word in other][:span]
            shared.append(len(want & {*own, *after}))
        for (number, own), before, here, following in zip(lines, shared, shared[1:], [*shared[2:], 0]):
            if here >= least and (before <= here > following or len(want & {*own}) >= least):
                matches.add((number, label, here / len(want)))
    base = {label for _, label in places}
    spaced = f" {' '.join(found)} "
    short = {label for label, notices in SHORT_NOTICES.items() if any(f" {notice} " in spaced for notice in notices)}
    return (
        len(found),
        len(places),
        min((i for i, _ in places), default=None),
        max((i for i, _ in places), default=None),
        ",".join(sorted(base)),
        ",".join(sorted(base | short | {m[1] for m in matches})),
        1 if places or short else max([0, *(m[2] for m in matches)]),
        sorted(matches),
    )


def texts():
    """Made-up documents with whole, cut, reordered and reworded notices and phrases."""
    rng = random.Random(8)
    out = [r[1] for r in odd_rows() if len(r[1] or "") < 50_000]
    out += ["CC-BY 4.0 cc\n by", "ccc by cc bye cc by", "All RIGHTS, reserved_general Public License",
            "é cc by\U0001f600", "\U0001f600\U0001f600 all rights reserved x", "cc by cc by general public license",
            "allé rights reserved", "K cc by"]
    for notice in NOTICES.values():
        parts = notice.split()
        for drop in range(0, 6):
            some = parts[:]
            for _ in range(drop):
                some.pop(rng.randrange(len(some)))
            if rng.random() < 0.5:
                rng.shuffle(some)
            out.append(words(rng, 5) + "\n" + " ".join([*some, words(rng, 3)]).upper() + "\nthe end of this")
    return out


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_matches_equal_a_comparison_of_all_lines(spark, threshold):
    all_texts = texts()
    docs = spark.createDataFrame([*enumerate(all_texts)], "doc_id long, text string")
    for r in find_licenses(docs, threshold=threshold).collect():
        notices = [(n["block"], n["label"], pytest.approx(n["containment"])) for n in r["notices"] or []]
        found = (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"], r["score"], notices)
        expected = plain(all_texts[r["doc_id"]], threshold)
        assert found == expected, all_texts[r["doc_id"]]


def test_rows_are_kept(odd_documents, no_documents):
    assert find_licenses(odd_documents).count() == odd_documents.count()
    assert find_licenses(no_documents).count() == 0


def test_scattered_words_are_no_notice(spark):
    """Every notice's words in one line, in random order and far apart; and whole notices at odd places in long lines."""
    rng = random.Random(5)
    scattered, whole = [], []
    for notice in NOTICES.values():
        line = words(rng, 200).split()
        for word in rng.sample(notice.split(), len(notice.split())):
            line.insert(rng.randrange(len(line)), word)
        scattered.append(" ".join(line))
        whole += [f"{words(rng, before)} {notice} {words(rng, 90)}" for before in range(1, 60, 7)]
    docs = spark.createDataFrame([*enumerate(scattered + whole)], "doc_id long, text string")
    rows = find_licenses(docs).orderBy("doc_id").collect()
    assert {(r["labels"], r["notices"] is None) for r in rows[: len(scattered)]} <= {("", True), ("gpl", True)}
    labels = [label for label in NOTICES for _ in range(1, 60, 7)]
    assert all(label in r["labels"].split(",") and r["score"] == 1 for r, label in zip(rows[len(scattered) :], labels))


def test_wrapped_notices_are_found(spark):
    """The usual line ends of two licence texts, one of them in a comment, and one word a line."""
    mit = (
        "Copyright (c) A. Body\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
        "of this software and associated documentation files (the \"Software\"), to deal"
    )
    bsd = (
        "# Redistribution and use in source and binary forms, with or without\n"
        "# modification, are permitted provided that the following conditions are met:"
    )
    narrow = "\n".join(NOTICES["mpl"].split())
    docs = spark.createDataFrame([*enumerate([mit, bsd, narrow])], "doc_id long, text string")
    rows = find_licenses(docs).orderBy("doc_id").collect()
    assert [(r["labels"], r["score"]) for r in rows] == [("mit", 1), ("bsd", 1), ("mpl", 1)]
    assert [[n["block"] for n in r["notices"]] for r in rows] == [[2], [0], [0]]


def test_short_notices_are_found(spark):
    expected = {
        "Released under the MIT License.": "mit",
        "Available under the\n3-Clause BSD License": "bsd",
        "SPDX-License-Identifier: none; under the terms of the Apache License": "apache",
        "Summit license, under the emit license": "",
    }
    docs = spark.createDataFrame([*enumerate(expected)], "doc_id long, text string")
    rows = find_licenses(docs).orderBy("doc_id").collect()
    assert [(r["labels"], r["score"]) for r in rows] == [(label, bool(label)) for label in expected.values()]
