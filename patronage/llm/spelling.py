"""Grouping the spelling variants of a corpus vocabulary.

Words one edit apart are looked for in sorted lists.  The edit matrix of a word
against a list is filled row by row along the listed words; neighbours in the list share
their beginning, and so the rows that belong to it, which are therefore computed once
for the whole range of words behind it.  Only the three cells around the diagonal can stay within
one edit, and a range whose row holds none of those is skipped whole.

The lists are made so that no task needs the vocabulary.  An edit falls into one of three
windows of a word, and everything outside the window is equal in both words: words that agree
outside a window form a list of what they have inside.  Crowded lists are split into
narrower windows until they are small; a window of one character holds at most one word per letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.common import shuffle_partitions

LETTERS = "A-Za-zÀ-ÿ"
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
#: Words in one list; longer lists are split.
CROWDED = 20_000
#: Words of a list that are looked up at once, and listed words that are read at once.
LOOKUPS, LISTED = 8_192, 100_000
WINDOWS = 3

_FAR = 9  # any distance above one edit
_LETTER = re.compile(f"[{LETTERS}]")
# By Latin-1 byte: letters, A-Z in lower case, and a blank for everything else.
_WORDS = bytes(
    ord(c.lower() if c.isascii() else c) if _LETTER.match(c) else ord(" ") for c in map(chr, range(256))
)


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words of a corpus and how often they occur: word and n.

    Words are runs of Latin letters, A-Z in lower case, with at least ``min_length`` letters.  Null texts
    have none, repeated rows count again, and other columns than text are not looked at.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(totals: Counter) -> pa.RecordBatch:
            found = {w.decode("latin-1"): n for w, n in totals.items() if len(w) >= min_length}
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"]
            )

        totals: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                # All letters are in Latin-1; what is not becomes a question mark, which parts words.
                totals.update((text.as_py() or "").encode("latin-1", "replace").translate(_WORDS).split())
                if len(totals) >= COUNTED_WORDS:
                    yield rows(totals)
                    totals = Counter()
        if totals:
            yield rows(totals)

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _in_window(word: Column, longer: Column, start: Column, end: Column) -> list[Column]:
    """A word without and with the window from ``start`` to ``end``, which counts in the longer word."""
    end = end - (longer - F.length(word))
    return [
        longer.alias("longer"),
        start.alias("start"),
        F.substring(word, F.lit(1), start).alias("before"),
        F.substring(word, end + 1, F.length(word)).alias("after"),
        F.substring(word, start + 1, end - start).alias("inside"),
    ]


LIST = ["longer", "start", "before", "after"]


def _lists(words: DataFrame) -> DataFrame:
    """Every word in the lists where words one edit away must also be."""
    size = F.length("word")
    # The longer word of a pair has this word's length or one more.
    lengths = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longer"))
    cut = [F.floor(F.col("longer") * i / WINDOWS).cast("int") for i in range(WINDOWS + 1)]
    windows = F.array(*[F.struct(a.alias("from"), b.alias("to")) for a, b in zip(cut, cut[1:])])
    placed = lengths.select("word", "n", "longer", F.inline(windows)).where(F.col("from") < F.col("to"))
    return _narrow(placed.select("word", "n", *_in_window(F.col("word"), F.col("longer"), F.col("from"), F.col("to")), F.col("to").alias("end")))


def _narrow(lists: DataFrame) -> DataFrame:
    """Split crowded lists into two windows each, until none is left that could be split."""
    done = None
    while True:
        crowded = (
            lists.where(F.col("end") - F.col("start") > 1)
            .groupBy(*LIST, "end")
            .count()
            .where(F.col("count") > CROWDED)
            .drop("count")
            .checkpoint()
        )
        if crowded.isEmpty():
            return lists if done is None else done.union(lists)
        same = [*LIST, "end"]
        rest = lists.join(crowded, same, "left_anti").select(lists.columns)
        done = rest if done is None else done.union(rest)
        middle = F.floor((F.col("start") + F.col("end")) / 2).cast("int")
        halves = F.array(
            F.struct(F.col("start").alias("from"), middle.alias("to")),
            F.struct(middle.alias("from"), F.col("end").alias("to")),
        )
        lists = (
            lists.join(crowded, same, "left_semi")
            .select("word", "n", "longer", F.inline(halves))
            .select("word", "n", *_in_window(F.col("word"), F.col("longer"), F.col("from"), F.col("to")), F.col("to").alias("end"))
            .checkpoint()
        )


def _shared_starts(code: np.ndarray, at: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Characters that each listed word shares with the one above it; -1 at the top of a list."""
    shared = np.where(first, -1, 0)
    rows, depth = np.flatnonzero(~first), 0
    while len(rows):
        rows = rows[(size[rows] > depth) & (size[rows - 1] > depth)]
        rows = rows[code[at[rows] + depth] == code[at[rows - 1] + depth]]
        depth += 1
        shared[rows] = depth
    return shared


def one_edit_apart(texts: list[str], first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows one edit apart within sorted lists; ``first`` marks the top row of each list."""
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    at = np.cumsum(size + 1) - size - 1
    code = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), "<u4")
    shared = _shared_starts(code, at, size, first)
    tops = np.flatnonzero(first)
    ends = np.append(tops[1:], len(texts))
    of_list = np.cumsum(first) - 1
    pairs = []
    for start in range(0, len(texts), LOOKUPS):
        word = np.arange(start, min(start + LOOKUPS, len(texts)))
        low, high = tops[of_list[word]], ends[of_list[word]]
        # Distances of the empty beginning from the word's beginnings of length -1, 0 and 1.
        row = np.stack([np.full(len(word), _FAR), np.zeros(len(word), int), np.where(size[word] > 0, 1, _FAR)])
        depth = 0
        while True:
            # Each pair is found from its upper word, so ranges that end above the word are done.
            going = (row.min(axis=0) <= 1) & (high > word + 1)
            word, low, high, row = word[going], low[going], high[going], row[:, going]
            if not len(word):
                break
            apart = size[word] - depth + 1  # which cell belongs to the whole word
            ended = np.flatnonzero((size[low] == depth) & (low > word) & (apart >= 0) & (apart <= 2))
            ended = ended[row[apart[ended], ended] == 1]
            pairs.append((word[ended], low[ended]))
            # The ranges one character further.
            tops_below = np.flatnonzero((shared <= depth) & (size > depth))
            left, right = np.searchsorted(tops_below, low), np.searchsorted(tops_below, high)
            many = right - left
            parent = np.repeat(np.arange(len(word)), many)
            child = np.arange(many.sum()) + np.repeat(left - np.cumsum(many) + many, many)
            last = child + 1 == right[parent]
            low = tops_below[child]
            high = np.where(last, high[parent], tops_below[np.minimum(child + 1, len(tops_below) - 1)])
            word, above = word[parent], row[:, parent]
            letter = code[at[low] + depth]

            def differs(place: int) -> np.ndarray:
                inside = (place >= 0) & (place < size[word])
                return np.where(inside, code[at[word] + np.clip(place, 0, size[word])] != letter, _FAR)

            row = np.empty_like(above)
            row[0] = np.minimum(above[0] + differs(depth - 1), above[1] + 1)
            row[1] = np.minimum(np.minimum(above[1] + differs(depth), above[2] + 1), row[0] + 1)
            row[2] = np.minimum(above[2] + differs(depth + 1), row[1] + 1)
            for cell in range(3):
                row[cell][depth + cell > size[word]] = _FAR
            depth += 1
    if not pairs:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    upper, lower = map(np.concatenate, zip(*pairs))
    return upper, lower


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every pair in whole lists, which arrive one after the other."""

    def found(rows: pa.Table, first: np.ndarray) -> pa.RecordBatch:
        upper, lower = one_edit_apart(rows["inside"].to_pylist(), first)
        # Two words of the shorter length belong to another list.
        full = rows["size"].to_numpy() == rows["longer"].to_numpy()
        good = full[upper] | full[lower]
        one, other = np.concatenate([upper[good], lower[good]]), np.concatenate([lower[good], upper[good]])
        words = rows["word"].combine_chunks()
        return pa.RecordBatch.from_arrays(
            [words.take(pa.array(one)), words.take(pa.array(other)), rows["n"].combine_chunks().take(pa.array(other))],
            ["word", "near", "near_n"],
        )

    def tops(rows: pa.Table) -> np.ndarray:
        first = np.zeros(len(rows), bool)
        first[:1] = True
        for name in LIST:
            values = rows[name].combine_chunks()
            first[1:] |= pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        return first

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= LISTED:
            rows = pa.Table.from_batches(held)
            first = tops(rows)
            cut = int(np.flatnonzero(first)[-1])  # the last list may go on
            if cut:
                yield found(rows[:cut], first[:cut])
            held = rows[cut:].to_batches()
    if held:
        rows = pa.Table.from_batches(held)
        yield found(rows, tops(rows))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced character.

    ``words`` has word and n, each word once; the result has word, near and the near word's count near_n, with a
    row for either direction.
    """
    width = shuffle_partitions(words.sparkSession)
    lists = _lists(words).select(*LIST, "inside", "word", F.length("word").alias("size"), "n")
    pairs = (
        lists.repartition(width, *LIST)
        .sortWithinPartitions(*LIST, "inside")
        .mapInArrow(_find, "word string, near string, near_n long")
    )
    # An edit within a run of equal letters may lie in two windows.
    return pairs.repartition(width, "word").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Where the forms of each word end: word and root.  Every round doubles the steps taken."""
    chains = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = chains.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).checkpoint()
        chains = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return chains


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The usual form of every word: word, form, root, n, n_near and form_n.

    ``words`` has word and n, each word once.  Of the words one edit away (n_near of them) the most frequent is the
    form, the first in code-point order on a tie, if it occurs at least ``times`` (2 or more) as often; a word without one has
    null.  Forms may have a form themselves: root is where that ends, the word itself if it has none.
    """
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    judged = (
        words.join(near, "word", "left")
        .select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        )
        .checkpoint()
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
