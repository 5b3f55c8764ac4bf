from __future__ import annotations

from collections import Counter

from patronage.llm.quality_rules import STATS, Rules, host_rates, judge_documents, text_stats
from tests.llm.conftest import SCHEMA, odd_rows

BLANKS = " \t\n\v\f\r"


def slow_stats(text):
    text = text or ""
    words = "".join(" " if c in BLANKS else c for c in text).split(" ")
    words = [w for w in words if w]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {
        i + k
        for i in range(len(words) - 2)
        if windows[tuple(words[i : i + 3])] > 1
        for k in range(3)
    }
    seen, dup = set(), 0
    for line in text.split("\n"):
        if line.strip(BLANKS):
            dup += line in seen
            seen.add(line)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, dup, len(again)


def test_statistics_equal_a_plain_count():
    texts = [r[1] for r in odd_rows()] + ["a b a b a b", "a b c a b c", "#x\x1fy z <b>\r\n<b>"]
    for text in texts:
        assert text_stats(text) == slow_stats(text)


def test_every_row_is_judged_once(odd_documents):
    rows = judge_documents(odd_documents).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r[0] for r in odd_rows())
    for r in rows:
        failed = r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]
        assert r["base_failed"] == failed
        assert not (failed and r["kept"])
        assert None not in [r[s] for s in STATS]


def test_empty_table(no_documents):
    assert judge_documents(no_documents).count() == 0


def test_rates_shrink_towards_the_mean(spark):
    judged = [("good", False)] * 95 + [("good", True)] * 5 + [("bad", True)] * 100 + [(None, True)]
    rates = {r["host"]: r["host_rate"] for r in host_rates(
        spark.createDataFrame(judged, "host string, failed boolean")).collect()}
    assert 0.05 < rates["good"] < 0.2
    assert 0.9 < rates["bad"] < 1
    assert rates[None] < rates["bad"]  # one failure proves less than a hundred


def test_a_bad_host_loses_its_good_documents(spark):
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(i, "short", "en", "bad", 5) for i in range(200)]
    rows += [(900, good, "en", "bad", 1)]
    rows += [(1000 + i, good, "en", "fine", 1) for i in range(200)]
    kept = judge_documents(spark.createDataFrame(rows, SCHEMA), Rules()).where("kept").collect()
    assert {r["doc_id"] for r in kept} == {1000 + i for i in range(200)}


def test_cluttered_documents_go_and_clean_ones_of_their_host_stay(spark):
    """Made-up texts; ``tidy`` hardly ever fails, every fourth document of ``mixed`` does."""
    good = " ".join(f"w{i}" for i in range(80))
    junk = " ".join(f"w{i}$$$" for i in range(80))
    lines = "\n".join([*(f"w{i} v{i} x{i}" for i in range(25)), *["-"] * 12])
    slightly = good + " " + "#" * 60
    rows = [(i, good, "en", "tidy", 1) for i in range(400)] + [(1000 + i, good, "en", "mixed", 1) for i in range(90)]
    rows += [(2000 + i, junk, "en", "mixed", 1) for i in range(30)]
    rows += [(3000, junk, "en", "tidy", 1), (3001, slightly, "en", "mixed", 1), (3002, lines, "en", "mixed", 1)]
    rows += [(4000, slightly, "en", "tidy", 1)]
    judged = judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert not any(r["base_failed"] for r in judged)
    assert {r["doc_id"] for r in judged if not r["kept"]} == {*range(2000, 2030), 3000, 3001, 3002}
