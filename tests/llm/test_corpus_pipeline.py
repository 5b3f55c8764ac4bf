from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from corpus_pipeline import STAGES, run
from patronage.llm.bpe import SPLIT, default_rank_file, parse_ranks
from tests.llm.conftest import SCHEMA, words


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Made-up documents: clean ones, junk, copies, near copies and a shared passage."""
    rng = random.Random(9)
    clean = [words(rng, rng.randint(150, 400)) for _ in range(60)]
    passage = words(rng, 70)
    texts = [*clean, "too short", "spam spam " * 80, None, "", clean[0], clean[1].replace("ba", "bo", 1)]
    texts += [words(rng, 100) + " " + passage, words(rng, 100) + " " + passage]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    return str(folder), texts, passage


def test_each_stage_takes_effect(spark, stored):
    folder, texts, passage = stored
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    n = len(texts)
    junk = {60, 61, 62, 63}
    assert {*left["quality_rules"]} == {*range(n)} - junk
    assert {*range(2, 60), 0, 1, n - 2, n - 1} <= {*left["near_duplicates"]}
    assert n - 4 not in left["near_duplicates"]
    assert passage in left["repeats"][n - 2] and passage not in left["repeats"][n - 1]
    assert all(left["repeats"][i] == texts[i] for i in range(60))
    sizes = Counter(r["doc_id"] for r in docs.collect())
    assert max(sizes.values()) == 2 and {*sizes} <= {*left["repeats"]}


def test_the_whole_run_ends_in_tokens(spark, stored):
    folder, texts, _ = stored
    with open(default_rank_file(), "rb") as file:
        ranks = parse_ranks(file.read())
    encoding = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = run(spark, folder).collect()
    assert rows
    for r in rows:
        if r["doc_id"] < 60:
            ids = np.frombuffer(r["ids"], "<u4").tolist()
            assert encoding.decode(ids) == texts[r["doc_id"]] and len(ids) == r["n_tokens"]


def test_rows_that_share_an_id(spark):
    """Equal rows, equal ids with different texts, and missing ids, with junk among them."""
    rng = random.Random(4)
    a, b, c, d = (words(rng, 200) for _ in range(4))
    junk = "spam spam " * 80
    rows = [(1, a), (1, a), (1, b), (1, junk), (None, c), (None, junk), (None, c), (None, None), (2, c), (None, d), (3, a)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
    stages = dict(STAGES)
    clean = stages["quality_rules"](spark, docs, "")
    assert Counter((r["doc_id"], r["text"]) for r in clean.collect()) == Counter(r for r in rows if r[1] not in (junk, None))
    single = stages["near_duplicates"](spark, clean, "")
    assert single.columns == docs.columns
    found = Counter((r["doc_id"], r["text"]) for r in single.collect())
    assert found == Counter({(1, a): 1, (1, b): 1, (2, c): 1, (None, d): 1})


def test_an_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).count() == 0
