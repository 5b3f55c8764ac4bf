from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from patronage.llm import bpe
from patronage.llm.bpe import SPLIT, decoder, default_rank_file, encode_documents, parse_ranks


@pytest.fixture(scope="module")
def library():
    with open(default_rank_file(), "rb") as file:
        ranks = parse_ranks(file.read())
    return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def ids_of(row) -> tuple[int, ...]:
    return tuple(np.frombuffer(row["ids"], "<u4").tolist())


@pytest.mark.parametrize("block_chars", [500, 8_000_000])
def test_ids_equal_the_tokenizer_library(monkeypatch, odd_documents, library, block_chars):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", block_chars)
    expected = Counter(
        (r["doc_id"], tuple(library.encode_ordinary(r["text"] or "")))
        for r in odd_documents.select("doc_id", "text").collect()
    )
    assert Counter((r["doc_id"], ids_of(r)) for r in encode_documents(odd_documents).collect()) == expected


def test_split_points_and_round_trip(spark, library):
    rng = random.Random(2)
    pieces = ["'s", "'", "''ll", "  ", "\n", "\t ", " \n x", "Ab", "é", "東京", "12", "½", "<|endoftext|>", "\U0001f600",
              " ", "!", "...", " ", "\x00", "x" * 300, "é", "‍"]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randint(0, 30)))) for i in range(400)]
    encoded = encode_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    decode = decoder(spark)
    texts = dict(rows)
    for r in encoded.withColumn("bytes", decode(F.col("ids"))).collect():
        assert list(ids_of(r)) == library.encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["bytes"]) == texts[r["doc_id"]].encode()


def test_empty_table_and_null_ids(spark, no_documents):
    assert encode_documents(no_documents).count() == 0
    rows = encode_documents(spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string"))
    assert sorted(len(r["ids"]) for r in rows.collect()) == [0, 8]
