from __future__ import annotations

import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from patronage.llm import pieces
from patronage.llm.pieces import default_model_file, encode_pieces, piece_decoder, read_character_map


def compile_map(replacements: dict[str, str]) -> bytes:
    """A character map in the compiled form: every node's children get a free block of 256 cells."""
    texts, starts = b"", {}
    for source, new in replacements.items():
        starts[source.encode()] = len(texts)
        texts += new.encode() + b"\0"
    nodes = sorted({key[:i] for key in starts for i in range(len(key) + 1)})
    block = {node: 256 * (i + 1) for i, node in enumerate(nodes)}
    cells = [0] * (256 * (len(nodes) + 1))
    places = {b"": 0} | {n: block[n[:-1]] ^ n[-1] for n in nodes if n}
    for node, place in places.items():
        cells[place] = (place ^ block[node]) << 10 | (node in starts) << 8 | (node[-1] if node else 0)
        if node in starts:
            cells[block[node]] = starts[node] | 1 << 31
    trie = b"".join(c.to_bytes(4, "little") for c in cells)
    return len(trie).to_bytes(4, "little") + trie + texts


REPLACEMENTS = {"ﬁ": "fi", "é": "é", "e": "e", "　": " ", "\t": " ", "½": "1/2", "​": "", "ab": "B", "abc": "CC"}


@pytest.fixture(scope="module", params=["as delivered", "own map", "own map, spaces squeezed"])
def model_file(request, tmp_path_factory):
    """The delivered model, and copies of it with a small character map of the test's own."""
    if request.param == "as delivered":
        return default_model_file()
    with open(default_model_file(), "rb") as file:
        model = model_format.ModelProto.FromString(file.read())
    squeezed = "squeezed" in request.param
    kept = {key: new for key, new in REPLACEMENTS.items() if new or not squeezed}
    model.normalizer_spec.precompiled_charsmap = compile_map(kept)
    model.normalizer_spec.remove_extra_whitespaces = squeezed
    path = tmp_path_factory.mktemp("model") / "own.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def library_pieces(processor, text: str) -> tuple:
    """Ids and byte spans as the library gives them; it counts in characters."""
    found = processor.encode(text, return_type="offset_mapping")
    at = [len(text[:i].encode()) for i in range(len(text) + 1)]
    return tuple(found["ids"]), tuple(at[i] for i, _ in found["offsets"]), tuple(at[j] for _, j in found["offsets"])


def test_character_map_is_read_back():
    assert read_character_map(compile_map(REPLACEMENTS)) == REPLACEMENTS
    assert read_character_map(b"") == {}


def test_ids_and_spans_equal_the_library(spark, model_file):
    rng = random.Random(3)
    parts = ["a", "ab", "abc", "e", "é", "ﬁ", " ", "  ", "\n", "\t", "　", "​", "½", "東京", "\U0001f600", "▁",
             "the", " and", "1234", "é", "\x85", "<s>", "<0x41>", "x" * 90, "."]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 25)))) for i in range(600)]
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    decode = piece_decoder(spark, model_file)
    encoded = encode_pieces(spark.createDataFrame(rows, "doc_id long, text string"), model_file, decoded=True)
    texts = dict(rows)
    for r in encoded.withColumn("text", decode(F.col("ids"))).collect():
        text = texts[r["doc_id"]]
        assert (tuple(r["ids"]), tuple(r["starts"]), tuple(r["ends"])) == library_pieces(processor, text), repr(text)
        assert r["text"] == r["decoded"] == processor.decode(processor.encode(text))


@pytest.mark.parametrize("limit", [3, 2_000_000])
def test_odd_rows(monkeypatch, odd_documents, no_documents, limit):
    monkeypatch.setattr(pieces, "BATCH_PIECES", limit)
    processor = sentencepiece.SentencePieceProcessor(model_file=default_model_file())
    expected = Counter(
        (r["doc_id"], tuple(processor.encode(r["text"] or ""))) for r in odd_documents.select("doc_id", "text").collect()
    )
    assert Counter((r["doc_id"], tuple(r["ids"])) for r in encode_pieces(odd_documents).collect()) == expected
    assert encode_pieces(no_documents).count() == 0


def test_null_ids_and_whole_texts(spark):
    rows = encode_pieces(spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string"))
    assert sorted((len(r["ids"]), max(r["ends"], default=0)) for r in rows.collect()) == [(0, 0), (2, 3)]


def test_decoding_null_and_no_ids(spark):
    rows = spark.createDataFrame([(1, [264]), (2, None), (3, []), (4, [264, 264])], "k int, ids array<int>")
    found = rows.select("k", piece_decoder(spark)(F.col("ids")).alias("text")).collect()
    assert {r["k"]: r["text"] for r in found} == {1: "a", 2: None, 3: "", 4: "a a"}
