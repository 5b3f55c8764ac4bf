"""Byte-level BPE encoding of whole corpora, each distinct word encoded once.

Words (the matches of the tokenizer's split pattern) repeat a lot, so documents
are first written as numbers into the word list of a block of documents.  The
word lists are shuffled by word: every distinct word meets in one place, is
encoded there once, and its token ids go back to the blocks that asked for it.
A block then puts the ids in the order of its documents.  Decoding looks ids up
in the token-byte table, which is as small as the vocabulary.

Documents and word lists leave the splitting step through one shuffle, so texts
are split once and neither texts nor word positions are shuffled again.  The
input must come out the same when Spark reads it again, as stored tables do; a
block is named by its words, so a lost task that is repeated on other rows ends
in an error, not in wrong ids.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.common import read, shuffle_partitions

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text that share one word list; a longer document is a block of its own.
BLOCK_CHARS = 8_000_000

_GAP = b"\xff"  # stands between words; no UTF-8 text contains it

_SPLIT_ROWS = pa.schema(
    [("key", pa.int64()), ("doc_id", pa.int64()), ("numbers", pa.binary()), ("words", pa.binary())]
)
_ID_ROWS = pa.schema(
    [("key", pa.int64()), ("numbers", pa.binary()), ("lengths", pa.binary()), ("ids", pa.binary())]
)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def parse_ranks(raw: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 and number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, raw.splitlines())}


def _pack(numbers) -> bytes:
    """Whole numbers as compressed bytes, all lowest bytes first: small numbers take little."""
    planes = np.asarray(numbers, dtype="<u4").view(np.uint8).reshape(-1, 4).T
    return zlib.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


class _WordList(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _split(pattern: str, buckets: int):
    """Turn documents into word numbers (keyed by block) and word lists (keyed by bucket)."""

    def block_rows(docs: list[tuple[int | None, bytes]], words: _WordList) -> pa.RecordBatch:
        name = xxhash.xxh64()
        lists: dict[int, tuple[list[int], list[bytes]]] = {}
        for word, number in words.items():
            raw = word.encode()
            name.update(raw)
            numbers, members = lists.setdefault(xxhash.xxh32_intdigest(raw) % buckets, ([], []))
            numbers.append(number)
            members.append(raw)
        block = name.intdigest() - (1 << 63)
        rows = [(block, doc_id, numbers, None) for doc_id, numbers in docs]
        # In word-list rows the block stands in the doc_id column.
        rows += [
            (bucket, block, _pack(numbers), zlib.compress(_GAP.join(members), 1))
            for bucket, (numbers, members) in lists.items()
        ]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, t) for column, t in zip(zip(*rows), _SPLIT_ROWS.types)],
            schema=_SPLIT_ROWS,
        )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(pattern)
        docs, words, chars = [], _WordList(), 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                found = (m.group() for m in find.finditer(text)) if len(text) > BLOCK_CHARS else find.findall(text)
                docs.append((doc_id, _pack(np.fromiter(map(words.__getitem__, found), "<u4"))))
                chars += len(text)
                if chars >= BLOCK_CHARS:
                    yield block_rows(docs, words)
                    docs, words, chars = [], _WordList(), 0
        if docs:
            yield block_rows(docs, words)

    return split


def _encode_words(ranks, pattern: str):
    """Encode each distinct word of the word lists once; answer every block's list."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=parse_ranks(ranks.value), special_tokens={}
        )
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            rows = []
            for block, numbers, words in zip(*(batch.column(i) for i in (1, 2, 3))):
                if not words.is_valid:
                    continue
                ids = []
                for word in zlib.decompress(words.as_py()).split(_GAP):
                    if word not in known:
                        known[word] = encoding.encode_ordinary(word.decode())
                    ids.append(known[word])
                flat = [i for own in ids for i in own]
                rows.append((block.as_py(), numbers.as_py(), _pack([*map(len, ids)]), _pack(flat)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, t) for column, t in zip(zip(*rows), _ID_ROWS.types)],
                    schema=_ID_ROWS,
                )

    return encode


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... for each start and length, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _reassemble(split_rows: pa.Table, id_rows: pa.Table) -> pa.Table:
    """The token ids of a block's documents, in document order."""
    docs = split_rows.filter(split_rows["words"].is_null())
    answers = [[_unpack(x.as_py()) for x in id_rows[c]] for c in ("numbers", "lengths", "ids")]
    numbers, lengths, ids = (np.concatenate([*a, np.empty(0, np.int64)]) for a in answers)
    size = int(numbers.max()) + 1 if len(numbers) else 0
    start_of, length_of = np.zeros(size, np.int64), np.full(size, -1, np.int64)
    start_of[numbers], length_of[numbers] = np.cumsum(lengths) - lengths, lengths
    out = []
    for packed in docs["numbers"]:
        words = _unpack(packed.as_py())
        if len(words) and (words.max() >= size or length_of[words].min() < 0):
            raise RuntimeError("a block's words have no ids: its input changed between reads")
        out.append(ids[_spread(start_of[words], length_of[words])].astype("<u4").tobytes())
    return pa.table({"doc_id": docs["doc_id"], "ids": pa.array(out, pa.binary())})


def encode_documents(docs: DataFrame, rank_file: str | None = None, pattern: str = SPLIT) -> DataFrame:
    """Token ids of every row: doc_id and ids (binary, little-endian unsigned 32-bit numbers).

    ``docs`` has doc_id and text; other columns are not looked at.  Special tokens
    are ordinary text.  Null and empty texts have no ids, and repeated rows come
    out repeated.
    """
    spark = docs.sparkSession
    with open(rank_file or default_rank_file(), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())  # the vocabulary, of fixed size
    width = shuffle_partitions(spark)
    split = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(_split(pattern, 4 * width), "key long, doc_id long, numbers binary, words binary")
        .repartition(width, "key")
    )
    ids = split.mapInArrow(
        _encode_words(ranks, pattern), "key long, numbers binary, lengths binary, ids binary"
    )
    return (
        split.groupBy("key")
        .cogroup(ids.groupBy("key"))
        .applyInArrow(_reassemble, "doc_id long, ids binary")
    )


def decoder(spark: SparkSession, rank_file: str | None = None):
    """A column function from ids, as encoded above, to the bytes of their tokens."""
    with open(rank_file or default_rank_file(), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def decode(ids: Column) -> Column:
        @F.arrow_udf("binary")
        def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = {rank: token for token, rank in parse_ranks(ranks.value).items()}
            for batch in batches:
                yield pa.array(
                    [
                        None if x is None else b"".join(map(table.__getitem__, np.frombuffer(x, "<u4").tolist()))
                        for x in batch.to_pylist()
                    ],
                    pa.binary(),
                )

        return tokens(ids)

    return decode


def token_digests(spark: SparkSession, docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Per document its number of tokens and digests of the ids and of the decoded bytes."""
    encoded = encode_documents(docs, rank_file)
    decode = decoder(spark, rank_file)
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every stored document, encoded and decoded again."""
    return token_digests(spark, read(spark, tables_dir, "documents"))
