"""SentencePiece encoding that knows which bytes of the text every piece came from.

A text is normalised first: the model's compiled character map replaces the
longest listed sequence at every place, spaces become a visible mark, and each
character that comes out remembers where its source began.  The normalised text is
cut before spaces, each different stretch is merged into pieces once per task, and
the pieces' lengths lead back through the remembered places to spans of bytes.

Merging is the library's own; only normalisation happens here, so the library gets a
copy of the model that leaves texts as they are.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from patronage.llm.common import read

SPACE = "▁"
#: A task remembers the pieces of this many different stretches, and of none longer than this.
KNOWN_STRETCHES, KNOWN_LENGTH = 300_000, 64
#: Rows leave a task when they hold this many pieces.
BATCH_PIECES = 500_000

_LISTS = ("ids", "starts", "ends")


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_character_map(compiled: bytes) -> dict[str, str]:
    """Source sequences and their replacements in a compiled character map.

    The map is a byte trie in one array of 32-bit cells, behind its length in bytes, and then the
    replacements, each closed by a zero byte.  A cell holds its own byte, a flag for
    "a sequence ends here" and the distance to its children.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    cells = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64)
    replacements = compiled[4 + size :]
    children = np.arange(1, 256)

    def first_child(place: int) -> int:
        cell = int(cells[place])
        return place ^ ((cell >> 10) << (8 if cell & 0x200 else 0))

    found, open_nodes = {}, [(b"", first_child(0))]
    while open_nodes:
        prefix, base = open_nodes.pop()
        places = base ^ children
        inside = places < len(cells)
        hit = np.zeros(255, bool)
        hit[inside] = (cells[places[inside]] & 0x800000FF) == children[inside]
        for byte, place in zip(children[hit].tolist(), places[hit].tolist()):
            sequence, below = prefix + bytes([byte]), first_child(place)
            if cells[place] & 0x100:
                start = int(cells[below]) & 0x7FFFFFFF
                found[sequence.decode()] = replacements[start : replacements.index(b"\0", start)].decode()
            open_nodes.append((sequence, below))
    return found


class Normaliser:
    """Texts as the model wants them, with the source byte at which every character began."""

    def __init__(self, spec):
        self.map = read_character_map(spec.precompiled_charsmap)
        self.longest = max(map(len, self.map), default=0)
        firsts = "".join({re.escape(key[0]) for key in self.map})
        self.first = re.compile(f"[{firsts}]") if firsts else None
        self.prefix = spec.add_dummy_prefix
        self.squeeze = spec.remove_extra_whitespaces
        self.mark = SPACE if spec.escape_whitespaces else " "

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and one source offset per character and one for the end."""
        if not text:
            return "", np.zeros(1, np.int32)
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        widths = np.ones(len(codes) + 1, np.int32)
        for limit in (0x7F, 0x7FF, 0xFFFF):
            widths[1:] += codes > limit
        widths[0] = 0
        origin = np.cumsum(widths, dtype=np.int32)
        if self.first:
            text, origin = self._replace(text, origin)
        if self.squeeze:
            text, origin = self._squeeze(text, origin)
        if self.prefix and (text or not self.squeeze):
            first = origin[0] if self.squeeze else 0
            text, origin = " " + text, np.insert(origin, 0, first)
        return text.replace(" ", self.mark), origin

    def _replace(self, text: str, origin: np.ndarray) -> tuple[str, np.ndarray]:
        parts, places, done = [], [], 0
        found = self.first.search(text)
        while found:
            start = found.start()
            lengths = range(min(self.longest, len(text) - start), 0, -1)
            length = next((n for n in lengths if text[start : start + n] in self.map), 0)
            if length:
                new = self.map[text[start : start + length]]
                parts += [text[done:start], new]
                places += [origin[done:start], np.full(len(new), origin[start], np.int32)]
                done = start + length
            found = self.first.search(text, start + max(length, 1))
        return "".join([*parts, text[done:]]), np.concatenate([*places, origin[done:]])

    def _squeeze(self, text: str, origin: np.ndarray) -> tuple[str, np.ndarray]:
        """Without spaces at both ends, marks at the end included, and with one for every run of them."""
        text = text.rstrip(" " + self.mark)
        start, end = len(text) - len(text.lstrip(" ")), len(text)
        blank = np.frombuffer(text[start:].encode("utf-32-le"), "<u4") == 32
        keep = np.append(~blank, True)
        keep[1:-1] |= ~blank[:-1]
        return re.sub(" +", " ", text[start:]), origin[start : end + 1][keep]


def _plain_model(raw: bytes):
    """The model's own normalisation settings, and a processor of the model without any."""
    model = model_format.ModelProto.FromString(raw)
    spec = model_format.NormalizerSpec()
    spec.CopyFrom(model.normalizer_spec)
    settings = model.trainer_spec
    if (
        settings.treat_whitespace_as_suffix
        or not settings.byte_fallback
        or any(piece.type == piece.USER_DEFINED for piece in model.pieces)
    ):
        raise ValueError("needs a model with byte fallback, spaces before words and no user-defined pieces")
    plain = model.normalizer_spec
    plain.precompiled_charsmap = b""
    plain.add_dummy_prefix = plain.remove_extra_whitespaces = plain.escape_whitespaces = False
    processor = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    # Texts may be cut before a space unless a piece goes on over one.
    whole = any(SPACE in piece.piece.lstrip(SPACE) for piece in model.pieces)
    stretch = re.compile(".+" if whole else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
    return spec, processor, stretch


class _Merger:
    """Piece ids of stretches; what is new in a text goes to the library in one call."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        self.processor = processor
        self.known: dict[str, bytes] = {}

    def __call__(self, stretches: list[str]) -> np.ndarray:
        found = [*map(self.known.get, stretches)]
        if None in found:
            new = [*{s for s, ids in zip(stretches, found) if ids is None}]
            merged = {
                s: array("i", ids).tobytes() for s, ids in zip(new, self.processor.encode(new, num_threads=1))
            }
            found = [merged[s] if ids is None else ids for s, ids in zip(stretches, found)]
            if len(self.known) + len(new) > KNOWN_STRETCHES:
                self.known.clear()
            self.known.update((s, ids) for s, ids in merged.items() if len(s) <= KNOWN_LENGTH)
        return np.frombuffer(b"".join(found), np.int32)


class _Lengths:
    """Characters that pieces stand for.  A character spelled in bytes belongs to its last byte."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        spelled = [int(p[3:-1], 16) if processor.is_byte(i) else -1 for i, p in enumerate(pieces)]
        self.of_piece = np.array([len(p) for p in pieces], np.int32)
        self.spelled = np.array([b >= 0 for b in spelled])
        self.goes_on = np.array([0x80 <= b < 0xC0 for b in spelled])

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.of_piece[ids]
        spelled = np.flatnonzero(self.spelled[ids])
        lengths[spelled] = ~np.append(self.goes_on[ids], False)[spelled + 1]
        return lengths


def _encode(model, decoded: bool):
    def rows(doc_ids: list, columns: list[tuple[np.ndarray, ...]], decode) -> pa.RecordBatch:
        ends = np.cumsum([0, *(len(ids) for ids, _, _ in columns)]).astype(np.int32)
        lists = [
            pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(column), pa.int32()))
            for column in zip(*columns)
        ]
        found = dict(zip(("doc_id", *_LISTS), [pa.array(doc_ids, pa.int64()), *lists]))
        if decoded:
            # One row's ids at a time become Python numbers.
            found["decoded"] = pa.array((decode(ids.tolist()) for ids, _, _ in columns), pa.string())
        return pa.RecordBatch.from_pydict(found)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, processor, stretch = _plain_model(model.value)
        normalise, merge, measure = Normaliser(spec), _Merger(processor), _Lengths(processor)
        decode = sentencepiece.SentencePieceProcessor(model_proto=model.value).decode
        for batch in batches:
            doc_ids, columns, held = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                plain, origin = normalise(text.as_py() or "")
                ids = merge(stretch.findall(plain))
                lengths = measure(ids)
                ends = np.cumsum(lengths)
                doc_ids.append(doc_id)
                columns.append((ids, origin[ends - lengths], origin[ends]))
                held += len(ids)
                if held >= BATCH_PIECES:
                    yield rows(doc_ids, columns, decode)
                    doc_ids, columns, held = [], [], 0
            if doc_ids:
                yield rows(doc_ids, columns, decode)

    return encode


def encode_pieces(docs: DataFrame, model_file: str | None = None, decoded: bool = False) -> DataFrame:
    """Pieces of every row's text: doc_id, and per piece its id and the bytes it came from.

    ``ids``, ``starts`` and ``ends`` are arrays of equal length; a piece stands for the bytes from its
    start up to its end in the UTF-8 text.  Where several pieces share one source character, as
    when a rare character is spelled in bytes, the last of them has its bytes and the others have none.
    With ``decoded``, a column of that name has the text that the ids decode to.

    ``docs`` has doc_id and text; other columns are not looked at.  Null and empty texts have
    no pieces, and repeated rows come out repeated.
    """
    with open(model_file or default_model_file(), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())  # the vocabulary, of fixed size
    schema = "doc_id long, " + ", ".join(f"{name} array<int>" for name in _LISTS) + ", decoded string" * decoded
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encode(model, decoded), schema)


def piece_decoder(spark: SparkSession, model_file: str | None = None):
    """A column function from an array of piece ids to the text that the library decodes."""
    with open(model_file or default_model_file(), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def decode(ids: Column) -> Column:
        @F.arrow_udf("string")
        def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
            for batch in batches:
                values, ends = batch.values.to_numpy(), batch.offsets.to_numpy()
                rows = zip(ends, ends[1:], batch.is_valid().to_pylist())
                # One row's ids at a time become Python numbers.
                yield pa.array(
                    [processor.decode(values[i:j].tolist()) if valid else None for i, j, valid in rows], pa.string()
                )

        return texts(ids)

    return decode


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document encoded into pieces and decoded again, as counts and digests.

    ``n_bytes`` is where the last piece ends in the text: its whole length, as nothing is left out.
    """
    return encode_pieces(read(spark, tables_dir, "documents"), decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).cast("long").alias("n_bytes"),
    )
