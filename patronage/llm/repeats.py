"""Removing long passages that stand in the corpus more than once.

Each byte covered by a ``LENGTH``-byte string that also starts earlier in the
corpus is removed: earlier in the same document, or in one with a smaller id.
A suffix array cut at that depth would put equal strings side by side.  Sorting
every suffix of the corpus is not needed for it, so the sort is done in passes,
most significant part first, and each pass drops what can no longer repeat:

1. All strings are dealt out by their smallest hashed 32-byte piece, which equal
   strings share.  Neighbouring strings mostly share it too and travel as one
   run.  A run whose piece occurs nowhere else is new.  Of equal runs the
   earliest is new and the others are repeats.
2. Different runs around one piece may still share strings.  Only their text is
   shuffled, and a radix sort takes eight bytes of every string per pass;
   strings left alone drop out, and groups equal to full depth are repeats.

Runs are thinned out where they are found, so a passage in very many documents
reaches a task once per batch of documents and not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.llm.common import broadcast_if_small, read, same, shuffle_partitions

LENGTH = 100
PIECE = 32
#: String starts handled at once; its arrays fit a processor cache.
SEGMENT = 1 << 16
#: A piece with more different runs than this is split by whole strings.
CROWDED = 50_000

#: Text that one task holds at a time; larger corpora are dealt out to more tasks.
TASK_BYTES = 1 << 29

_PIECES = LENGTH - PIECE + 1
_PLACE = np.uint64((1 << 17) - 1)  # room for a position inside a segment
_BASE = 0x9E3779B97F4A7C15
_NEW, _UNSURE, _SPLIT = 0, 1, 2
_RUN = ["piece", "text", "slot", "doc", "twin", "at"]


class _Hashes:
    """Polynomial hashes of any stretch of a short buffer, from running sums."""

    def __init__(self) -> None:
        size = SEGMENT + LENGTH + 1
        self.values = np.random.default_rng(7).integers(1, 1 << 64, 256, dtype=np.uint64)
        self.up = np.cumprod(np.full(size, _BASE, np.uint64))
        self.down = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, start, end) -> np.ndarray:
        return _mix((sums[end] - sums[start]) * self.down[start])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _runs(data: np.ndarray, offsets: np.ndarray, hashes: _Hashes) -> tuple[np.ndarray, ...]:
    """Runs of strings in concatenated documents: piece, text hash, start, count, self-repeating."""
    found = []
    stops = np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1])  # where strings would cross the end
    edges = np.union1d(offsets, stops)
    for first in range(0, len(data) - LENGTH + 1, SEGMENT):
        part = data[first : first + SEGMENT + LENGTH - 1]
        sums = hashes.sums(part)
        n = len(part) - PIECE + 1
        piece = _mix((sums[PIECE:] - sums[:n]) * hashes.down[:n]) & ~_PLACE
        place = np.arange(n, dtype=np.uint64)
        leftmost = _smallest(piece | place, _PIECES)
        rightmost = _smallest(piece | (_PLACE - place), _PIECES)
        shared = leftmost & ~_PLACE
        cuts = np.flatnonzero(shared[1:] != shared[:-1]) + 1
        inner = edges[np.searchsorted(edges, first) : np.searchsorted(edges, first + len(shared))]
        cuts = np.union1d(np.union1d(cuts, inner - first), [0]).astype(np.int64)
        ends = np.append(cuts[1:], len(shared))
        doc = np.searchsorted(offsets, cuts + first, side="right") - 1
        whole = cuts + first < stops[doc]
        cuts, ends = cuts[whole], ends[whole]
        text = hashes.of(sums, cuts, ends + LENGTH - 1)
        again = (leftmost[cuts] & _PLACE) != _PLACE - (rightmost[ends - 1] & _PLACE)
        found.append((shared[cuts], text, cuts + first, ends - cuts, again))
    if not found:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, bool))
    return tuple(np.concatenate(x) for x in zip(*found))


def _earliest(rows: dict[str, np.ndarray]) -> np.ndarray:
    """Indices of the earliest of each set of equal runs."""
    key = _mix(rows["piece"].view(np.uint64)) ^ rows["text"].view(np.uint64)
    order = np.argsort(key, kind="stable")
    key = key[order]
    equal = key[1:] == key[:-1]
    many = np.zeros(len(key), bool)
    many[1:] |= equal
    many[:-1] |= equal
    single, several = order[~many], order[many]
    names = ["at", "twin", "doc", "text", "piece"]
    several = several[np.lexsort([rows[c][several] for c in names])]
    new = np.ones(len(several), bool)
    new[1:] = np.logical_or.reduce(
        [rows[c][several][1:] != rows[c][several][:-1] for c in ("text", "piece")]
    )
    return np.concatenate([single, several[new]])


def _packets(rows: dict[str, np.ndarray], key: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Rows grouped by key, each group as one binary value of its columns."""
    order = np.lexsort((rows["at"], rows["doc"], key))
    keys, starts = np.unique(key[order], return_index=True)
    for k, part in zip(keys.tolist(), np.split(order, starts[1:])):
        yield k, b"".join(column[part].astype(np.int64).tobytes() for column in rows.values())


def _unpacked(packets: list[bytes], names: list[str]) -> dict[str, np.ndarray]:
    tables = [np.frombuffer(p, np.int64).reshape(len(names), -1) for p in packets]
    joined = np.concatenate([*tables, np.empty((len(names), 0), np.int64)], axis=1)
    return dict(zip(names, joined))


def _joined(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    texts = [t or b"" for t in texts]
    offsets = np.cumsum([0, *map(len, texts)])
    return np.frombuffer(b"".join(texts), np.uint8), offsets


def _batch(keys: list[int], packets: list[bytes], key: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.array(packets, pa.binary())], names=[key, "packet"]
    )


def _find_runs(buckets: int):
    """Documents (slot, doc, twin, text) to packets of runs, keyed by piece."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            slot, doc, twin = (batch.column(i).to_numpy() for i in range(3))
            data, offsets = _joined(batch.column(3).to_pylist())
            piece, text, start, count, again = _runs(data, offsets, hashes)
            of = np.searchsorted(offsets, start, side="right") - 1
            at = (start - offsets[of]) << 18 | count << 1 | again
            columns = (piece.view(np.int64), text.view(np.int64), slot[of], doc[of], twin[of], at)
            rows = dict(zip(_RUN, columns))
            kept = _earliest(rows)
            rows = {c: v[kept] for c, v in rows.items()}
            bucket = (_mix(rows["piece"].view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            packets = [*_packets(rows, bucket)]
            if packets:
                yield _batch(*map(list, zip(*packets)), "bucket")

    return find


def _judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of all runs around a piece, the earliest of each text, and whether it is surely new."""
    rows = _unpacked([p for b in batches for p in b.column("packet").to_pylist()], _RUN)
    kept = _earliest(rows)
    rows = {c: v[kept] for c, v in rows.items()}
    _, where, texts = np.unique(rows["piece"], return_inverse=True, return_counts=True)
    texts = texts[where]
    kind = np.where(texts > CROWDED, _SPLIT, np.where((texts > 1) | (rows["at"] & 1 > 0), _UNSURE, _NEW))
    slot = rows.pop("slot")
    out = {
        "doc": rows["doc"],
        "twin": rows["twin"],
        "at": rows["at"] >> 1 << 2 | kind,
        "piece": np.where(kind == _NEW, 0, rows["piece"]),
    }
    packets = [*_packets(out, slot)]
    if packets:
        yield _batch(*map(list, zip(*packets)), "slot")


_FOUND = ["doc", "twin", "at", "piece"]


def _places(table: pa.Table, names: list[str], packets: list[bytes]):
    """The different texts of a slot as one buffer, and its packets' rows with their place in it.

    Also returns, for every text row of the slot, which of the different texts it has.
    """
    texts = table.filter(table["packet"].is_null())
    rows = _unpacked(packets, names)
    doc, twin = (np.concatenate([np.asarray(texts[c], np.int64), rows[c]]) for c in ("doc", "twin"))
    order = np.lexsort((twin, doc))
    begins = np.zeros(len(order), np.int64)
    begins[1:] = (doc[order][1:] != doc[order][:-1]) | (twin[order][1:] != twin[order][:-1])
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(begins)
    _, first, own = np.unique(number[: len(texts)], return_index=True, return_inverse=True)
    # Every run comes from a text, so the numbers have no gaps.
    data, offsets = _joined(texts["text"].take(first).to_pylist())
    rows["start"] = offsets[number[len(texts) :]] + (rows["at"] >> 19)
    rows["count"] = rows["at"] >> 2 & (1 << 17) - 1
    return texts["row"], own, data, offsets, rows


def _unsure_texts(buckets: int):
    """The text of runs that may share strings with other runs, keyed by piece."""

    def collect(table: pa.Table) -> pa.Table:
        slot = table["slot"][0].as_py() if len(table) else 0
        _, _, data, _, rows = _places(table, _FOUND, table["packet"].drop_null().to_pylist())
        unsure = np.flatnonzero(rows["at"] & 3 != _NEW)
        out: dict[int, list] = {}
        seen: dict[bytes, tuple] = {}
        raw = data.tobytes()
        columns = (rows[c][unsure].tolist() for c in ("doc", "twin", "at", "piece", "start", "count"))
        for doc, twin, at, piece, start, count in zip(*columns):
            if at & 3 == _UNSURE:
                text = raw[start : start + count + LENGTH - 1]
                out.setdefault((piece >> 17) % buckets, []).append((doc, twin, at >> 19, len(text), text))
                continue
            for i in range(count):
                text = raw[start + i : start + i + LENGTH]
                place = (doc, twin, (at >> 19) + i)
                seen[text] = min(place, seen.get(text, place))
        for text, place in seen.items():
            out.setdefault(int.from_bytes(text[:8]) % buckets, []).append((*place, LENGTH, text))
        packets = []
        for runs in out.values():
            *numbers, texts = zip(*runs)
            numbers = np.array([*numbers, [slot] * len(runs)], np.int64)
            packets.append((numbers.tobytes(), b"".join(texts)))
        numbers, texts = zip(*packets) if packets else ((), ())
        return pa.table(
            {
                "bucket": pa.array([*out], pa.int64()),
                "packet": pa.array(numbers, pa.binary()),
                "text": pa.array(texts, pa.binary()),
            }
        )

    return collect


def new_strings(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each ``LENGTH``-byte string is the first of its kind, by radix sort.

    Each pass sorts the strings still in question by their next eight bytes
    within the groups of the pass before; strings left alone are new.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    digits = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))
    new = np.zeros(len(starts), bool)
    live, group = np.arange(len(starts)), np.zeros(len(starts), np.uint64)
    for depth in range(0, LENGTH, 8):
        digit = digits[starts[live] + min(depth, LENGTH - 8)]
        order = np.lexsort((digit, group)) if depth else np.argsort(digit, kind="stable")
        live, group, digit = live[order], group[order], digit[order]
        begins = np.ones(len(live) + 1, bool)
        begins[1:-1] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        alone = begins[:-1] & begins[1:]
        new[live[alone]] = True
        live, group = live[~alone], np.cumsum(begins[:-1])[~alone].astype(np.uint64)
    begins = np.ones(len(live), bool)
    begins[1:] = group[1:] != group[:-1]
    new[live[begins]] = True
    return new


def _judge_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of new strings among the texts of unsure runs, keyed by slot."""
    numbers, texts = [], []
    for batch in batches:
        numbers += [np.frombuffer(p, np.int64).reshape(5, -1) for p in batch.column("packet").to_pylist()]
        texts += batch.column("text").to_pylist()
    if not numbers:
        return
    doc, twin, start, size, slot = np.concatenate(numbers, axis=1)
    begin = np.cumsum(size) - size
    order = np.lexsort((start, twin, doc))  # the earliest string of a kind comes first
    doc, twin, start, size, slot, begin = (x[order] for x in (doc, twin, start, size, slot, begin))
    count = size - LENGTH + 1
    run = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    new = new_strings(np.frombuffer(b"".join(texts), np.uint8), begin[run] + step)
    run, step = run[new], step[new]
    first = np.ones(len(run), bool)
    first[1:] = (run[1:] != run[:-1]) | (step[1:] != step[:-1] + 1)
    first = np.flatnonzero(first)
    length = np.diff(np.append(first, len(run)))
    run, step = run[first], step[first]
    rows = {"doc": doc[run], "twin": twin[run], "at": start[run] + step << 19 | length << 2}
    packets = [*_packets(rows, slot[run])]
    if packets:
        yield _batch(*map(list, zip(*packets)), "slot")


def _cut(table: pa.Table, strings: pa.Table) -> pa.Table:
    """The texts of a slot without the bytes of repeated strings."""
    known = table["packet"].drop_null().to_pylist()
    more = _unpacked(strings["packet"].to_pylist(), _FOUND[:3])
    known.append(np.stack([*more.values(), np.zeros(len(more["at"]), np.int64)]).tobytes())
    row, own, data, offsets, rows = _places(table, _FOUND, known)
    sure = rows["at"] & 3 == _NEW
    begins, size = rows["start"][sure], len(data) + 1
    change = np.bincount(begins, minlength=size)
    change -= np.bincount(begins + rows["count"][sure], minlength=size)
    repeated = np.cumsum(change[:-1]) == 0
    for end, begin in zip(offsets[1:].tolist(), offsets[:-1].tolist()):
        repeated[max(begin, end - LENGTH + 1) : end] = False  # no string starts here
    so_far = np.cumsum(repeated, dtype=np.int32)
    so_far[LENGTH:] -= so_far[:-LENGTH].copy()
    removed = so_far > 0
    kept, n_removed, n_spans = [], [], []
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        gone = removed[begin:end]
        kept.append(data[begin:end][~gone].tobytes())
        n_removed.append(int(gone.sum()))
        n_spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
    columns = {
        "kept": pa.array(kept, pa.binary()),
        "kept_text": pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()),
        "n_bytes": pa.array(np.diff(offsets), pa.int64()),
        "n_removed": pa.array(n_removed, pa.int64()),
        "n_spans": pa.array(n_spans, pa.int64()),
    }
    return pa.table({"row": row, **{name: values.take(pa.array(own)) for name, values in columns.items()}})


def _numbered(docs: DataFrame, slots: int) -> DataFrame:
    """Adds doc, twin and slot: an id without nulls, what tells apart rows that share it, and a hash."""
    shared = docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("__shared"))
    twin = F.lit(0).cast("long")
    if not shared.isEmpty():
        docs = docs.join(
            broadcast_if_small(shared.withColumn("__twins", F.lit(True))),
            same(F.col("doc_id"), F.col("__shared")),
            "left",
        )
        twin = F.when(F.col("__twins"), F.xxhash64("text")).otherwise(twin)
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    return docs.withColumn("doc", doc).withColumn("twin", twin).withColumn(
        "slot", F.pmod(F.xxhash64("doc", "twin"), F.lit(slots))
    )


def _cut_texts(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Texts without their repeats, beside the named columns as one struct called row."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = max(shuffle_partitions(docs.sparkSession), size // TASK_BYTES)
    many = 4 * width  # several keys a task, so that tasks even out
    row = F.struct(*[F.col(c) for c in carry]).alias("row")
    numbered = _numbered(docs.select(row, "doc_id", "text"), many)
    texts = numbered.select("slot", "doc", "twin", F.col("text").cast("binary").alias("text"), "row")

    runs = texts.select("slot", "doc", "twin", "text").mapInArrow(
        _find_runs(many), "bucket long, packet binary"
    )
    judged = runs.repartition(width, "bucket").mapInArrow(_judge_runs, "slot long, packet binary")
    # Texts and what is known of their runs meet once; both steps below read that shuffle.
    together = texts.unionByName(judged, allowMissingColumns=True).repartition(width, "slot")
    unsure = together.groupBy("slot").applyInArrow(
        _unsure_texts(many), "bucket long, packet binary, text binary"
    )
    strings = unsure.repartition(width, "bucket").mapInArrow(_judge_strings, "slot long, packet binary")
    schema = T.StructType([together.schema["row"], T.StructField("kept", T.BinaryType())])
    schema.add("kept_text", "string").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return together.groupBy("slot").cogroup(strings.groupBy("slot")).applyInArrow(_cut, schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a ``LENGTH``-byte string that also starts earlier.

    ``docs`` has doc_id and text; other columns are not looked at.  Returns doc_id,
    kept (the remaining UTF-8 bytes; a cut may fall inside a character), kept_text
    (their whole characters), n_bytes, n_removed and n_spans, the number of removed
    stretches.  Null texts are empty.  A null id comes before all others.  Of rows
    that share an id, those with different texts are ordered by a hash of the text,
    and those with equal texts are one document that comes out as often as it went in.
    """
    return _cut_texts(docs, ["doc_id"]).select(
        "row.doc_id", "kept", "kept_text", "n_bytes", "n_removed", "n_spans"
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from its texts; its other columns stay as they are."""
    cut = _cut_texts(docs, [c for c in docs.columns if c != "text"])
    return cut.select(*[F.col("kept_text" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every stored document as repeats, and a digest of the rest."""
    cut = remove_repeats(read(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
