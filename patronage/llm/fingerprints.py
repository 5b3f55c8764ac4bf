"""Document fingerprints that compare texts of any length by their word shingles.

A fingerprint keeps the hash of every five-word shingle that falls below a fixed
fraction of the hash range.  Its size follows the text's, so a short text inside
a long one is still recognised, and fingerprints merge: the fingerprint of two
texts together follows from the two.  Short texts have few hashes that small, so
at least ``LEAST`` smallest ones are kept; a comparison uses only the part of the
hash range that both fingerprints cover in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
FRACTION = 0.125
LEAST = 16
_BYTES = 6  # of a hash


def sketch(text: str | None, fraction: float = FRACTION) -> np.ndarray:
    """Sorted distinct 48-bit shingle hashes below ``fraction`` of the range, and the ``LEAST`` smallest.

    Words end at ASCII blanks and A to Z are lower-cased.  A text with fewer than
    ``WORDS`` words is one shingle; a null or empty text has the empty shingle.
    """
    words = (text or "").encode().lower().split()
    line = memoryview(b" ".join(words))
    ends = (np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1).tolist()
    starts = [0, *[e + 1 for e in ends[:-1]]]
    digest = xxhash.xxh3_64_intdigest
    ends = ends[WORDS - 1 :] or [len(line)]
    hashes = np.fromiter((digest(line[a:b]) for a, b in zip(starts, ends)), np.uint64) >> np.uint64(16)
    return _smallest(np.unique(hashes), fraction)


def _smallest(hashes: np.ndarray, fraction: float) -> np.ndarray:
    return hashes[: max(LEAST, int(np.searchsorted(hashes, int(fraction * (1 << 48)))))]


def merge(sketches: list[np.ndarray], fraction: float = FRACTION) -> np.ndarray:
    """The sketch of several texts together."""
    return _smallest(np.unique(np.concatenate(sketches)), fraction)


def fingerprint(text: Column) -> Column:
    """A text's sketch as one string, twelve hexadecimal digits per hash in ascending order."""

    @F.arrow_udf("string")
    def printed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:  # one text at a time leaves the Arrow buffers
            yield pa.array([print_hashes(sketch(t.as_py())) for t in batch], pa.string())

    return printed(text)


def print_hashes(hashes: np.ndarray) -> str:
    """Hashes as hexadecimal digits."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - _BYTES :].tobytes().hex()


def read_hashes(printed: str) -> np.ndarray:
    """The hashes written in a fingerprint."""
    digits = np.frombuffer(bytes.fromhex(printed), np.uint8).reshape(-1, _BYTES)
    wide = np.zeros((len(digits), 8), np.uint8)
    wide[:, 8 - _BYTES :] = digits
    return wide.view(">u8").ravel().astype(np.uint64)


def containment(left: Column, right: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other text has, 0 to 1.

    Null when a fingerprint is null.
    """

    @F.arrow_udf("double")
    def shared(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in pairs:
            yield pa.array([_share(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())

    return shared(left, right)


def _share(left: str | None, right: str | None) -> float | None:
    if left is None or right is None:
        return None
    if left == right:
        return 1.0
    a, b = read_hashes(left), read_hashes(right)
    covered = min(_covered(a), _covered(b))
    a, b = a[a < covered], b[b < covered]
    return len(np.intersect1d(a, b, assume_unique=True)) / max(1, min(len(a), len(b)))


def _covered(hashes: np.ndarray) -> int:
    """Below this a fingerprint has every hash of its text; fewer than ``LEAST`` are all there are."""
    return 1 << 48 if len(hashes) < LEAST else max(int(FRACTION * (1 << 48)), int(hashes[-1]) + 1)


def with_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column: ``{"fingerprint": "text"}``.

    Null texts count as empty, rows stay as they are, and a column that already
    has the new name is replaced.
    """
    return docs.withColumns({name: fingerprint(F.col(text)) for name, text in texts.items()})
