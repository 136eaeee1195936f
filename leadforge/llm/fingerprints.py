"""Document fingerprints by winnowing.

Every run of ``gram`` characters gets a rolling hash, and each window of ``window`` neighbouring
hashes keeps its smallest one, the rightmost of equals.  Two texts that share ``gram + window - 1``
characters in a row therefore keep a common hash there, wherever the passage stands, and the kept
positions tell where.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 16
WINDOW = 16
#: Grams hashed at a time, so that a very long text needs little more memory than itself.
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
LOW = np.uint64((1 << 32) - 1)


class Print(NamedTuple):
    """Kept hashes of a text and the characters they start at, in the order of the text."""

    hashes: np.ndarray
    positions: np.ndarray

    def digest(self) -> str:
        """32 hex digits that are equal for equal fingerprints."""
        return xxhash.xxh3_128_hexdigest(self.hashes.tobytes() + self.positions.tobytes())


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


RISING, FALLING = _powers(BASE, PIECE), _powers(UNBASE, PIECE)


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """Hash of each ``gram`` neighbouring characters, from the difference of two running sums."""
    sums = np.r_[np.uint64(0), np.cumsum(_mixed(codes + np.uint64(1)) * RISING[:len(codes)])]
    return _mixed((sums[gram:] - sums[:-gram]) * FALLING[:len(codes) - gram + 1])


def kept(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of each window, the rightmost of equals; one window if there are fewer.

    Hashes are compared by their upper half; the lower half of the compared number counts places
    down, so that one running minimum finds the place too.
    """
    places = np.arange(len(hashes), dtype=np.uint64)
    least = (hashes & ~LOW) | (LOW - places)
    width = min(window, len(hashes))
    step = 1
    while step < width:
        size = min(step, width - step)
        least = np.minimum(least[:-size], least[size:])
        step += size
    chosen = LOW - (least & LOW)
    return chosen[np.r_[True, chosen[1:] != chosen[:-1]]].astype(np.int64)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> Print:
    """Fingerprint of a text.  One shorter than ``gram`` is a single gram; an empty one keeps nothing."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(codes):
        return Print(np.empty(0, np.uint64), np.empty(0, np.int64))
    gram = min(gram, len(codes))
    hashes, places = [], []
    step = PIECE - gram - window  # pieces overlap by a window, so every window lies in one of them
    for start in range(0, max(1, len(codes) - gram - window + 2), step):
        found = gram_hashes(codes[start:start + step + gram + window - 2].astype(np.uint64), gram)
        at = kept(found, window)
        hashes.append(found[at])
        places.append(at + start)
    at = np.concatenate(places)
    new = np.r_[True, at[1:] > np.maximum.accumulate(at)[:-1]]
    return Print(np.concatenate(hashes)[new], at[new])


def likeness(one: Print, other: Print) -> float:
    """Share of kept hashes that both texts have, each as often as in the text that has it less.

    1 for two empty texts, 0 for an empty and another one.
    """
    total = len(one.hashes) + len(other.hashes)
    if not total:
        return 1.0
    (a, n), (b, m) = (np.unique(side.hashes, return_counts=True) for side in (one, other))
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    return 2 * int(np.minimum(n[i], m[j]).sum()) / total


def fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``(doc_id, hash, position)`` for every kept hash of every text, for a search of common passages.

    Joining the rows on ``hash`` finds each passage of ``gram + window - 1`` characters that two
    texts share.  Null and empty texts have no rows; rows that repeat a ``doc_id`` each have their
    own, and extra columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch["text"]):
                found = winnow(text.as_py() or "", gram, window)
                owner = batch["doc_id"].take(pa.array(np.full(len(found.hashes), row)))
                yield pa.RecordBatch.from_arrays([owner, pa.array(found.hashes.view(np.int64)), pa.array(found.positions)],
                                                 ["doc_id", "hash", "position"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, hash long, position long")


def compare(rows: DataFrame, text: str, others: dict[str, str], gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Compare the fingerprint of column ``text`` with those of other columns of the same row.

    ``others`` names a column for each one's likeness.  Returns the remaining columns of ``rows``,
    the digests ``<column>_fingerprint`` of all compared texts and the likenesses.  Null texts count
    as empty.
    """
    compared = [text, *others]
    rest = [name for name in rows.columns if name not in compared]
    schema = rows.select(*rest, *(F.lit("").alias(f"{name}_fingerprint") for name in compared),
                         *(F.lit(0.0).alias(name) for name in others.values())).schema

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, shares = [], []
            for values in zip(*(batch[name] for name in compared)):
                first, *others_ = prints = [winnow(value.as_py() or "", gram, window) for value in values]
                digests.append([found.digest() for found in prints])
                shares.append([likeness(first, other) for other in others_])
            columns = [pa.array([row[k] for row in digests], pa.string()) for k in range(len(compared))]
            columns += [pa.array([row[k] for row in shares], pa.float64()) for k in range(len(others))]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in rest), *columns], schema.names)

    return rows.mapInArrow(match, schema)
