"""Find benchmark items inside documents, also where a copy was edited.

Items and documents are compared as word sequences.  The CGK random walk turns a window of words
into a string in which few edits change few places; sampling places of it gives hashes that edited
copies are likely to share.  Half of the walks see only a word's outline, its first and last
letter and about how long it is, which most misspellings keep.  Every candidate is then verified by its exact
edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.session import table_path

#: White space and ASCII punctuation part words; A-Z are lower-cased.
PART = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Scripts that don't part words: each of their characters is compared as a word (South-East Asian, Japanese, Chinese).
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Independent walks, samples of each walk's output, and the places in a sample.  One walk may part two similar
#: windows for good, which no further sample of it mends.
WALKS, SAMPLES, PLACES = 6, 4, 5
TABLES = WALKS * SAMPLES
#: Bits of the filter that most windows fail.
FILTER_BITS = 20
#: Items searched for in one pass over the documents.
BLOCK = 10_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Words that are compared."""
    text = text or ""
    if not text.isascii() and UNSPACED.search(text):
        text = UNSPACED.sub(r" \g<0> ", text)
    return text.encode().translate(PART).split()


def _symbols(words: list[bytes]) -> np.ndarray:
    """What the walks see of each word: in the first row its hash, in the second that of its outline.

    The hashes are Python's own, as items are hashed again in each process that reads documents.
    Words that begin with a letter outside ASCII may be a single character and have no other outline.
    """
    whole = np.fromiter(map(hash, words), np.int64, len(words))
    outline = np.fromiter((word[0] << 16 | word[-1] << 8 | len(word) >> 1 if word[0] < 128 else hash(word) for word in words), np.int64, len(words))
    return np.stack([whole, outline]).view(np.uint64) * ODD


def window_size(n: int) -> int:
    """Words in the windows that search for an item of ``n`` words: a power of two, so items share them.

    Of the windows taken every ``size // 2`` words, at least one lies within any copy of the item.
    """
    size = 1
    while 3 * size - 1 <= n:
        size *= 2
    return size


def walk_hashes(symbols: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """``TABLES`` hashes of the CGK embedding of each window of ``size`` words, given as ``_symbols``.

    The walks take turns with the rows of ``symbols``.  A walk writes the current word at each step and moves on if a random bit of that step and word
    says so; behind the window it writes zeros.  It takes ``2 * size`` steps to reach the end of most
    windows, so places are drawn from these only.
    """
    steps = 2 * size
    draw = np.random.default_rng(size)
    strips = np.linspace(0, steps, PLACES + 1)  # one place from each, as neighbours often hold the same word
    rows = np.pad(symbols, ((0, 0), (0, size)))
    end = starts + size
    found = np.zeros((TABLES, len(starts)), np.uint64) + np.arange(TABLES, dtype=np.uint64)[:, None]
    for number, walk in enumerate(np.split(found, WALKS)):
        padded = rows[number % len(rows)]
        keys = draw.integers(0, 1 << 63, steps, np.uint64) * np.uint64(2) + np.uint64(1)
        places = draw.uniform(strips[:-1], strips[1:], (SAMPLES, PLACES)).astype(np.int64)
        at = starts.copy()
        for step in range(int(places.max()) + 1):
            word = padded[at] * (at < end)
            for sample in np.flatnonzero((places == step).any(1)):
                walk[sample] = (walk[sample] + word) * ODD
            at += ((word * keys[step]) >> np.uint64(63)).astype(np.int64)
            np.minimum(at, end, out=at)
    return found


def distance_within(item: bytes, text: bytes) -> int:
    """Smallest edit distance between ``item`` and any stretch of ``text`` (Myers' bit-parallel search)."""
    if item in text:
        return 0
    places: dict[int, int] = {}
    for i, byte in enumerate(item):
        places[byte] = places.get(byte, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = distance
    for byte in text:
        match = places.get(byte, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right & top) - bool(left & top)
        best = min(best, distance)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
    return best


class ItemIndex:
    """Hashes of every window of every item, by window size."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.words = [words_of(text) for _, text in items]
        self.ids = [item_id for item_id, _ in items]
        by_size: dict[int, list[int]] = {}
        for k, words in enumerate(self.words):
            if words:
                by_size.setdefault(window_size(len(words)), []).append(k)
        self.tables = {}
        for size, members in by_size.items():
            keys, owners, offsets = [], [], []
            for k in members:
                starts = np.arange(len(self.words[k]) - size + 1)
                keys.append(walk_hashes(_symbols(self.words[k]), starts, size).ravel())
                owners.append(np.full(TABLES * len(starts), k))
                offsets.append(np.tile(starts, TABLES))
            keys, owners, offsets = map(np.concatenate, (keys, owners, offsets))
            order = np.argsort(keys)
            hint = np.zeros(1 << FILTER_BITS, bool)
            hint[(keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
            self.tables[size] = hint, keys[order], owners[order], offsets[order]

    def candidates(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Rows (document, item, word at which the item would start), without repeats.

        ``symbols`` holds those of the documents' words one after the other, up to ``ends``.
        """
        begins, out = np.r_[0, ends[:-1]], [np.empty((0, 3), np.int64)]
        for size, (hint, keys, owners, offsets) in self.tables.items():
            stride = max(1, size // 2)
            starts = np.arange(0, symbols.shape[1] - size + 1, stride)
            if not len(starts):
                continue
            for found in walk_hashes(symbols, starts, size):
                hit = np.flatnonzero(hint[(found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
                low = np.searchsorted(keys, found[hit], "left")
                times = np.searchsorted(keys, found[hit], "right") - low
                at = np.repeat(low - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum())
                start = np.repeat(starts[hit], times)
                doc = np.searchsorted(ends, start, "right")
                out.append(np.stack([doc, owners[at], start - offsets[at] - begins[doc]], 1))
        return np.unique(np.concatenate(out), axis=0)


def _verified(index: ItemIndex, docs: list[list[bytes]], similarity: float) -> Iterator[tuple[int, int, int, float]]:
    """(document, item, first word, similarity): the best place of each item found in each document."""
    words = [word for doc in docs for word in doc]
    ends = np.cumsum(np.fromiter(map(len, docs), np.int64, len(docs)))
    best: dict[tuple[int, int], tuple[float, int]] = {}
    tried: dict[tuple[int, int], int] = {}
    for doc, k, start in index.candidates(_symbols(words), ends).tolist():
        item = index.words[k]
        slack = 1 + int(len(item) * (1 - similarity))
        if best.get((doc, k), (0, 0))[0] == 1 or tried.get((doc, k), -len(item)) > start - max(1, slack // 2):
            continue  # a place this close was searched with the same slack
        tried[doc, k] = start
        text = b" ".join(docs[doc][max(0, start - 2 * slack):max(0, start + len(item) + 2 * slack)])
        target = b" ".join(item)
        alike = 1 - distance_within(target, text) / len(target)
        if alike >= similarity and alike > best.get((doc, k), (0, 0))[0]:
            best[doc, k] = alike, max(0, start)
    for (doc, k), (alike, start) in best.items():
        yield doc, index.ids[k], start, alike


def find_items(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, first_word, similarity)`` for every benchmark item found in a document.

    An item is found if some stretch of the document is at most ``1 - similarity`` of the item's
    length in edits away from it, counted in bytes of the lower-cased words.  Exact copies are
    always found, and nearly all in which up to a third of the words are changed or misspelled; the
    more words are touched, the more copies are missed.  Characters of scripts without spaces are words
    of their own, also in ``first_word``.  Items and texts that are null or without words match nothing; a repeated row on
    either side gives a row of its own.  Items are searched for in blocks, so their number is free.
    """
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text <> ''").collect()
    schema = "doc_id long, item_id long, first_word long, similarity double"
    result = docs.sparkSession.createDataFrame([], schema)
    for first in range(0, len(rows), BLOCK):
        block = [tuple(row) for row in rows[first:first + BLOCK]]

        def search(batches: Iterator[pa.RecordBatch], block: list = block) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(block)
            for batch in batches:
                for start in range(0, len(batch), 256):
                    part = batch.slice(start, 256)
                    found = list(_verified(index, [words_of(text.as_py()) for text in part["text"]], similarity))
                    doc, item, word, alike = zip(*found) if found else ([], [], [], [])
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(pa.array(doc, pa.int64())), pa.array(item, pa.int64()),
                         pa.array(word, pa.int64()), pa.array(alike, pa.float64())],
                        ["doc_id", "item_id", "first_word", "similarity"])

        result = result.union(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, schema))
    return result


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All items of ``benchmark`` in all ``documents``."""
    return find_items(spark.read.parquet(table_path(sf_dir, "documents")), spark.read.parquet(table_path(sf_dir, "benchmark")))
