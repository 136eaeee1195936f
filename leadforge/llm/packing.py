"""Packing of tokenized documents into training sequences of fixed capacity.

Only the number of pieces of each length matters for a packing, so the plan is made on that small
table: pieces whose best partners are provable are fixed first (Martello and Toth's dominance),
the rest are placed best-fit from the longest down.  Identical sequences are planned once with a
multiplicity, so the plan's size depends on the capacity and not on the corpus.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadforge.llm import bpe
from leadforge.ordering import materialize
from leadforge.session import table_path

#: Tasks' worth of groups into which pieces of one length are dealt before they are numbered.
SPREAD = 64


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces; only the first may be shorter than ``capacity``."""
    first = total % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, total, capacity)]


def pieces(docs: DataFrame, folder: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenize every document, close it with ``end_id`` and cut it where it exceeds ``capacity``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.load(folder)
        closing = np.array([end_id], "<u4")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.r_[encoder.encode(text.as_py() or ""), closing].astype("<u4")
                rows += [(doc_id, piece, start, length, zlib.crc32(ids[start:start + length]))
                         for piece, (start, length) in enumerate(cut(len(ids), capacity))]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, [pa.int64(), pa.int32(), *[pa.int64()] * 3])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _dominant(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fix the sequences that no alternative can beat, and take their pieces off ``left``.

    A partner that fills the sequence exactly can replace whatever else would lie there.  So can
    the longest fitting partner if no two pieces fit together beside the long one.
    """
    fixed = []
    if left[capacity]:
        fixed.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    for length in range(capacity - 1, (capacity - 1) // 2, -1):
        partner = capacity - length
        n = int(left[length] // 2 if partner == length else min(left[length], left[partner]))
        if n:
            fixed.append(((length, partner), n))
            left[length] -= n
            left[partner] -= n
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            left[length] -= 1  # one such piece stands for the others while the partners last
            small = np.flatnonzero(left)
            rest = capacity - length
            fits = small[small <= rest]
            two = 2 * small[0] if len(small) and left[small[0]] > 1 else small[:2].sum() if len(small) > 1 else capacity
            left[length] += 1
            if len(fits) and two <= rest:
                return fixed
            if not len(fits):
                fixed.append(((length,), int(left[length])))
                left[length] = 0
                continue
            partner = int(fits[-1])
            n = int(left[length] // 2 if partner == length else min(left[length], left[partner]))
            fixed.append(((length, partner), n))
            left[length] -= n
            left[partner] -= n
    return fixed


def _best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Place the pieces of ``left``, longest first, each where the least room remains."""
    capacity = len(left) - 1
    open_: list[tuple[int, tuple[int, ...], int]] = []  # room, lengths, number of such sequences
    for length in np.flatnonzero(left)[::-1].tolist():
        waiting = int(left[length])
        while waiting:
            at = bisect_left(open_, (length,))
            if at == len(open_):
                each = capacity // length
                full, some = divmod(waiting, each)
                for n, count in ((each, full), (some, 1)):
                    if n and count:
                        insort(open_, (capacity - n * length, (length,) * n, count))
                break
            room, lengths, count = open_.pop(at)
            each = min(room // length, waiting)
            used = min(count, waiting // each)
            insort(open_, (room - each * length, lengths + (length,) * each, used))
            if count > used:
                insort(open_, (room, lengths, count - used))
            waiting -= each * used
    return [(lengths, count) for _, lengths, count in open_]


def plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences, as the lengths they hold and how often each occurs, for ``counts`` pieces per length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    return _dominant(left, capacity) + _best_fit(left)


def _slots(sequences: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first piece of that length, first sequence, offset), sorted by the first two."""
    taken: dict[int, int] = {}
    rows, first = [], 0
    for lengths, count in sequences:
        offset = 0
        for length in lengths:
            rows.append((length, taken.get(length, 0), first, offset))
            taken[length] = taken.get(length, 0) + count
            offset += length
        first += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, folder: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece of a document with its ``sequence_id`` and ``offset`` there.

    Null texts count as empty: such a document is the closing token alone.  Every row of ``docs``
    is packed, also one that repeats a ``doc_id``; extra columns are ignored.  Documents are cut
    only if they exceed ``capacity`` with their closing token.
    """
    cuts = materialize(pieces(docs, folder, capacity, end_id).withColumn(
        "deal", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SPREAD))))
    sizes = cuts.groupBy("length", "deal").count().collect()  # at most capacity * SPREAD rows
    counts, before = {}, np.zeros((capacity + 1) * SPREAD, np.int64)
    for length, deal, n in sorted(sizes):
        before[length * SPREAD + deal] = counts.get(length, 0)
        counts[length] = counts.get(length, 0) + n
    slots = _slots(plan(counts, capacity))
    keys = (slots[:, 0] << 48) + slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, deal, rank = (batch[name].to_numpy() for name in ("length", "deal", "rank"))
            number = rank - 1 + before[length * SPREAD + deal]
            slot = np.searchsorted(keys, (length << 48) + number, "right") - 1
            sequence = slots[slot, 2] + number - slots[slot, 1] if len(slots) else number
            offset = slots[slot, 3] if len(slots) else number
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:5], "sequence_id", "offset"])

    order = Window.partitionBy("length", "deal").orderBy("doc_id", "piece", "ids_crc32")
    numbered = cuts.withColumn("rank", F.row_number().over(order).cast("long"))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "deal", "rank").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 2048 tokens."""
    return pack(spark.read.parquet(table_path(sf_dir, "documents")), os.environ["TOKENIZER_DIR"])
