"""Alignment of two tokenizers' tokens over the same bytes, by products of sparse incidence matrices.

One matrix has a row per token of the first tokenizer and a column per byte, one has the same for
the second.  The product of the first with the transposed second counts the bytes that two tokens
share.  Where tokens of both end at one byte, a group of tokens is complete; the product of the
matrices of tokens and groups links the tokens of a group.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.llm import bpe
from leadforge.session import fresh_path, table_path

#: Bytes whose matrices are multiplied at a time; texts are cut only where both tokenizers end a token.
PIECE = 1 << 20
#: Links that a task gathers before it counts them by pair of ids.
GATHER = 1 << 22
SPACE = "▁"  # stands for a space in the pieces of the second vocabulary
KNOWN_WORDS = 400_000
MARK = np.int64(1 << 32)


class Csr(NamedTuple):
    """Sparse 0/1 matrix: row ``i`` has ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int


def transpose(matrix: Csr) -> Csr:
    rows = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    order = np.argsort(matrix.columns, kind="stable")
    starts = np.r_[0, np.cumsum(np.bincount(matrix.columns, minlength=matrix.width))]
    return Csr(starts, rows[order], len(matrix.starts) - 1)


def product(left: Csr, right: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Non-zero entries of ``left`` times ``right``: rows, columns and values, in that order.

    Row by row as Gustavson does: each row of the product is the sum of those rows of ``right`` that
    the row of ``left`` names.
    """
    sizes = np.diff(right.starts)[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    before = np.cumsum(sizes) - sizes
    found = right.columns[np.arange(len(rows)) + np.repeat(right.starts[left.columns] - before, sizes)]
    keys = np.sort(rows * right.width + found, kind="stable")  # nearly sorted already
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[first] // max(right.width, 1), keys[first] % max(right.width, 1), np.diff(np.r_[first, len(keys)])


def token_bytes(ends: np.ndarray) -> Csr:
    """Incidence of tokens and bytes; ``ends`` are the offsets behind each token."""
    size = int(ends[-1]) if len(ends) else 0
    return Csr(np.r_[0, ends], np.arange(size), size)


def token_groups(ends: np.ndarray, shared: np.ndarray) -> Csr:
    """Incidence of tokens and groups, which close at the offsets ``shared``."""
    return Csr(np.arange(len(ends) + 1), np.searchsorted(shared, ends), len(shared))


def group_links(a_ends: np.ndarray, b_ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Indices of tokens that stand in one group, and the number of groups they share, which is 1."""
    shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
    yield product(token_groups(a_ends, shared), transpose(token_groups(b_ends, shared)))


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Indices of tokens that share bytes, and how many, for one stretch of the text after the other."""
    shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
    cuts = shared[np.unique(np.searchsorted(shared, np.arange(PIECE, shared[-1] + PIECE, PIECE)).clip(max=len(shared) - 1))]
    byte = a = b = 0
    for cut in cuts.tolist():
        a_next, b_next = np.searchsorted(a_ends, cut, "right"), np.searchsorted(b_ends, cut, "right")
        left, right = token_bytes(a_ends[a:a_next] - byte), token_bytes(b_ends[b:b_next] - byte)
        rows, columns, common = product(left, transpose(right))
        yield rows + a, columns + b, common
        byte, a, b = cut, a_next, b_next


class Pair:
    """Both encoders, and what the bytes of each token are."""

    def __init__(self, folder: str) -> None:
        self.a = bpe.load(folder)
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.a_bytes = [self.a.encoding.decode_single_token_bytes(i) for i in range(len(self.a.sizes))]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
                        for i, piece in enumerate(pieces)]
        self.b_sizes = np.array([len(value) for value in self.b_bytes], np.int64)
        #: Ids as text, each with the sign that follows it.
        self.names = [[f"{i}{sign}" for i in range(max(len(self.a_bytes), len(pieces)))] for sign in ",|;"]
        self.known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if len(self.known) >= KNOWN_WORDS:
            self.known.clear()
        found = self.known[word] = array("I", self.b.encode(word)).tobytes()
        return found

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and ``text`` in both vocabularies; none if either can't give the bytes back."""
        none = np.empty(0, np.uint32), np.empty(0, np.uint32)
        if not text:
            return none
        spaced = " " + text
        a = self.a.encode(spaced) if bpe.END_OF_TEXT not in text else \
            np.array(self.a.encoding.encode_ordinary(spaced), np.uint32)
        if "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
            b = np.array(self.b.encode(text), np.uint32)
        else:  # no piece goes on behind a space, so words are encoded one by one
            known, new = self.known.get, self._word
            b = np.frombuffer(b"".join([known(word) or new(word) for word in text.split(" ")]), np.uint32)
        data = spaced.encode()
        for ids, parts in ((a, self.a_bytes), (b, self.b_bytes)):
            if b"".join(map(parts.__getitem__, ids.tolist())) != data:
                return none
        return a, b

    def written_groups(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, shared: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group, first vocabulary first."""
        ends = np.r_[a_ends, b_ends]
        side = np.repeat([0, 1], [len(a), len(b)])
        sign = np.isin(ends, shared) * (1 + side)
        order = np.argsort(2 * np.searchsorted(shared, ends) + side, kind="stable")
        names = self.names
        return "".join([names[k][i] for k, i in zip(sign[order].tolist(), np.r_[a, b][order].tolist())])[:-1]


@lru_cache(maxsize=1)
def load(folder: str) -> Pair:
    return Pair(folder)


def token_links(docs: DataFrame, folder: str, by: str = "bytes") -> DataFrame:
    """One row per pair of tokens that share bytes of a text, or with ``by="groups"`` a group.

    ``a_token`` and ``b_token`` count the tokens of a space and the text, ``a_id`` and ``b_id`` are
    their ids, ``shared`` is how many bytes or groups they have in common, ``ends`` whether they end
    together.  Null and empty texts, and those that a vocabulary can't give back byte by byte, have
    no rows.  Rows that repeat a ``doc_id`` each have theirs; extra columns are ignored.
    """
    linked = {"bytes": overlaps, "groups": group_links}[by]
    kinds = "doc_id long, a_token long, b_token long, a_id long, b_id long, shared long, ends boolean"

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load(folder)
        for batch in batches:
            for row, text in enumerate(batch["text"]):
                a, b = pair.encode(text.as_py() or "")
                if not len(a):
                    continue
                a_ends, b_ends = np.cumsum(pair.a.sizes[a]), np.cumsum(pair.b_sizes[b])
                for i, j, common in linked(a_ends, b_ends):
                    owner = batch["doc_id"].take(pa.array(np.full(len(i), row)))
                    columns = (i, j, a[i].astype(np.int64), b[j].astype(np.int64), common, a_ends[i] == b_ends[j])
                    yield pa.RecordBatch.from_arrays([owner, *map(pa.array, columns)], [x.split()[0] for x in kinds.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(link, kinds)


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, times, len(distinct)).astype(np.int64)


def align(docs: DataFrame, folder: str) -> DataFrame:
    """Per text, its tokens in both vocabularies, groups and links, and how usual the links are.

    A link joins two tokens that end at the same byte.  ``count_sum`` adds up, over a text's links,
    how many links of all texts join the same two ids; ``n_best`` counts the links whose second id
    has no more frequent partner.  ``groups_sha256`` is the digest of all groups' ids.  Null and
    empty texts, and those that a vocabulary can't give back byte by byte, have zeros and an empty
    digest.  Rows that repeat a ``doc_id`` each count; extra columns are ignored.

    Texts are encoded once and their distinct links stored.  Of two tokens that end together one is
    the end of the other, so there are at most as many pairs of ids as both vocabularies have
    bytes; that small table goes to every task.
    """
    spark = docs.sparkSession
    schema = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "a array<int>, b array<int>, times array<int>")
    names = [field.split()[0] for field in schema.split(", ")]
    lists = pa.list_(pa.int32())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load(folder)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                a, b = pair.encode(text.as_py() or "")
                if not len(a):
                    rows.append((doc_id, 0, 0, 0, 0, "", [], [], []))
                    continue
                a_ends, b_ends = np.cumsum(pair.a.sizes[a]), np.cumsum(pair.b_sizes[b])
                keys = []
                for i, j, _ in overlaps(a_ends, b_ends):
                    together = a_ends[i] == b_ends[j]
                    keys.append(a[i[together]] * MARK + b[j[together]])
                links = np.concatenate(keys)
                shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
                written = hashlib.sha256(pair.written_groups(a, b, a_ends, b_ends, shared).encode()).hexdigest()
                distinct, times = np.unique(links, return_counts=True)
                rows.append((doc_id, len(a), len(b), len(shared), len(links), written,
                             distinct // MARK, distinct % MARK, times))
            columns = list(zip(*rows)) or [()] * 9
            kinds = [*[pa.int64()] * 5, pa.string(), lists, lists, lists]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names)

    path = fresh_path(spark, "token-links")
    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, schema).write.parquet(path)
    stored = spark.read.schema(schema).parquet(path)

    def flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        a, b, times = (batch[name].flatten().to_numpy() for name in ("a", "b", "times"))
        return a * MARK + b, times

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [(np.empty(0, np.int64), np.empty(0, np.int64))], 0
        for batch in batches:
            held.append(flat(batch))
            waiting += len(held[-1][0])
            if waiting > GATHER:
                held, waiting = [_summed(*map(np.concatenate, zip(*held)))], 0
        yield pa.RecordBatch.from_arrays([*map(pa.array, _summed(*map(np.concatenate, zip(*held))))], ["pair", "links"])

    counted = stored.select("a", "b", "times").mapInArrow(count, "pair long, links long").groupBy("pair").agg(
        F.sum("links").alias("links")).toArrow().sort_by("pair")
    pairs, links = counted["pair"].to_numpy(), counted["links"].to_numpy()
    most = np.zeros(int((pairs % MARK).max()) + 1 if len(pairs) else 0, np.int64)
    np.maximum.at(most, pairs % MARK, links)
    shared_counts = spark.sparkContext.broadcast((pairs, links, most[pairs % MARK] == links))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = shared_counts.value
        for batch in batches:
            keys, times = flat(batch)
            at = np.searchsorted(pairs, keys)
            owner = np.repeat(np.arange(len(batch)), batch["a"].value_lengths().to_numpy())
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], owner, times * best[at])
            np.add.at(sums[1], owner, times * links[at])
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], *map(pa.array, sums)], [*names[:6], "n_best", "count_sum"])

    judged = stored.mapInArrow(judge, schema.split(", a array")[0] + ", n_best long, count_sum long")
    return judged.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align the byte-level and the piece vocabulary over the whole ``documents`` table."""
    return align(spark.read.parquet(table_path(sf_dir, "documents")), os.environ["TOKENIZER_DIR"])
