"""Language-model scores from a probabilistic suffix tree over bytes, beside a word baseline.

The tree predicts each byte from the longest known context before it.  Contexts are byte strings of
at most ``DEPTH`` bytes; one is kept if it is frequent enough and its next-byte counts diverge from
those of its parent, the context without the first byte.  A word's probability mixes its spelling
under the tree with its frequency in training, which is zero for a new word: that one has the
probability of its spelling alone, so a likely new word scores better than noise.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.ordering import materialize
from leadforge.session import table_path

DEPTH = 6
#: The end of a text, as a byte and as a token; white space never occurs in a word.
END = b"\n"
#: Distinct entries that a task gathers before it hands them on.
HELD = 1_000_000
#: Slots of a task's memory of scored grams.
SLOTS = 1 << 21


class SuffixTree(NamedTuple):
    """Per context length: known contexts with the weight of their parent, and counted grams.

    ``shares[n]`` is the part of a context's distribution that its parent supplies, and ``logs[n]``
    the log10 probability of a gram, a context with the byte that follows it.
    """

    contexts: list[np.ndarray]
    shares: list[np.ndarray]
    grams: list[np.ndarray]
    logs: list[np.ndarray]


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _stream(words: list[bytes]) -> bytes:
    """Words closed by spaces and the text by END, behind enough ENDs to fill the first context."""
    return END * DEPTH + b"".join([word + b" " for word in words]) + END


def _grams(stream: bytes) -> np.ndarray:
    """Each byte behind the first context together with the ``DEPTH`` bytes before it."""
    padded = stream + bytes(7 - DEPTH)
    windows = np.ndarray(len(stream) - DEPTH, ">u8", padded, strides=(1,))
    return windows.astype(np.uint64) >> np.uint64(8 * (7 - DEPTH))


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def count_grams(docs: DataFrame) -> DataFrame:
    """``(gram, n)``: how often each byte follows each full context, summed over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        emit = lambda keys, counts: pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))], ["gram", "n"])
        for batch in batches:
            for first in range(0, len(batch), 256):
                streams = [_grams(_stream(_words(text.as_py()))) for text in batch["text"].slice(first, 256)]
                held.append(_counted(np.concatenate(streams)))
                if sum(len(keys) for keys, _ in held) > 2 * HELD:
                    held = [_counted(*(np.concatenate(x) for x in zip(*held)))]
                    if len(held[0][0]) > HELD:
                        yield emit(*held.pop())
        if held:
            yield emit(*_counted(*(np.concatenate(x) for x in zip(*held))))

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "gram long, n long").groupBy("gram").agg(
        F.sum("n").alias("n"))


def fit_tree(docs: DataFrame, least_share: float = 5e-7, divergence: float = 8.0, weight: float = 2.0) -> SuffixTree:
    """Learn the tree from all texts of ``docs``.

    Grams and contexts that make up less than ``least_share`` of all bytes are left to their parents,
    so at most 1 / ``least_share`` of each length are kept, however large the corpus.  A context is
    kept if its counts are ``divergence`` nats less likely under its parent, or if a longer one
    needs it.  ``weight`` is the number of observations that the parent's distribution stands for.
    """
    full = materialize(count_grams(docs))
    total = full.agg(F.sum("n")).first()[0] or 0
    least = max(2, int(total * least_share))
    grams, contexts = [], []
    level = full
    for length in range(DEPTH, -1, -1):
        kept = level.where(F.col("n") >= least).toPandas()
        above = level.groupBy(F.shiftrightunsigned("gram", 8).alias("context")).agg(F.sum("n").alias("n"))
        known = above.where(F.col("n") >= least).toPandas()
        grams.append((kept.gram.to_numpy(np.int64).view(np.uint64), kept.n.to_numpy(np.int64)))
        contexts.append((known.context.to_numpy(np.int64).view(np.uint64), known.n.to_numpy(np.int64)))
        if length:
            shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * length) - 1)).alias("gram")
            level = level.groupBy(shorter).agg(F.sum("n").alias("n"))
            level = materialize(level)
    return _grow(grams[::-1], contexts[::-1], divergence, weight)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each key in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _grow(grams: list, contexts: list, divergence: float, weight: float) -> SuffixTree:
    tree = SuffixTree([], [], [], [])
    tested = []
    for length, ((gram, n), (context, total)) in enumerate(zip(grams, contexts)):
        order = np.argsort(gram)
        gram, n = gram[order], n[order]
        order = np.argsort(context)
        context, total = context[order], total[order]
        owner, there = _find(context, gram >> np.uint64(8))
        gram, n, owner = gram[there], n[there], owner[there]
        listed = np.bincount(owner, n, len(context))
        share = (total - listed + weight) / (total + weight)
        parent = 10 ** _look_up(tree, gram, length - 1) if length else np.full(len(gram), 1 / 256)
        chance = n / (total[owner] + weight) + share[owner] * parent
        gain = np.bincount(owner, n * np.log(chance / parent), len(context))
        tree.contexts.append(context)
        tree.shares.append(np.log10(share))
        tree.grams.append(gram)
        tree.logs.append(np.log10(chance))
        tested.append(gain >= divergence)
    needed = np.empty(0, np.uint64)
    for length in range(len(grams) - 1, 0, -1):
        context = tree.contexts[length]
        keep = tested[length] | np.isin(context, needed)
        needed = context[keep] & np.uint64((1 << 8 * (length - 1)) - 1)
        tree.contexts[length], tree.shares[length] = context[keep], tree.shares[length][keep]
        held = _find(context[keep], tree.grams[length] >> np.uint64(8))[1]
        tree.grams[length], tree.logs[length] = tree.grams[length][held], tree.logs[length][held]
    return tree


def _look_up(tree: SuffixTree, grams: np.ndarray, longest: int = DEPTH) -> np.ndarray:
    """log10 probability of each gram's last byte under the longest context that the tree knows."""
    logs, open_ = np.zeros(len(grams)), np.arange(len(grams))
    for length in range(longest, -1, -1):
        key = grams[open_] & np.uint64((1 << 8 * (length + 1)) - 1)
        at, counted = _find(tree.grams[length], key)
        logs[open_[counted]] += tree.logs[length][at[counted]]
        open_, key = open_[~counted], key[~counted]
        at, known = _find(tree.contexts[length], key >> np.uint64(8))
        logs[open_[known]] += tree.shares[length][at[known]]
    logs[open_] -= np.log10(256)
    return logs


class Scorer:
    """Looks grams up in the tree and remembers the frequent ones."""

    def __init__(self, tree: SuffixTree) -> None:
        self.tree = tree
        self.tags = np.zeros(SLOTS, np.uint64)
        self.logs = np.zeros(SLOTS)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        slots = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)
        logs = self.logs[slots]
        missed = np.flatnonzero(self.tags[slots] != grams)
        if len(missed):
            new, back = np.unique(grams[missed], return_inverse=True)
            found = _look_up(self.tree, new)
            logs[missed] = found[back]
            slot = slots[missed]
            self.logs[slot], self.tags[slot] = logs[missed], grams[missed]
        return logs


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``: count of each token, named by its 64-bit hash, with one END per text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def emit() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, held), np.uint64, len(held))
            counts = np.fromiter(held.values(), np.int64, len(held))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                held.update(_words(text.as_py()))
                held[END] += 1
                if len(held) > HELD:
                    yield emit()
        yield emit()

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, common_share: float = 1e-6, spelling: float = 0.6) -> DataFrame:
    """Score every text of ``docs`` with a model of all texts of ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: tokens of the text with
    its end, those seen in training, all training tokens, the log10 probability under smoothed word
    frequencies, and the model's.  ``spelling`` is the suffix tree's share in every word's
    probability, so the probabilities of all words add up to one.  Null and empty
    texts are their end alone.  Rows that repeat a ``doc_id`` are added up.  Words that make up at
    least ``common_share`` of training, at most 1 / ``common_share`` of them, are looked up where
    the texts are read; the others meet their counts in a join.
    """
    spark = docs.sparkSession
    counts = materialize(count_words(training))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    room = float(np.log10(total + 0.5 * (distinct + 1)))
    frequent = F.col("n") >= max(1, total * common_share)
    common = counts.where(frequent).toPandas().sort_values("word")
    held = spark.sparkContext.broadcast((common.word.to_numpy(np.int64), common.n.to_numpy(float), fit_tree(training)))
    names = ["doc_id", "word", "rare", "n_tokens", "n_known", "base_score", "score"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, tree = held.value
        scorer = Scorer(tree)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                tokens = [[*_words(text.as_py()), END] for text in part["text"]]
                flat = [word for found in tokens for word in found]
                sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
                starts = np.cumsum(np.r_[0, sizes[:-1]])
                spelled = scorer(np.concatenate([_grams(_stream(found[:-1])) for found in tokens]))
                lengths = np.fromiter(map(len, flat), np.int64, len(flat)) + 1  # with the space behind a word
                lengths[starts + sizes - 1] = 1
                spelled = np.add.reduceat(spelled, np.cumsum(np.r_[0, lengths[:-1]]))
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, flat), np.uint64, len(flat)).view(np.int64)
                slot, known = _find(words, hashes)
                n = np.where(known, seen[slot] if len(seen) else 1, 1)
                base = np.where(known, np.log10(n + 0.5), 0)
                score = np.where(known, np.log10((1 - spelling) * n / max(total, 1) + spelling * 10 ** spelled), 0)
                ids = part["doc_id"].to_numpy(zero_copy_only=False)
                rare = ~known
                zeros = np.zeros(rare.sum(), np.int64)
                columns = [np.r_[ids, np.repeat(ids, sizes)[rare]], np.r_[ids, hashes[rare]],
                           np.r_[np.zeros(len(ids), bool), np.ones(len(zeros), bool)], np.r_[sizes, zeros],
                           np.r_[np.add.reduceat(known.astype(np.int64), starts), zeros],
                           np.r_[np.add.reduceat(base, starts), zeros], np.r_[np.add.reduceat(score, starts), spelled[rare]]]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, word long, rare boolean, n_tokens long, n_known long, base_score double, score double")
    met = rows.join(counts.where(~frequent), "word", "left")
    seen_rarely = F.col("rare") & F.col("n").isNotNull()
    chance = (1 - spelling) * F.col("n") / max(total, 1) + spelling * F.pow(F.lit(10.0), "score")
    return met.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count_if(seen_rarely)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.sum("base_score") + F.sum(F.when(F.col("rare"), F.log10(F.coalesce("n", F.lit(0)) + 0.5)).otherwise(0.0))
         - F.sum("n_tokens") * room).alias("base_score"),
        F.sum(F.when(seen_rarely, F.log10(chance)).when(F.col("rare"), F.col("score") + float(np.log10(spelling)))
              .otherwise(F.col("score"))).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model of those whose id's CRC-32 doesn't leave 1 modulo 5."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
