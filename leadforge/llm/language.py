"""Language identification with a string kernel: landmarks, ridge regression and matrix products.

A text is the set of its character 1- to 4-grams, and the kernel of two texts is the cosine of
these sets.  The kernel with the landmark texts, times the fitted coefficients, folds into one
gram-by-language matrix, so a batch of texts is scored by a single product.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.session import table_path

GRAM = 4
BITS = 16
ROWS = 64
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Languages, their weights per gram slot, and the share of their landmarks that have the gram.

    ``least_shared`` is the least mean share at which a text's grams count as those of a language.
    """

    languages: list[str]
    weights: np.ndarray
    shares: np.ndarray
    least_shared: float


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def grams(text: str | None) -> np.ndarray:
    """Slots of all grams of ``text``, repeats included; none if it has no letters.

    Runs of other characters count as one space, so layout and punctuation say nothing.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.int64)
    keep = letter | np.r_[True, letter[:-1]]
    points = np.r_[32, np.where(letter, points, 32)[keep], 32].astype(np.uint64)
    found, rolled = [], np.zeros(len(points) + 1, np.uint64)
    for n in range(1, GRAM + 1):
        rolled = rolled[:-1] * np.uint64(0x100000001B3) + points[n - 1:] + np.uint64(n)
        found.append((rolled * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS))
    return np.concatenate(found).astype(np.int64)


def _presence(sets: list[np.ndarray]) -> np.ndarray:
    """One row per text of unit length, nonzero where a gram occurs."""
    rows = np.zeros((len(sets), 1 << BITS), np.float32)
    for row, found in zip(rows, sets):
        row[found] = 1
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


NO_LANGUAGES = LanguageModel([], *[np.zeros((1 << BITS, 0), np.float32)] * 2, 0.0)


def _shared(rows: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Mean share of landmarks that have a gram of the text, for the language that has most.

    The sum of a row of unit length is the root of its number of grams, so the length of a text says nothing.
    """
    return (rows @ shares).max(1) / np.maximum(rows.sum(1), 1e-9)


def fit_languages(docs: DataFrame, per_language: int = 400, landmarks: int = 60, ridge: float = 1e-2) -> LanguageModel:
    """Learn one classifier per value of ``lang`` from about ``per_language`` documents of each.

    Documents are picked by a hash of their id.  ``landmarks`` of them per language span the
    Nyström approximation of the kernel.  Rows without ``lang`` or letters teach nothing.  Half of
    what all but 1 % of the other picked texts share with the landmarks is the bound for texts in
    a known language.
    """
    labelled = docs.where("lang is not null").select("doc_id", "lang", "text")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return NO_LANGUAGES
    share = F.create_map([F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(grams(text.as_py())).astype("<i4").tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(found, pa.binary())], ["lang", "grams"])

    chosen = labelled.where(chance < F.element_at(share, F.col("lang"))).select("lang", "text")
    rows = [row for row in chosen.mapInArrow(features, "lang string, grams binary").collect() if row.grams]
    languages = sorted({row.lang for row in rows})
    if not languages:
        return NO_LANGUAGES
    rows.sort(key=lambda row: (row.lang, bytes(row.grams)))
    texts = [np.frombuffer(row.grams, "<i4") for row in rows]
    own = np.array([languages.index(row.lang) for row in rows])
    pick = np.concatenate([np.flatnonzero(own == k)[np.linspace(0, (own == k).sum() - 1, min(landmarks, (own == k).sum())).astype(int)]
                           for k in range(len(languages))])
    marks = _presence([texts[k] for k in pick])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    good = values > 1e-6 * values[-1]
    whiten = vectors[:, good] / np.sqrt(values[good])
    kernel = np.concatenate([_presence(texts[k:k + ROWS]) @ marks.T for k in range(0, len(texts), ROWS)])
    mapped = kernel @ whiten
    target = np.where(own[:, None] == np.arange(len(languages)), 1.0, -1.0)
    fitted = np.linalg.solve(mapped.T @ mapped + ridge * len(rows) / 100 * np.eye(mapped.shape[1]), mapped.T @ target)
    shares = np.stack([(marks[own[pick] == k] > 0).mean(0) for k in range(len(languages))], 1).astype(np.float32)
    others = np.setdiff1d(np.arange(len(texts)), pick)
    others = others if len(others) else pick
    shared = np.concatenate([_shared(_presence([texts[k] for k in others[i:i + ROWS]]), shares) for i in range(0, len(others), ROWS)])
    return LanguageModel(languages, (marks.T @ (whiten @ fitted)).astype(np.float32), shares, float(np.quantile(shared, 0.01)) / 2)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, familiar)`` for every row of ``docs``, from its whole text.

    ``score`` maps the winning classifier's output from -1..1 to 0..1.  Texts that are null or have
    no letters are ``und`` with score 0, as is everything if nothing was learned.  Equal outputs go
    to the first language by name.  Texts whose grams no language uses score about 0.5, as nothing
    speaks for or against one; they are not ``familiar``.  Other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, shares, least_shared = held.value
        for batch in batches:
            names, scores, familiar = [], [], []
            for first in range(0, len(batch), ROWS):
                sets = [grams(text.as_py()) for text in batch["text"].slice(first, ROWS)]
                rows = _presence(sets)
                outputs = rows @ weights if languages else np.zeros((len(sets), 1))
                best = outputs.argmax(1)
                known = [bool(languages) and len(found) > 0 for found in sets]
                names += [languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
                scores += np.where(known, np.clip((outputs.max(1) + 1) / 2, 0, 1), 0).tolist()
                familiar += (known & (_shared(rows, shares) >= least_shared)).tolist() if languages else known
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(familiar, pa.bool_())], ["doc_id", "lang_pred", "score", "familiar"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, lang_pred string, score double, familiar boolean")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a third of the ids, named by their CRC-32, teach nothing."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return identify(docs, fit_languages(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
