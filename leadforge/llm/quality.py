"""Text quality from how well dictionaries of good and of bad text compress a document."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.session import table_path

#: Bytes compressed at a time, so that a long text can't serve as its own dictionary.
BLOCK = 2000


class QualityModel(NamedTuple):
    """Dictionaries of good and bad text, and the line that turns a size difference into log-odds."""

    good: bytes
    bad: bytes
    bias: float
    slope: float


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where there are too few to train on."""
    if sum(map(len, samples)) > 10 * BLOCK:
        try:
            return zstandard.train_dictionary(size, samples).as_bytes()
        except zstandard.ZstdError:
            pass  # the trainer refuses samples that repeat too much
    return b"\n".join(samples)[-size:]


def _compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary)
    held.precompute_compress(level=level)
    return zstandard.ZstdCompressor(dict_data=held, level=level, write_checksum=False)


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]


def size_difference(docs: DataFrame, good: bytes, bad: bytes, level: int) -> DataFrame:
    """``(doc_id, difference)``: how much smaller the good dictionary makes a text, as a share of its size."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_good, by_bad = _compressor(good, level), _compressor(bad, level)
        for batch in batches:
            out = []
            for text in batch["text"]:
                blocks = _blocks(text.as_py())
                a = sum(len(by_good.compress(block)) for block in blocks)
                b = sum(len(by_bad.compress(block)) for block in blocks)
                out.append((b - a) / max(a, b, 1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, pa.float64())], ["doc_id", "difference"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        measure, "doc_id long, difference double")


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Bias and slope of a slightly damped logistic regression on one feature."""
    design, weights = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        step = np.linalg.solve((design.T * (p * (1 - p))) @ design + 1e-3 * np.eye(2), design.T @ (y - p) - 1e-3 * weights)
        weights += step
        if abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000, dictionary: int = 1 << 19,
                level: int = 3) -> QualityModel:
    """Learn from at most ``sample`` labelled documents per class, and as many for the calibration.

    A quarter of the labelled documents, picked by id, is set aside for the calibration, so that the
    dictionaries hold none of its texts.  Each other document gives them the one block of its text
    that its id picks.  Rows without text
    or label teach nothing.  If a class is missing, its dictionary is empty and the labels' share
    decides alone.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    picked = F.xxhash64("doc_id")
    aside = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(4)) == 0
    chosen = [known.where(f"quality = {value}").where(~aside).orderBy(picked).limit(sample).withColumn("use", F.lit(value))
              for value in (0, 1)]
    trial = known.where(aside).orderBy(F.xxhash64("doc_id", F.lit(1))).limit(sample)
    wanted = chosen[0].union(chosen[1])  # 2 * sample rows at most
    texts = docs.select("doc_id", "text").where("text <> ''")
    start = F.pmod(picked, F.ceil(F.length("text") / BLOCK)) * BLOCK + 1
    rows = texts.join(F.broadcast(wanted), "doc_id").select(
        "use", F.substring(F.col("text"), start.cast("int"), F.lit(BLOCK)).alias("block")).collect()
    good, bad = (_dictionary([row.block.encode()[:BLOCK] for row in rows if row.use == use], dictionary) for use in (1, 0))
    tested = texts.join(F.broadcast(trial), "doc_id")
    scored = size_difference(tested, good, bad, level).join(F.broadcast(trial), "doc_id").select("difference", "quality")
    pairs = np.array(scored.collect(), float).reshape(-1, 2)
    return QualityModel(good, bad, *_logistic(pairs[:, 0], pairs[:, 1]))


def score_quality(docs: DataFrame, model: QualityModel, level: int = 3) -> DataFrame:
    """``(doc_id, score)`` for every row: the chance, from 0 to 1, that the text is good.

    Whole texts are compressed.  Null and empty texts have no difference and get the score of the
    bias alone.  Extra columns are ignored.
    """
    odds = F.col("difference") * model.slope + model.bias
    return size_difference(docs, model.good, model.bad, level).select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; labels of a third of the ids, named by their CRC-32, are held out."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_quality(docs.where(~held_out), labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
