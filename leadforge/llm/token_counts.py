"""Token counts per section of a document, from one encoding of the whole text."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.llm import bpe
from leadforge.session import table_path

RULES = ("first", "most")


def attribute(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Section index of each token, given the byte offsets at which tokens and sections end.

    A token that crosses a boundary goes to the section of its first byte (``first``), or to the
    one that holds most of its bytes, the earliest of equals (``most``).
    """
    token_starts = np.r_[0, token_ends][:-1].astype(np.int64)
    section = np.searchsorted(section_ends, token_starts, "right")
    if rule == "most":
        last = np.searchsorted(section_ends, token_ends, "left")
        for token in np.flatnonzero(last > section).tolist():
            cuts = np.r_[token_starts[token], section_ends[section[token]:last[token]], token_ends[token]]
            section[token] += int(np.diff(cuts).argmax())
    return section


def section_tokens(docs: DataFrame, folder: str, separator: str = "\n", rule: str = "first") -> DataFrame:
    """One row per document and section: byte span, tokens and tokens shared with a neighbour.

    Sections end after each ``separator``, which belongs to the section it ends; a text that ends
    with one has no empty section behind it.  The tokens of a document's sections add up to those
    of its whole text.  Null and empty texts are one empty section with 0 tokens.  Rows that repeat
    a ``doc_id`` are each counted; extra columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    names = ["doc_id", "section", "start_byte", "end_byte", "tokens", "crossing_tokens"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, mark = bpe.load(folder), separator.encode()
        for batch in batches:
            out, owner = [], []
            for row, value in enumerate(batch["text"]):
                text = value.as_py() or ""
                parts = text.encode().split(mark)
                sizes = [len(part) + len(mark) for part in parts[:-1]] + [len(parts[-1])]
                section_ends = np.cumsum(sizes[:-1] if len(sizes) > 1 and not sizes[-1] else sizes)
                token_ends = np.cumsum(encoder.sizes[encoder.encode(text)])
                section = attribute(token_ends, section_ends, rule)
                starts = np.r_[0, token_ends][:-1]
                inner = section_ends[:-1]
                crossed = np.searchsorted(inner, token_ends, "left") > np.searchsorted(inner, starts, "right")
                n = len(section_ends)
                out.append(np.stack([np.arange(n), np.r_[0, inner], section_ends, np.bincount(section, minlength=n),
                                     np.bincount(section[crossed], minlength=n)], 1))
                owner += [row] * n
            rows = np.concatenate(out) if out else np.empty((0, 5), np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(owner, pa.int64())),
                                              *(pa.array(rows[:, k]) for k in range(5))], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, ", ".join(f"{name} long" for name in names))


def document_section_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens per line of every document of the ``documents`` table."""
    return section_tokens(spark.read.parquet(table_path(sf_dir, "documents")), os.environ["TOKENIZER_DIR"])
