"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that its predecessor kept, in the columns of ``documents``; the last
one returns the packed pieces.  A stage's result is written and read again, so a lost executor
never sends the work back behind the last finished stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.llm import decontaminate, language, packing, passages, simhash
from leadforge.llm.members import mark_possible
from leadforge.session import fresh_path, table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Below this score no learned language claims a text.
LEAST_LANGUAGE_SCORE = 0.35
#: Words in a shingle of the near-duplicate search.
SHINGLE = 4
#: Rows of whole texts that go to Python at a time, a tenth of the usual number, so that tasks side by side stay small.
TEXTS_AT_A_TIME = 1_000


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read again, so that its size is known to joins."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _in_small_portions(stage: Stage) -> Stage:
    """``stage`` with fewer texts at a time in each task's memory, also while its result is written."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_A_TIME)
        return stage(spark, docs, sf_dir)

    return run_stage


def _free(docs: DataFrame, name: str) -> str:
    """A column name that neither is taken in ``docs`` nor begins one that is."""
    while any(taken.lower().startswith(name) for taken in docs.columns):
        name = f"_{name}"
    return name


def _told_apart(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a new column, whose name is returned too, that tells different texts apart.

    It holds the id.  Rows that lack one or share it get a negative number made of id and text, so
    only repeated rows are the same document to a stage.
    """
    key = _free(docs, "key")
    shared = _stored(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(
        F.col("doc_id").alias(f"{key}_id"), F.lit(True).alias(f"{key}_shared")), "shared-ids")
    if shared.isEmpty():
        return docs.withColumn(key, F.col("doc_id").cast("long")), key
    own = -1 - F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2)
    marked = docs.join(shared, F.col("doc_id").eqNullSafe(F.col(f"{key}_id")), "left")
    number = F.when(F.col(f"{key}_shared"), own).otherwise(F.col("doc_id").cast("long"))
    return marked.withColumn(key, number).select(*docs.columns, key), key


def _without(docs: DataFrame, key: str, ids: DataFrame, label: str) -> DataFrame:
    """``docs`` without the rows whose ``key`` is in ``ids``, and without that column."""
    return docs.join(_stored(ids.select(F.col("doc_id").alias(key)).distinct(), label), key, "left_anti").drop(key)


@_in_small_portions
def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those that no learned language claims or shares its letters with.

    The classifiers learn from the ``lang`` column of ``docs``; if it is empty, nothing is dropped
    but texts without letters.
    """
    model = language.fit_languages(docs)
    docs, key = _told_apart(docs)
    texts = docs.select(F.col(key).alias("doc_id"), "text")
    rejected = language.identify(texts, model).where((F.col("score") < LEAST_LANGUAGE_SCORE) | ~F.col("familiar")) \
        if model.languages else texts.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return _without(docs, key, rejected, "other-languages")


@_in_small_portions
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, with the smallest id.

    Rows may repeat an id, with the same text or another one.  Where only some rows of an id go,
    their fingerprints tell which.  Rows without an id stay.
    """
    found = _stored(simhash.components(docs, SHINGLE, radius=4).where("doc_id is not null").select(
        "doc_id", "bits", "component"), "components")
    kept = found.groupBy("component").agg(F.min(F.struct("doc_id", "bits")).alias("row")).select("row.*")
    counted = found.select("doc_id", F.lit(1).alias("rows"), F.lit(0).alias("kept")).union(
        kept.select("doc_id", F.lit(0), F.lit(1))).groupBy("doc_id").agg(F.sum("rows").alias("rows"), F.sum("kept").alias("kept"))
    mark = _free(docs, "mark")
    touched = _stored(counted.where("kept = 0 or rows > 1").select("doc_id", (F.col("kept") > 0).alias(mark)), "near-duplicates")

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash.simhash(text, SHINGLE) for text in texts], np.uint64).view(np.int64))

    mixed = docs.join(touched.where(mark).drop(mark), "doc_id", "left_semi").withColumn(mark, bits(F.col("text").cast("string")))
    mixed = mixed.join(kept.withColumnRenamed("bits", mark), ["doc_id", mark], "left_semi").dropDuplicates(["doc_id", mark])
    return docs.join(touched, "doc_id", "left_anti").select(docs.columns).union(mixed.select(docs.columns))


@_in_small_portions
def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too.

    The rest of a text stays as it is, and ``n_chars`` follows it.  Documents of which nothing is
    left go.
    """
    columns, schema = docs.columns, docs.schema
    docs, key = _told_apart(docs)
    found = f"{key}_spans"
    spans = passages.shared_passages(docs.select(F.col(key).alias("doc_id"), "text")).groupBy(F.col("doc_id").alias(key)).agg(
        F.collect_list(F.struct("start_word", "end_word")).alias(found))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = batch[found].to_pylist()
            texts = [passages.without_words(text, [(s["start_word"], s["end_word"]) for s in spans]) if spans else text
                     for text, spans in zip(batch["text"].to_pylist(), cuts)]
            rows = batch.drop_columns([found])
            rows = rows.set_column(rows.schema.get_field_index("text"), "text", pa.array(texts, batch["text"].type))
            if "n_chars" in rows.schema.names:
                sizes = [len(text) if spans else size for text, spans, size in zip(texts, cuts, batch["n_chars"].to_pylist())]
                rows = rows.set_column(rows.schema.get_field_index("n_chars"), "n_chars", pa.array(sizes, batch["n_chars"].type))
            yield rows.filter(pa.array([not spans or text.strip() != "" for text, spans in zip(texts, cuts)], pa.bool_()))

    stored = _stored(spans, "shared-passages")
    marked = mark_possible(docs, stored, key, f"{key}_possible")
    joined = marked.where(f"{key}_possible").join(stored, key, "left").select(*columns, found)
    return marked.where(f"not {key}_possible").select(columns).union(joined.mapInArrow(cut, schema))


@_in_small_portions
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table, exactly or with a few edits."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    docs, key = _told_apart(docs)
    return _without(docs, key, decontaminate.find_items(docs.select(F.col(key).alias("doc_id"), "text"), items), "contaminated")


@_in_small_portions
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("languages", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("shared passages", cut_shared_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = _stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
