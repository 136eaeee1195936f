"""Near-duplicate embeddings by random-hyperplane sign hashing with exact cosine verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.components import connected_components
from leadforge.llm.buckets import deal_buckets, groups, runs
from leadforge.ordering import materialize
from leadforge.session import table_path

ROWS = 1024


def _signs(table: int, dims: int, bits: int) -> np.ndarray:
    """The hyperplanes of one hash table, the same in every task."""
    return np.random.default_rng([table, dims]).standard_normal((dims, bits))


def _sign_codes(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """One code per vector and table: which side of each hyperplane the vector lies on."""
    weights = 1 << np.arange(bits, dtype=np.int64)
    return np.stack([((vectors @ _signs(t, vectors.shape[1], bits)) > 0) @ weights for t in range(tables)], 1)


def _classes(vectors: DataFrame) -> DataFrame:
    """Vectors that can link, one row per distinct label and vector, with the copies' count and first id."""
    value = F.col("embedding").cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(value, lambda x: x != 0)
    return vectors.where(F.col("label").isNotNull() & usable).select(
        "vec_id", "label", F.transform(value, lambda x: x + 0.0).alias("vector"),
    ).groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))


def _with_codes(classes: DataFrame, tables: int, bits: int) -> DataFrame:
    """Each class with its unit vector as packed doubles and one sign code per table."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for dims in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == dims))
                values = rows["vector"].flatten().to_numpy().reshape(-1, dims)
                values = values / abs(values).max(1, keepdims=True)  # squares of huge or tiny values stay finite
                values = values / np.linalg.norm(values, axis=1, keepdims=True)
                codes = _sign_codes(values, tables, bits)
                yield pa.RecordBatch.from_arrays(
                    [rows["first_id"], rows["label"].cast(pa.string()), rows["copies"],
                     pa.array([x.tobytes() for x in values], pa.binary()), pa.array(codes.tolist(), pa.list_(pa.int64()))],
                    ["first_id", "label", "copies", "unit", "codes"])

    return classes.mapInArrow(scan, "first_id long, label string, copies long, unit binary, codes array<long>")


def _compare(unit: np.ndarray, codes: np.ndarray, block: np.ndarray, copies: np.ndarray, table: int,
             threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each class counted in this bucket, and the first class of its group within the bucket.

    A pair counts in the first table that brings it together, so each link counts once in all.
    """
    n = len(unit)
    links, group = np.zeros(n, np.int64), np.arange(n)
    across = block[0] != block[-1] or len(np.unique(block)) > 1
    for start in range(0, n, ROWS):
        near = unit[start:start + ROWS] @ unit.T >= threshold
        i, j = np.nonzero(near)
        i += start
        keep = (i < j) & ((block[i] != block[j]) if across else True)
        i, j = i[keep], j[keep]
        if table:
            new = ~(codes[i, :table] == codes[j, :table]).any(1)
            i, j = i[new], j[new]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        for node in np.unique(i).tolist():
            joined = np.unique(group[np.r_[node, j[i == node]]])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    return links, group


def _bucket_links(coded: DataFrame, table: int, threshold: float) -> DataFrame:
    """``(first_id, links, root)`` for the classes that meet a linked one in this table."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in groups(batches):
            ids, copies = found["first_id"].to_numpy(), found["copies"].to_numpy()
            blocks = found["block"].to_numpy()
            out = [np.empty((0, 3), np.int64)]
            for first, end in runs(found["part"].to_numpy()):
                part = found.slice(first, end - first)
                unit = np.frombuffer(b"".join(part["unit"].to_pylist())).reshape(end - first, -1)
                codes = part["codes"].combine_chunks().flatten().to_numpy().reshape(end - first, -1)
                links, group = _compare(unit, codes, blocks[first:end], copies[first:end], table, threshold)
                hit = links > 0
                out.append(np.stack([ids[first:end], links, ids[first:end][group]], 1)[hit])
            rows = np.concatenate(out)
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, k]) for k in range(3)], ["first_id", "links", "root"])

    bucket = F.xxhash64("label", F.length("unit"), F.element_at("codes", table + 1))
    dealt = deal_buckets(coded.withColumn("bucket", bucket), "bucket", "first_id")
    return dealt.select("part", "block", "first_id", "copies", "unit", "codes").mapInArrow(
        search, "first_id long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, tables: int = 14, bits: int = 12) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label whose cosine is at least ``threshold`` are linked.  Two vectors at exactly
    0.98 share one of 12 signs' codes in 14 tables with probability 0.9998, closer ones more often;
    no pair below the threshold is ever linked.  Null labels, and vectors that are null, empty, zero
    or hold null or non-finite components, link with nothing and form components of their own.
    Vectors of different lengths are never linked.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    classes = materialize(_classes(rows))
    coded = materialize(_with_codes(classes, tables, bits))
    found = None
    for table in range(tables):  # one table at a time, so the vectors are on the move only once at any time
        links = materialize(_bucket_links(coded, table, threshold))
        found = links if found is None else found.union(links)
    counted = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    groups_of = connected_components(found.select(F.col("first_id").alias("a"), F.col("root").alias("b")))
    value = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + 0.0)
    known = classes.join(counted, "first_id", "left").join(
        groups_of.withColumnRenamed("node", "first_id"), "first_id", "left")
    known = known.select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                         F.coalesce("component", "first_id").alias("component_id"))
    return rows.withColumn("vector", value).join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of the whole ``embeddings`` table at cosine 0.98."""
    return near_duplicate_vectors(spark.read.parquet(table_path(sf_dir, "embeddings")))
