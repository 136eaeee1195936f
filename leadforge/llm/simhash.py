"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Any two 64-bit fingerprints at most four bits apart agree on at least two of six bit blocks, so
every pair of blocks deals the distinct fingerprints into shards, and a BK-tree per shard finds
the links.  Trees travel by shuffle, not by broadcast: their total size grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.components import connected_components
from leadforge.llm.buckets import deal_buckets, groups, runs
from leadforge.ordering import materialize
from leadforge.session import table_path

LANES = np.uint64(0x0101010101010101)


def simhash(text: str | None, shingle: int) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    A-Z are lower-cased and words split at ASCII white space.  A text with fewer words than
    ``shingle`` is one shingle; one without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    width = min(shingle, len(words))
    bounds = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in bounds], np.uint64)
    counts = np.zeros((8, 8), np.int64)  # by bit within the byte, and byte
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & LANES
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255))  # a byte holds 255 at most
        counts[bit] = sums.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts.T > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, bits)`` for every row of ``docs``; ``bits`` is the fingerprint as a signed long."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(x.as_py(), shingle) for x in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits)], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, bits long")


def bk_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """All links between distinct fingerprints at most ``radius`` bits apart, as (node, its partners).

    Builds a BK-tree in which a node's children are keyed by their distance to it, and lets the
    later fingerprints search it in one batch per node: an edge is followed only by those whose
    own distance to the node is within ``radius`` of the edge's key.
    """
    pending = [(np.arange(len(prints)), np.empty(0, np.int64))]
    while pending:
        subtree, searching = pending.pop()
        node, below = subtree[0], subtree[1:]
        to_below = np.bitwise_count(prints[below] ^ prints[node]).astype(np.int64)
        to_search = np.bitwise_count(prints[searching] ^ prints[node]).astype(np.int64)
        near = np.r_[below[to_below <= radius], searching[to_search <= radius]]
        if len(near):
            yield int(node), near
        for edge in np.unique(to_below):
            later = (to_below > edge) & (to_below <= edge + radius)
            follow = np.r_[searching[abs(to_search - edge) <= radius], below[later]]
            child = below[to_below == edge]
            if len(child) + len(follow) > 1:
                pending.append((child, follow))


def _spanning(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the same fingerprints as all links do, one less than each group has members."""
    if len(prints) == 2:
        if int(prints[0] ^ prints[1]).bit_count() <= radius:
            yield 1, 0
        return
    group = np.arange(len(prints))
    for node, near in bk_links(prints, radius):
        joined = np.unique(group[np.r_[node, near]])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    for i in np.flatnonzero(group != np.arange(len(prints))).tolist():
        yield i, int(group[i])


def _shards(prints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint once per pair of bit blocks, with the shard that these blocks' values name."""
    blocks = radius + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for i, j in combinations(range(blocks), 2):
        mask = sum(((1 << cuts[k + 1]) - (1 << cuts[k])) for k in (i, j))
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(i * blocks + j), F.col("bits").bitwiseAND(F.lit(signed))))
    return prints.select("bits", F.explode(F.array(*keys)).alias("shard"))


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Spanning links ``(a, b)`` between the distinct fingerprints ``bits`` at most ``radius`` apart."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches):
            bits = table["bits"].to_numpy().view(np.uint64)
            found = [(bits[i + first], bits[j + first]) for first, end in runs(table["part"].to_numpy())
                     for i, j in _spanning(bits[first:end], radius)]
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    dealt = deal_buckets(_shards(prints, radius), "shard", "bits")
    return dealt.select("part", "bits").mapInArrow(search, "a long, b long")


def components(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``near_duplicates`` with the fingerprint as a number, ``bits``, and with ``component``.

    Texts that share a ``doc_id`` may lead to components with one ``component_id``; ``component``
    tells them apart.
    """
    prints = materialize(fingerprints(docs, shingle))
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    groups_of = connected_components(link_fingerprints(classes.select("bits"), radius))
    named = classes.join(groups_of.withColumnRenamed("node", "bits"), "bits", "left")
    named = named.withColumn("component", F.coalesce("component", "bits"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = materialize(named.join(least, "component").select("bits", "component", "component_id"))
    return prints.join(members, "bits")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (hex) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and a component is
    named by the smallest ``doc_id`` that links reach.  Null and empty texts share fingerprint 0.
    Rows that repeat a ``doc_id`` each get a row.  Extra columns are ignored.
    """
    return components(docs, shingle, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table: 4-word shingles, 4 bits."""
    return near_duplicates(spark.read.parquet(table_path(sf_dir, "documents")), shingle=4, radius=4)
