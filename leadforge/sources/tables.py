"""Scanning and writing stored tables under their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from leadforge.schemas import TABLES
from leadforge.session import fresh_path, table_path


def conform(df: DataFrame, schema) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, add absent ones as typed NULLs."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one stored snapshot.

    A missing snapshot reads as an empty table and an older snapshot that
    lacks columns gets them as typed NULLs; values are never changed.  A path
    that exists but can't be read, such as a half-written snapshot, is an error.
    """
    return conform(read_if_present(spark, path, TABLES[name]), TABLES[name])


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame:
    """The parquet table at ``path``, or an empty one under ``schema`` if there is no such path."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` snapshots."""
    return read_table(spark, table_path(data_dir, name), name)


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, n) for n in names]


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a new snapshot; the path must be new so readers never see a half-written table."""
    df.write.mode("errorifexists").parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Add ``df`` to the table at ``path`` as new files; what is stored there stays as it is."""
    df.write.mode("append").parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read again, so that joins know its size."""
    path = fresh_path(df.sparkSession, label)
    write_snapshot(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_scan(df: DataFrame) -> DataFrame:
    """A fresh table scan over at least as many partitions as the session has cores.

    Per-row regex work (listing keys, classification) runs in the scan's
    tasks.  A small table stored as one file with one row group is read by
    one task, so its rows are dealt round-robin over the cores first.  A
    large table already splits into at least that many partitions and is
    returned unchanged, without a shuffle.  Only for plain scans: counting
    the partitions of a plan with a shuffle would run that shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def load_spread(spark: SparkSession, data_dir: str, name: str, columns: list[str]) -> DataFrame:
    """``columns`` of a stored table, spread over the cores for per-row work (see ``spread_scan``)."""
    return spread_scan(load(spark, data_dir, name).select(*columns))
