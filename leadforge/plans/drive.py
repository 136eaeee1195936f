"""Drive-time jobs over a data folder, including the snapshot-writing stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.operators import drive as ops
from leadforge.ordering import global_row_number
from leadforge.session import fresh_path
from leadforge.sources.tables import load, read_table, write_snapshot


def pending_drive_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that still need a drive time."""
    return ops.pending_drive_times(load(spark, data_dir, "businesses")).select("id", "lat", "lng")


def route_batches(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Routing batches of the pending listings, stored so answers can be linked back."""
    batches = ops.route_batches(ops.pending_drive_times(load(spark, data_dir, "businesses")))
    path = out_path or fresh_path(spark, "route-batches")
    batches.write.parquet(path)
    return spark.read.parquet(path)


def parse_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed minutes and miles per requested listing."""
    return ops.parse_route_matrix(load(spark, data_dir, "route_requests"), load(spark, data_dir, "route_responses"))


def route_retry_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending listings whose stored routing batch failed, never came back or had no route, re-batched."""
    b, rq, rs = (load(spark, data_dir, n) for n in ("businesses", "route_requests", "route_responses"))
    return ops.route_retry_batches(ops.pending_drive_times(b), rq, rs)


def _drive_updates(businesses: DataFrame, requests: DataFrame, responses: DataFrame) -> DataFrame:
    return ops.drive_times(ops.pending_drive_times(businesses), ops.parse_route_matrix(requests, responses))


def drive_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed or estimated drive time of every pending listing."""
    b, rq, rs = (load(spark, data_dir, n) for n in ("businesses", "route_requests", "route_responses"))
    return _drive_updates(b, rq, rs).drop("routed")


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole listing table with the drive-time patch applied."""
    b, rq, rs = (load(spark, data_dir, n) for n in ("businesses", "route_requests", "route_responses"))
    patched = ops.apply_updates(b, _drive_updates(b, rq, rs), ops.DRIVE_COLUMNS)
    return patched.select("id", "drive_time_minutes", "distance_miles", "drive_zone", "name")


def run_drive_stage(spark: SparkSession, businesses: DataFrame, requests: DataFrame, responses: DataFrame,
                    out_path: str, batch_ids: DataFrame | None = None) -> DataFrame:
    """Time pending listings and write the updated table as a new snapshot at ``out_path``.

    ``batch_ids`` (a one-column ``batch_id`` DataFrame) limits the run to
    listings requested in those batches (a run that stopped part-way);
    listings in no batch are handled by the full run.  The limit is a semi
    join, so no list of batches passes through the driver.  Returns the
    updates that were applied.
    """
    updates = _drive_updates(businesses, requests, responses)
    if batch_ids is not None:
        chosen = requests.join(batch_ids, "batch_id", "left_semi").select("id")
        updates = updates.join(chosen, "id", "left_semi")
    write_snapshot(ops.apply_updates(businesses, updates, ops.DRIVE_COLUMNS), out_path)
    return updates


def enrich_drive_times(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Drive-time stage: time every pending listing and store a new listing snapshot."""
    b, rq, rs = (load(spark, data_dir, n) for n in ("businesses", "route_requests", "route_responses"))
    path = out_path or fresh_path(spark, "businesses-drive")
    updates = run_drive_stage(spark, b, rq, rs, path)
    return updates.select("id", "drive_time_minutes", "distance_miles", "drive_zone", "routed")


def enrich_drive_times_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drive-time stage stopped after half its batches, then run again to the end, then once more.

    Listings timed before the stop are no longer pending and keep their
    values, so the final table equals one uninterrupted run; the last run
    finds nothing new.
    """
    b, rq, rs = (load(spark, data_dir, n) for n in ("businesses", "route_requests", "route_responses"))
    numbered = global_row_number(rq.select("batch_id").distinct(), [F.col("batch_id").asc()], "n")
    total = rq.select(F.countDistinct("batch_id").alias("c")).first()["c"]
    first_half = numbered.filter(F.col("n") <= F.lit(total // 2)).select("batch_id")
    first = fresh_path(spark, "businesses-drive-partial")
    run_drive_stage(spark, b, rq, rs, first, first_half)
    second = fresh_path(spark, "businesses-drive-resumed")
    run_drive_stage(spark, read_table(spark, first, "businesses"), rq, rs, second)
    third = fresh_path(spark, "businesses-drive-rerun")
    run_drive_stage(spark, read_table(spark, second, "businesses"), rq, rs, third)
    return read_table(spark, third, "businesses").select("id", "drive_time_minutes", "distance_miles", "drive_zone")


# Reference SQL (DuckDB, tables as views under their names).
PENDING_DRIVE_TIMES_SQL = "SELECT id, lat, lng FROM businesses WHERE drive_time_minutes IS NULL"
