"""Organization jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.operators import resolve as ops
from leadforge.sources.tables import load_spread


def _key_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_spread(spark, data_dir, "businesses", ops.KEY_INPUTS)


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.keyed_listings(_key_inputs(spark, data_dir))


def orgs_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """First pass: one organization per website domain."""
    return ops.orgs_by_domain(_keyed(spark, data_dir)).select(
        "domain", "name", "location_count", "distinct_location_count", "notes")


def pick_org_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name chosen for each domain group and the listing it came from."""
    return ops.orgs_by_domain(_keyed(spark, data_dir)).select("domain", "name", "name_id")


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact listings and distinct buildings per domain."""
    return ops.orgs_by_domain(_keyed(spark, data_dir)).select(
        "domain", F.col("location_count").alias("listings"),
        F.col("distinct_location_count").alias("distinct_locations"))


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based building estimate per domain, for very large shared domains."""
    return ops.approx_distinct_locations(_keyed(spark, data_dir))


def orgs_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third pass: domain-less listings grouped by normalized name."""
    return ops.orgs_by_name(_keyed(spark, data_dir)).drop("org3")


def merge_by_phone_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization table after the phone-plus-building merge (before name groups)."""
    return ops.resolve(_key_inputs(spark, data_dir))["after_pass2"]


def resolve_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rebuilt organization table after all three passes."""
    return ops.resolve(_key_inputs(spark, data_dir))["organizations"]


def organization_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final organization of every listing, with the pass that set it."""
    links = ops.resolve(_key_inputs(spark, data_dir))["links"]
    return links.select(
        "id", "organization_id",
        F.when(F.col("org3").isNotNull(), F.lit(3)).when(
            F.col("org2").isNotNull() & (F.col("org2") != F.coalesce(F.col("org1"), F.lit(-1))), F.lit(2))
        .when(F.col("org1").isNotNull(), F.lit(1)).alias("pass"))


def close_address_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possible duplicate buildings of one domain lying very close together."""
    return ops.close_address_pairs(_keyed(spark, data_dir))
