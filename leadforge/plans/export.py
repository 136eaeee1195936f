"""Export jobs: tiered and ranked leads and the flagship call list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.operators import rank
from leadforge.profile import DEFAULT_PROFILE
from leadforge.sources.tables import load


def _ranked(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
            tiers: tuple[str, ...] | None = None) -> DataFrame:
    return rank.ranked_leads(load(spark, data_dir, "businesses"), load(spark, data_dir, "organizations"), columns=columns,
                             tiers=tiers)


def leads_with_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with its organization's name and counts."""
    leads = rank.leads_with_orgs(load(spark, data_dir, "businesses"), load(spark, data_dir, "organizations"))
    return leads.select("id", "organization_id", "org_name", "location_count", "distinct_location_count")


def score_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier A to D of every lead."""
    leads = rank.leads_with_orgs(load(spark, data_dir, "businesses"), load(spark, data_dir, "organizations"))
    return rank.score_tiers(leads).select("id", "tier")


def ranked_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """All leads in the stable six-key order with a 1-based rank."""
    return _ranked(spark, data_dir, ["id"]).select("id", "tier", "locs", "rank")


def eligible_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier A and B leads within the drive limit (or of unknown drive time)."""
    leads = rank.tiered_leads(load(spark, data_dir, "businesses"), load(spark, data_dir, "organizations"))
    return rank.eligible_prospects(leads).select("id", "tier", "drive_time_minutes")


def pick_representative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best eligible lead per organization with the group's best rank."""
    ranked = _ranked(spark, data_dir, rank.CALL_COLUMNS, rank.CALL_TIERS)
    return rank.pick_representative(rank.eligible_prospects(ranked))


def dedup_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Representatives left after keeping the first per phone key."""
    ranked = _ranked(spark, data_dir, rank.CALL_COLUMNS, rank.CALL_TIERS)
    reps = rank.pick_representative(rank.eligible_prospects(ranked))
    return rank.dedup_by_phone(reps, ranked)


def top_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked call list, without writing it."""
    return rank.call_list(load(spark, data_dir, "businesses"), load(spark, data_dir, "organizations"))


def export_top_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship job: build the call list and write it as a headed CSV.

    Returns the list's rank, id, tier, name, phone and group rank.
    """
    from leadforge.sources.csv_sinks import write_prospects_csv

    prospects = top_prospects(spark, data_dir)
    write_prospects_csv(prospects, spark)
    return prospects.select("rank", "id", "tier", "name", "phone", "group_rank")


def _in_list(values) -> str:
    return ", ".join("'" + v + "'" for v in values)


_FIT = DEFAULT_PROFILE.category_fit

# Reference SQL (DuckDB, tables as views under their names): tiers and the six-key rank.
TIERED_LEADS_SQL = f"""
WITH l AS (
  SELECT b.id, b.name, b.business_category, b.drive_time_minutes AS d,
         coalesce(b.rating, 0) AS r, coalesce(b.rating_count, 0) AS rc,
         coalesce(nullif(o.distinct_location_count, 0), 1) AS locs,
         (b.email IS NOT NULL AND b.email <> '') AS has_email,
         coalesce(len(b.multi_location_signals), 0) > 0 AS sig
  FROM businesses b LEFT JOIN organizations o ON b.organization_id = o.id
), f AS (
  SELECT *,
    CASE WHEN business_category IN ({_in_list([c for c, v in _FIT.items() if v == 1])}) THEN 1
         WHEN business_category IN ({_in_list([c for c, v in _FIT.items() if v == 2])}) THEN 2
         WHEN business_category IN ({_in_list([c for c, v in _FIT.items() if v == 0])}) THEN 0
         ELSE 3 END AS fit,
    CASE WHEN d IS NULL THEN 0 WHEN d >= 10 AND d <= 25 THEN 2 ELSE 1 END AS ds
  FROM l
)
SELECT *,
  CASE WHEN fit = 0 OR d < 10 THEN 'D'
       WHEN fit IN (1, 2) AND locs >= 2 AND d >= 10 THEN 'A'
       WHEN fit IN (1, 2) AND (sig OR locs >= 2) THEN 'B'
       WHEN fit IN (1, 2) AND d >= 10 AND r >= 4.0 AND rc >= 50 THEN 'B'
       WHEN fit = 3 AND locs >= 2 AND d >= 10 THEN 'B'
       ELSE 'C' END AS tier
FROM f
"""

SCORE_TIERS_SQL = f"SELECT id, tier FROM ({TIERED_LEADS_SQL})"

RANKED_LEADS_SQL = f"""
SELECT id, tier, locs,
  row_number() OVER (ORDER BY tier, locs DESC, ds DESC, has_email DESC, r DESC, rc DESC, id) AS rank
FROM ({TIERED_LEADS_SQL})
"""

ELIGIBLE_PROSPECTS_SQL = f"""
SELECT id, tier, d AS drive_time_minutes FROM ({TIERED_LEADS_SQL})
WHERE tier IN ('A', 'B') AND (d IS NULL OR d <= 45)
"""

LEADS_WITH_ORGS_SQL = """
SELECT b.id, b.organization_id, o.name AS org_name, o.location_count, o.distinct_location_count
FROM businesses b LEFT JOIN organizations o ON b.organization_id = o.id
"""
