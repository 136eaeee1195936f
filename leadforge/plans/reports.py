"""Report, sink and audit jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadforge.operators import rank, reports
from leadforge.plans.export import TIERED_LEADS_SQL
from leadforge.sources import csv_sinks
from leadforge.sources.tables import load


def _tables(spark: SparkSession, data_dir: str):
    return load(spark, data_dir, "businesses"), load(spark, data_dir, "organizations")


def _ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank.ranked_leads(*_tables(spark, data_dir))


def lead_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-column display form of every lead."""
    b, o = _tables(spark, data_dir)
    leads = rank.score_tiers(rank.leads_with_orgs(b, o))
    return csv_sinks.lead_rows(leads)


def lead_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All leads with their rank, numbers kept numeric."""
    return reports.lead_report(_ranked(spark, data_dir))


def lead_report_ab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier A and B leads renumbered from 1."""
    return reports.lead_report_ab(rank.tiered_leads(*_tables(spark, data_dir))).select("rank", "id", "tier", "name", "drive_time")


def multi_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations with two or more listings or buildings."""
    return reports.multi_location_report(load(spark, data_dir, "organizations"))


def organization_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-location organizations with members, category and addresses."""
    return reports.organization_rollup(*_tables(spark, data_dir))


def expansion_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-location organizations in reach of the origin without an office close to it."""
    return reports.expansion_targets(rank.tiered_leads(*_tables(spark, data_dir)))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per category, largest first."""
    return reports.count_by(load(spark, data_dir, "businesses"), "business_category")


def zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per stored drive zone, largest first."""
    return reports.count_by(load(spark, data_dir, "businesses"), "drive_zone")


def listing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of listings and organizations."""
    return reports.listing_stats(*_tables(spark, data_dir))


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead counts per tier with the tier A plausibility flag."""
    b, o = _tables(spark, data_dir)
    return reports.tier_summary(rank.score_tiers(rank.leads_with_orgs(b, o)))


def write_ranked_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ranked leads as the headed lead CSV and read it back with line numbers."""
    ranked = _ranked(spark, data_dir)
    path = csv_sinks.write_ranked_csv(csv_sinks.lead_rows(ranked), spark, in_order=True)
    back = csv_sinks.read_back_csv(spark, path, csv_sinks.LEAD_FIELDS)
    return back.select("line_no", "tier", "name", "phone", "drive_time")


def write_prospects_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the call list as the headed lead CSV and read it back with line numbers."""
    prospects = rank.call_list(*_tables(spark, data_dir))
    path = csv_sinks.write_prospects_csv(prospects, spark)
    back = csv_sinks.read_back_csv(spark, path, csv_sinks.LEAD_FIELDS)
    return back.select("line_no", "tier", "name", "phone", "email", "drive_time")


def write_organizations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the organization rollup as a headed CSV and read it back with line numbers."""
    rollup = reports.organization_rollup(*_tables(spark, data_dir))
    path = csv_sinks.write_organizations_csv(rollup, spark)
    return csv_sinks.read_back_csv(spark, path, csv_sinks.ORG_FIELDS)


def export_ranked_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export job: rank every lead, write the ranked CSV, return the ranked display rows."""
    ranked = _ranked(spark, data_dir)
    rows = csv_sinks.lead_rows(ranked)
    csv_sinks.write_ranked_csv(rows, spark)
    return rows


def audit_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared and placeholder emails."""
    return reports.audit_emails(load(spark, data_dir, "businesses"))


def audit_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspect categories and oral-surgery names."""
    return reports.audit_categories(load(spark, data_dir, "businesses"))


def audit_org_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations named like a person."""
    return reports.audit_org_names(load(spark, data_dir, "organizations"))


def audit_listing_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations of listings whose name mentions 'dental'."""
    return reports.audit_listing_orgs(*_tables(spark, data_dir))


def audit_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality checks on the call list built from the stored tables."""
    return reports.audit_prospects(rank.call_list(*_tables(spark, data_dir)))


# Reference SQL (DuckDB, tables as views under their names) for the reports and audits.
CATEGORY_COUNTS_SQL = """
SELECT business_category, count(*) AS listings,
  row_number() OVER (ORDER BY count(*) DESC, business_category) AS rank
FROM businesses WHERE business_category IS NOT NULL GROUP BY business_category
"""

ZONE_COUNTS_SQL = """
SELECT drive_zone, count(*) AS listings,
  row_number() OVER (ORDER BY count(*) DESC, drive_zone) AS rank
FROM businesses WHERE drive_zone IS NOT NULL GROUP BY drive_zone
"""

LISTING_STATS_SQL = """
SELECT (SELECT count(*) FROM businesses) AS total,
       (SELECT count(drive_time_minutes) FROM businesses) AS with_drive_time,
       (SELECT count(*) FROM organizations WHERE location_count > 1) AS multi_location_orgs
"""

MULTI_LOCATION_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY distinct_location_count DESC NULLS LAST, location_count DESC NULLS LAST, id) AS rank,
  id, name, website_domain, distinct_location_count, location_count
FROM organizations WHERE location_count >= 2 OR distinct_location_count >= 2
"""

AUDIT_EMAILS_SQL = """
SELECT 'shared' AS kind, email, CAST(NULL AS BIGINT) AS id, count(*) AS listings
FROM businesses WHERE email IS NOT NULL AND email <> '' GROUP BY email HAVING count(*) > 2
UNION ALL
SELECT 'placeholder', email, id, 1 FROM businesses
WHERE email ILIKE '%example%' OR email ILIKE '%user@domain%' OR email ILIKE '%xx@%' OR email ILIKE '%@wixpress%'
"""

AUDIT_CATEGORIES_SQL = """
SELECT 'suspect_category' AS kind, id, name, business_category FROM businesses
WHERE business_category IN ('cosmetic_spa', 'beauty_salon', 'hotel', 'institutional')
UNION ALL
SELECT 'oral_surgery_name', id, name, business_category FROM businesses WHERE name ILIKE '%oral surg%'
"""

AUDIT_LISTING_ORGS_SQL = """
SELECT b.id, b.name, b.organization_id, o.name AS org_name
FROM businesses b LEFT JOIN organizations o ON o.id = b.organization_id
WHERE b.name ILIKE '%dental%'
"""

TIER_SUMMARY_SQL = f"""
WITH c AS (SELECT tier, count(*) AS n FROM ({TIERED_LEADS_SQL}) GROUP BY tier)
SELECT v.tier, coalesce(c.n, 0) AS leads,
  (v.tier = 'A' AND (coalesce(c.n, 0) < 5 OR coalesce(c.n, 0) > 200)) AS warning
FROM (VALUES ('A'), ('B'), ('C'), ('D')) v(tier) LEFT JOIN c USING (tier)
"""

LEAD_REPORT_AB_SQL = f"""
SELECT row_number() OVER (ORDER BY tier, locs DESC, ds DESC, has_email DESC, r DESC, rc DESC, id) AS rank,
  id, tier, name, d AS drive_time
FROM ({TIERED_LEADS_SQL}) WHERE tier IN ('A', 'B')
"""
