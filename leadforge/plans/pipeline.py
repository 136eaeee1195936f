"""Whole-stage jobs: enrichment and the end-to-end refresh.

Each stage stores what it found per listing under the shared work folder and
later stages read it back.  That cuts lineage between stages, lets a lost
executor recompute only the current stage, and makes a stop between stages a
harmless replay: pending work is recognised from the data itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.operators import changes, classify, drive, pages, rank, reports, resolve
from leadforge.ordering import materialize
from leadforge.plans import collect as collect_plan
from leadforge.schemas import BUSINESSES, ORGANIZATIONS
from leadforge.session import fresh_path
from leadforge.sources import csv_sinks
from leadforge.sources.tables import conform, load, load_tables, read_table, stored, write_snapshot

SITE_COLUMNS = ["email", "description", "multi_location_signals"]


def _write_read(spark: SparkSession, df: DataFrame, label: str, name: str = "businesses") -> tuple[DataFrame, str]:
    path = fresh_path(spark, label)
    write_snapshot(conform(df, BUSINESSES if name == "businesses" else ORGANIZATIONS), path)
    return read_table(spark, path, name), path


def website_stage(spark: SparkSession, businesses: DataFrame, site_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge mined website values into pending listings; returns (new table, values found per pending listing)."""
    found = materialize(pages.site_values(businesses, site_pages))
    updated = drive.apply_updates(businesses, pages.merge_site_values(found), SITE_COLUMNS)
    table, _ = _write_read(spark, updated, "businesses-websites")
    return table, found


def clean_and_classify(businesses: DataFrame) -> DataFrame:
    """Null junk emails, then assign every listing its category; keeps the ``cleaned`` flag."""
    return classify.classify_businesses(classify.clean_junk_emails(businesses))


def enrichment(spark: SparkSession, businesses: DataFrame, route_requests: DataFrame, route_responses: DataFrame,
               site_pages: DataFrame) -> dict:
    """Drive times, website mining, email cleaning, classification and resolution.

    Each stage stores only what it found per listing.  Whole listings, with their raw place records,
    are joined to all of it at once and written as one new snapshot.
    """
    updates = stored(drive.drive_times(drive.pending_drive_times(businesses),
                                       drive.parse_route_matrix(route_requests, route_responses)), "drive-times")
    found = stored(pages.site_values(businesses, site_pages), "site-values")
    merged = pages.merge_site_values(found)
    keys = drive.apply_updates(businesses.select(*resolve.KEY_INPUTS), merged, ["multi_location_signals"])
    out = resolve.resolve(keys)
    timed = drive.apply_updates(businesses, updates, drive.DRIVE_COLUMNS)
    classified = clean_and_classify(drive.apply_updates(timed, merged, SITE_COLUMNS)).drop("cleaned")
    final, final_path = _write_read(spark, resolve.relink(classified, out["links"]), "businesses-enriched")
    orgs, orgs_path = _write_read(spark, out["organizations"], "organizations-enriched", "organizations")
    emails = businesses.filter(~pages.is_pending()).select("email").unionByName(merged.select("email"))
    return {
        "businesses": final, "organizations": orgs, "businesses_path": final_path, "organizations_path": orgs_path,
        "drive_updates": updates, "site_values": found, "emails_cleaned": classify.clean_junk_emails(emails).filter("cleaned"),
    }


def enrich_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Website stage over the stored listings; returns the merged pending rows as stored."""
    b = load(spark, data_dir, "businesses")
    table, found = website_stage(spark, b, load(spark, data_dir, "site_pages"))
    return table.join(found.select("id"), "id", "left_semi").select(
        "id", "website", "email", "description", "multi_location_signals")


def clean_emails_and_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second half of enrichment: junk emails removed, categories assigned."""
    return clean_and_classify(load(spark, data_dir, "businesses")).select(
        "id", "email", "cleaned", "business_category")


def run_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole enrichment run; returns the enriched listing snapshot's key columns."""
    b, rq, rs, sp = (load(spark, data_dir, n) for n in ("businesses", "route_requests", "route_responses", "site_pages"))
    e = enrichment(spark, b, rq, rs, sp)
    return e["businesses"].select("id", "drive_time_minutes", "distance_miles", "drive_zone", "email", "description",
                                  "business_category", "organization_id")


def _metric_rows(stage: str, agg: DataFrame) -> DataFrame:
    """Turn a one-row aggregate into (stage, metric, value) rows, one per column."""
    rows = F.array(*[F.struct(F.lit(stage).alias("stage"), F.lit(m).alias("metric"), F.col(m).cast("long").alias("value"))
                     for m in agg.columns])
    return agg.select(F.inline(rows))


def _counter_rows(e: dict, prospects: DataFrame, eligible: DataFrame) -> DataFrame:
    """Each stage's counters as its own small aggregate; the results are stacked, never paired."""
    updates = e["drive_updates"]
    drive_counts = updates.agg(
        F.count_if(F.col("drive_time_minutes").isNotNull()).alias("rows_timed"),
        F.count_if(F.col("routed")).alias("rows_routed"))
    site_counts = e["site_values"].agg(
        F.count(F.lit(1)).alias("sites_scanned"),
        F.count_if(F.col("new_email").isNotNull()).alias("emails_found"),
        F.count_if(F.col("new_desc").isNotNull()).alias("descriptions_found"),
        F.count_if(F.coalesce(F.size("signals"), F.lit(0)) > 0).alias("signals_found"))
    cleaned = e["emails_cleaned"].agg(F.count(F.lit(1)).alias("emails_cleaned"))
    orgs = e["organizations"].agg(
        F.count_if((F.col("location_count") >= 2) | F.col("notes").contains("website signals")
                   | (F.col("notes") == resolve.NAME_NOTE)).alias("multi_location_groups"))
    before = rank.pick_representative(eligible).agg(F.count(F.lit(1)).alias("prospects_before_dedup"))
    after = prospects.agg(F.count(F.lit(1)).alias("prospects_after_dedup"))
    parts = [_metric_rows("drive_times", drive_counts), _metric_rows("websites", site_counts),
             _metric_rows("clean_emails", cleaned), _metric_rows("organizations", orgs),
             _metric_rows("export", before), _metric_rows("export", after)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-stage counters of an enrichment and export run: stage, metric, value."""
    b, rq, rs, sp = (load(spark, data_dir, n) for n in ("businesses", "route_requests", "route_responses", "site_pages"))
    e = enrichment(spark, b, rq, rs, sp)
    ranked = rank.ranked_leads(e["businesses"], e["organizations"], columns=rank.CALL_COLUMNS, tiers=rank.CALL_TIERS)
    return _counter_rows(e, rank.top_prospects(ranked), rank.eligible_prospects(ranked))


def prospect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who joined or left the call list, or changed tier in it, through an enrichment run."""
    b, o, rq, rs, sp = load_tables(spark, data_dir, "businesses", "organizations", "route_requests", "route_responses",
                                   "site_pages")
    before = rank.call_list(b, o)
    e = enrichment(spark, b, rq, rs, sp)
    return changes.prospect_changes(before, rank.call_list(e["businesses"], e["organizations"]))


def export_outputs(spark: SparkSession, businesses: DataFrame, organizations: DataFrame) -> dict:
    """Ranked CSV, call-list CSV, organization CSV and the report tables."""
    ranked = rank.ranked_leads(businesses, organizations)
    prospects = rank.top_prospects(ranked)
    paths = {
        "ranked_csv": csv_sinks.write_ranked_csv(csv_sinks.lead_rows(ranked), spark, in_order=True),
        "prospects_csv": csv_sinks.write_prospects_csv(prospects, spark),
        "organizations_csv": csv_sinks.write_organizations_csv(
            reports.organization_rollup(businesses, organizations), spark),
    }
    for label, df in (("lead-report", reports.lead_report(ranked)),
                      ("lead-report-ab", reports.lead_report_ab(ranked)),
                      ("multi-location-report", reports.multi_location_report(organizations)),
                      ("tier-summary", reports.tier_summary(ranked))):
        path = fresh_path(spark, label)
        df.write.parquet(path)
        paths[label] = path
    return {"ranked": ranked, "prospects": prospects, "paths": paths}


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect, enrich and export in order over the landed tables; returns the call list."""
    m, log, resp, b = (load(spark, data_dir, n) for n in ("metro_areas", "search_log", "search_responses", "businesses"))
    listings_path, log_path = fresh_path(spark, "businesses-collected"), fresh_path(spark, "search-log-collected")
    collect_plan.run_collect(spark, m, log, resp, b, listings_path, log_path)
    collected = b.unionByName(read_table(spark, listings_path, "businesses"))
    rq, rs, sp = (load(spark, data_dir, n) for n in ("route_requests", "route_responses", "site_pages"))
    e = enrichment(spark, collected, rq, rs, sp)
    out = export_outputs(spark, e["businesses"], e["organizations"])
    return out["prospects"].select("rank", "id", "tier", "name", "phone", "group_rank")
