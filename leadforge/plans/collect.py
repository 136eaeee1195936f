"""Collect jobs: plan searches, read landed pages, insert new listings, log searches.

The collect job adds the new listings before it writes the new search log,
so a stop between the two only causes a harmless replay: replayed searches
find their place ids already stored and insert nothing.  New listings are
written as files of their own; stored ones are never copied.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.operators import changes, landed, splits
from leadforge.operators import ingest as ops
from leadforge.session import fresh_path
from leadforge.sources.tables import append_rows, load, load_tables, read_table, write_snapshot

RUN_TIME = _dt.datetime(2026, 12, 31, 0, 0, 0)

COLLECTED = ["id", "place_id", "name", "address", "lat", "lng", "phone", "website", "rating", "rating_count",
             "types", "primary_type", "search_query", "raw_json"]


def _collect(spark: SparkSession, data_dir: str) -> dict:
    m, log, resp, b = (load(spark, data_dir, n) for n in ("metro_areas", "search_log", "search_responses", "businesses"))
    return ops.collect(m, log, resp, b, RUN_TIME)


def search_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered list of every search to run."""
    return ops.search_plan(load(spark, data_dir, "metro_areas"))


def pending_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned searches that the log does not mark finished."""
    plan = ops.search_plan(load(spark, data_dir, "metro_areas"))
    return ops.pending_searches(plan, load(spark, data_dir, "search_log")).select("search_seq", "query", "included_type")


def read_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per place element of each search's kept pages."""
    return ops.read_search_pages(load(spark, data_dir, "search_responses"))


def parse_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place records flattened to listing columns."""
    return ops.parse_places(ops.read_search_pages(load(spark, data_dir, "search_responses"))).drop("raw_json")


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing table after insert-if-absent, flagging the inserted rows."""
    c = _collect(spark, data_dir)
    stored = load(spark, data_dir, "businesses").select(
        "id", "place_id", "name", "search_query", "phone", "website", F.lit(False).alias("winner"))
    new = c["inserted"].select("id", "place_id", "name", "search_query", "phone", "website",
                               F.lit(True).alias("winner"))
    return stored.unionByName(new)


def append_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """New log rows of this collect run, stored after its listings."""
    tables = [load(spark, data_dir, name) for name in ("metro_areas", "search_log", "search_responses", "businesses")]
    done = run_collect(spark, *tables, fresh_path(spark, "businesses-logged"), fresh_path(spark, "search-log"))
    return done["log_rows"].drop("search_seq")


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and duplicate places per search run, with a total row."""
    c = _collect(spark, data_dir)
    per = c["ran"].select("search_seq", "query").join(c["results"], "search_seq", "left").select(
        "search_seq", "query", F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
        F.coalesce("duplicates", F.lit(0)).cast("long").alias("duplicates"))
    total = per.agg(F.lit(None).cast("long").alias("search_seq"), F.lit("TOTAL").alias("query"),
                    F.coalesce(F.sum("inserted"), F.lit(0)).cast("long").alias("inserted"),
                    F.coalesce(F.sum("duplicates"), F.lit(0)).cast("long").alias("duplicates"))
    return per.unionByName(total)


def run_collect(spark: SparkSession, metro_areas: DataFrame, search_log: DataFrame, search_responses: DataFrame,
                businesses: DataFrame, listings_path: str, log_path: str | None) -> dict:
    """Add the new listings at ``listings_path``, then (unless ``log_path`` is None, a stop) write the log snapshot."""
    c = ops.collect(metro_areas, search_log, search_responses, businesses, RUN_TIME)
    append_rows(c["inserted"], listings_path)
    if log_path is not None:
        log = search_log.unionByName(c["log_rows"].drop("search_seq"))
        write_snapshot(log, log_path)
    return c


def collect_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect job: insert listings of unfinished searches, then log the searches run.

    Returns the inserted listings as read back from storage.
    """
    m, log, resp, b = (load(spark, data_dir, n) for n in ("metro_areas", "search_log", "search_responses", "businesses"))
    listings_path, log_path = fresh_path(spark, "businesses-collect"), fresh_path(spark, "search-log-collect")
    run_collect(spark, m, log, resp, b, listings_path, log_path)
    return read_table(spark, listings_path, "businesses").select(*COLLECTED)


def collect_split_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect job for split searches: store the listings that no wider search showed, and return them."""
    searches, responses, b = load_tables(spark, data_dir, "split_searches", "split_responses", "businesses")
    path = fresh_path(spark, "businesses-split")
    append_rows(ops.ingest(b, splits.split_places(searches, responses), RUN_TIME)["inserted"], path)
    return read_table(spark, path, "businesses").select(*COLLECTED)


def search_split_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places and new places per split search, to tell whether to split one level deeper."""
    return splits.split_yield(*load_tables(spark, data_dir, "split_searches", "split_responses", "search_responses",
                                           "businesses"))


def search_fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next result page to request of every incomplete search, logged ones included."""
    metro_areas, log, responses = load_tables(spark, data_dir, "metro_areas", "search_log", "search_responses")
    return landed.search_fetch_gaps(ops.search_plan(metro_areas), log, responses)


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored contact details that newer search results contradict."""
    return changes.listing_changes(*load_tables(spark, data_dir, "businesses", "search_responses"))


def quarantine_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the landed rows that no job can use, one folder per table, and count all rows by outcome."""
    metro_areas, *tables = load_tables(
        spark, data_dir, "metro_areas", "search_responses", "split_searches", "split_responses", "route_requests",
        "route_responses", "businesses", "site_pages")
    judged = landed.judge_landed_rows(ops.search_plan(metro_areas), *tables)
    path = fresh_path(spark, "quarantine")
    for source, rows in judged.items():
        write_snapshot(rows.filter("outcome <> 'usable'"), f"{path}/{source}")
    return landed.count_outcomes(judged)


def collect_listings_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect stopped after writing listings but before the log, then run again, then once more.

    Returns the whole listing table afterwards (collected columns).
    """
    m, log, resp, b = (load(spark, data_dir, n) for n in ("metro_areas", "search_log", "search_responses", "businesses"))
    first = fresh_path(spark, "businesses-collect-stopped")
    run_collect(spark, m, log, resp, b, first, None)
    b1 = b.unionByName(read_table(spark, first, "businesses"))
    second, log2 = fresh_path(spark, "businesses-collect-resumed"), fresh_path(spark, "search-log-resumed")
    run_collect(spark, m, log, resp, b1, second, log2)
    b2, l2 = b1.unionByName(read_table(spark, second, "businesses")), read_table(spark, log2, "search_log")
    third, log3 = fresh_path(spark, "businesses-collect-again"), fresh_path(spark, "search-log-again")
    run_collect(spark, m, l2, resp, b2, third, log3)
    return b2.unionByName(read_table(spark, third, "businesses")).select(
        "id", "place_id", "name", "address", "phone", "website", "search_query", "raw_json")


def capped_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged searches that hit the result cap, to be split into narrower searches."""
    log = load(spark, data_dir, "search_log").withColumn("included_type", ops.search_type_key(F.col("included_type")))
    return log.groupBy("query", "included_type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("result_count").alias("max_results"),
        F.max("searched_at").alias("last_searched_at"),
        F.max(F.coalesce(F.col("capped"), F.lit(False)).cast("int")).alias("_c"),
    ).filter(F.col("_c") == 1).drop("_c")


def search_split_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four narrower follow-up searches covering each capped search's circle."""
    plan = ops.search_plan(load(spark, data_dir, "metro_areas"))
    return ops.search_split_plan(load(spark, data_dir, "search_log"), plan)


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the stored listing and organization snapshots and of their last-added column."""
    b = load(spark, data_dir, "businesses")
    o = load(spark, data_dir, "organizations")
    return b.agg(F.lit("businesses").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                 F.count("business_category").alias("with_last_column")).unionByName(
        o.agg(F.lit("organizations").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
              F.count("distinct_location_count").alias("with_last_column")))


# Reference SQL (DuckDB, tables as views under their names).
CAPPED_SEARCHES_SQL = """
SELECT query, nullif(included_type, '') AS included_type, count(*) AS runs, max(result_count) AS max_results,
  max(searched_at) AS last_searched_at
FROM search_log GROUP BY query, nullif(included_type, '') HAVING bool_or(coalesce(capped, false))
"""

LOAD_TABLE_SQL = """
SELECT 'businesses' AS table_name, count(*) AS row_count, count(business_category) AS with_last_column FROM businesses
UNION ALL
SELECT 'organizations', count(*), count(distinct_location_count) FROM organizations
"""
