"""Headed CSV files of leads and organizations, and reading them back in order.

A data set is written from a globally sorted frame, so part files follow the
order.  The header is a row sorted before all data, so it is the first line
of the first part only.  Reading back uses ``multiLine`` (quoted newlines
survive, and each file is read whole by one task); the file's part number
and counter and the row's place inside its file give the line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.functions.labels import category_label, list_json
from leadforge.session import fresh_path

LEAD_HEADERS = [
    "Tier", "Name", "Category", "Phone", "Email", "Website", "Address",
    "Drive Time (min)", "Drive Zone", "Distinct Locations", "Org Name",
    "Rating", "Reviews", "Description", "Multi-Location Signals",
]
LEAD_FIELDS = [
    "tier", "name", "category", "phone", "email", "website", "address", "drive_time", "drive_zone",
    "distinct_locations", "org_name", "rating", "reviews", "description", "signals",
]
ORG_HEADERS = ["Org Name", "Domain", "Distinct Locations", "Total Entries", "Category", "Addresses"]
ORG_FIELDS = ["org_name", "domain", "distinct_locations", "total_entries", "category", "addresses"]

WRITE_OPTIONS = {
    "header": "false", "quote": '"', "escape": '"', "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    "header": "false", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def _blank(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _number_text(c: Column) -> Column:
    """Shortest decimal text; NULL and zero print blank."""
    return F.when(c.isNull() | (c == 0), F.lit("")).otherwise(c.cast("string"))


def lead_rows(leads: DataFrame) -> DataFrame:
    """Fifteen-column display form of tiered leads, keeping ``id`` and any ``rank``."""
    extra = [c for c in ("rank", "group_rank") if c in leads.columns]
    return leads.select(
        "id", *extra,
        F.col("tier"),
        F.col("name"),
        category_label(F.col("business_category")).alias("category"),
        _blank(F.col("phone")).alias("phone"),
        _blank(F.col("email")).alias("email"),
        _blank(F.col("website")).alias("website"),
        _blank(F.col("address")).alias("address"),
        _number_text(F.col("drive_time_minutes")).alias("drive_time"),
        _blank(F.col("drive_zone")).alias("drive_zone"),
        F.col("locs").cast("string").alias("distinct_locations"),
        _blank(F.col("org_name")).alias("org_name"),
        _number_text(F.col("rating")).alias("rating"),
        _number_text(F.col("rating_count")).alias("reviews"),
        _blank(F.col("description")).alias("description"),
        F.coalesce(list_json(F.col("multi_location_signals")), F.lit("")).alias("signals"),
    )


def write_ordered_csv(rows: DataFrame, order_col: str, fields: list[str], headers: list[str], path: str,
                      in_order: bool = False) -> None:
    """Write ``fields`` of ``rows`` in ``order_col`` order under one header line.

    Rows that are ``in_order`` already, over their partitions and within them, are written without a
    sort; the header then has a part of its own before them.
    """
    spark = rows.sparkSession
    header = spark.createDataFrame([tuple(headers)], fields).withColumn(order_col, F.lit(0).cast("long"))
    data = rows.select(*[F.col(f).cast("string") for f in fields], F.col(order_col).cast("long"))
    out = header.coalesce(1).unionByName(data)
    out = (out if in_order else out.orderBy(F.col(order_col))).drop(order_col)
    out.write.options(**WRITE_OPTIONS).csv(path)


def read_back_csv(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """Rows of a written data set with ``line_no``, the 1-based data-line position."""
    raw = spark.read.options(**READ_OPTIONS).csv(path).toDF(*fields)
    raw = raw.select(
        *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in fields],
        F.regexp_replace("_metadata.file_name", r"^part-(\d+)-.*-c(\d+)\..*$", "$1-$2").alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    files = raw.groupBy("_part").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    sizes = sorted(((r["_part"], r["_first"], r["_n"]) for r in files.collect()),
                   key=lambda x: [int(number) for number in x[0].split("-")])
    offsets, running = [], 0
    for part, first, n in sizes:
        offsets.append((part, first, running))
        running += n
    starts = spark.createDataFrame(offsets, "_part string, _first long, _offset long")
    numbered = raw.join(F.broadcast(starts), "_part").withColumn(
        "line_no", F.col("_offset") + F.col("_pos") - F.col("_first"))
    return numbered.filter(F.col("line_no") >= 1).select("line_no", *fields)


def write_ranked_csv(lead_rows_ranked: DataFrame, spark: SparkSession, path: str | None = None,
                     in_order: bool = False) -> str:
    """Write all leads in rank order as the headed lead CSV; returns the folder.

    Leads straight from ``ranked_leads`` are ``in_order``.
    """
    path = path or fresh_path(spark, "leads-ranked")
    write_ordered_csv(lead_rows_ranked, "rank", LEAD_FIELDS, LEAD_HEADERS, path, in_order)
    return path


def write_prospects_csv(prospects: DataFrame, spark: SparkSession, path: str | None = None) -> str:
    """Write the call list in its rank order in the lead layout; returns the folder."""
    path = path or fresh_path(spark, "top-prospects")
    write_ordered_csv(lead_rows(prospects), "rank", LEAD_FIELDS, LEAD_HEADERS, path)
    return path


def write_organizations_csv(rollup: DataFrame, spark: SparkSession, path: str | None = None) -> str:
    """Write the organization rollup as six labelled columns; returns the folder."""
    path = path or fresh_path(spark, "organizations")
    rows = rollup.select(
        "rank", F.col("org_name"), _blank(F.col("domain")).alias("domain"),
        F.col("distinct_locations").cast("string").alias("distinct_locations"),
        F.col("total_entries").cast("string").alias("total_entries"),
        F.col("category"), _blank(F.col("addresses")).alias("addresses"),
    )
    write_ordered_csv(rows, "rank", ORG_FIELDS, ORG_HEADERS, path)
    return path
