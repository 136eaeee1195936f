"""Reports over leads and organizations, and data-quality audits.

Every numbered report uses the distributed ``global_row_number``, also the
per-value counts: stored categories are free text from earlier runs, so
their number has no bound that would justify a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions.keys import phone_key, provider_pattern, with_address_key
from leadforge.functions.labels import category_label
from leadforge.operators.skew import DEFAULT_HOT_ROWS, lookup_join
from leadforge.operators.rank import rank_order
from leadforge.ordering import global_row_number
from leadforge.profile import DEFAULT_PROFILE, Profile

SUSPECT_CATEGORIES = ("cosmetic_spa", "beauty_salon", "hotel", "institutional")
PLACEHOLDER_FRAGMENTS = ("example", "user@domain", "xx@", "@wixpress")
OFF_CATEGORY_WORDS = ("spa", "salon", "hotel", "gym")


def lead_report(ranked: DataFrame) -> DataFrame:
    """All leads in rank order with numeric drive time, rating and reviews (zeros kept)."""
    return ranked.select(
        "rank", "id", "tier", "name", category_label(F.col("business_category")).alias("category"),
        F.col("drive_time_minutes").alias("drive_time"), "rating", F.col("rating_count").alias("reviews"),
        F.col("locs").alias("distinct_locations"))


def lead_report_ab(tiered: DataFrame) -> DataFrame:
    """Tier A and B leads only, numbered from 1 in lead order, without dedup or drive limit."""
    ab = tiered.filter(F.col("tier").isin("A", "B")).select(
        "id", "tier", "name", "business_category", "drive_time_minutes", "rating", "rating_count", "locs", "dscore",
        "has_email", "rating0", "reviews0")
    return lead_report(global_row_number(ab, rank_order(), "rank"))


def multi_location_report(organizations: DataFrame) -> DataFrame:
    """Organizations with two or more listings or buildings, most buildings first; memberless ones too."""
    multi = organizations.filter((F.col("location_count") >= 2) | (F.col("distinct_location_count") >= 2))
    ranked = global_row_number(multi, [F.col("distinct_location_count").desc_nulls_last(),
                                       F.col("location_count").desc_nulls_last(), F.col("id").asc()])
    return ranked.select("rank", "id", "name", "website_domain", "distinct_location_count", "location_count")


def organization_rollup(businesses: DataFrame, organizations: DataFrame, profile: Profile = DEFAULT_PROFILE,
                        hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Multi-location organizations with members: first category and distinct raw addresses.

    Addresses are ordered by the smallest member id carrying each and joined
    by a bare comma; the list is the report's content, so it grows with the
    organization by nature.  Addresses are made distinct per organization
    before the list is built, so a chain's row count never reaches one task,
    only its number of distinct address strings.
    """
    multi = organizations.filter((F.col("location_count") >= 2) | (F.col("distinct_location_count") >= 2))
    members = lookup_join(
        businesses.select(F.col("organization_id").alias("oid"), "id", "address", "business_category"),
        multi.select(F.col("id").alias("oid"), F.col("location_count").alias("_w")), "oid", "_w", "left_semi",
        hot_rows)
    cats = members.filter(F.col("business_category").isNotNull()).groupBy("oid").agg(
        F.min(F.struct("id", "business_category")).getField("business_category").alias("first_category"))
    addrs = members.filter(F.col("address").isNotNull()).groupBy("oid", "address").agg(F.min("id").alias("first_id")) \
        .groupBy("oid").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("first_id", "address"))),
                                                     lambda s: s["address"]), ",").alias("addresses"))
    has_members = members.select("oid").distinct()
    rolled = multi.join(has_members, multi["id"] == has_members["oid"], "left_semi") \
        .join(cats, multi["id"] == cats["oid"], "left").drop("oid") \
        .join(addrs, multi["id"] == addrs["oid"], "left").drop("oid")
    ranked = global_row_number(rolled, [F.col("distinct_location_count").desc_nulls_last(),
                                        F.col("location_count").desc_nulls_last(), F.col("id").asc()])
    return ranked.select(
        "rank", "id", F.col("name").alias("org_name"), F.col("website_domain").alias("domain"),
        F.coalesce("distinct_location_count", F.lit(1)).cast("long").alias("distinct_locations"),
        F.coalesce("location_count", F.lit(1)).cast("long").alias("total_entries"),
        category_label(F.col("first_category"), profile).alias("category"),
        F.coalesce("addresses", F.lit("")).alias("addresses"),
    )


def expansion_targets(tiered: DataFrame, nearest_minutes: float = 10.0, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Organizations with several buildings that serve the region but have none close to the origin.

    ``tiered`` are scored leads.  An organization's nearest member is between ``nearest_minutes`` and
    the drive limit away, and one member at least is of tier A or B.  Members are reduced to
    buildings first, so a large chain is not gathered in one task.

    Columns: id, name, buildings, buildings_in_reach, nearest_minutes.
    """
    members = with_address_key(tiered.filter(F.col("org_name").isNotNull()).select(
        F.col("organization_id").alias("id"), F.col("org_name").alias("name"), "address", "drive_time_minutes",
        F.col("tier").isin("A", "B").alias("fits")), profile=profile)
    buildings = members.groupBy("id", "name", "address_key").agg(
        F.min("drive_time_minutes").alias("minutes"), F.max("fits").alias("fits"))
    per_org = buildings.groupBy("id", "name").agg(
        F.count(F.lit(1)).alias("buildings"),
        F.count_if(F.col("minutes") <= profile.max_drive_minutes).alias("buildings_in_reach"),
        F.min("minutes").alias("nearest_minutes"), F.max("fits").alias("fits"))
    near = F.col("nearest_minutes").between(nearest_minutes, profile.max_drive_minutes)
    return per_org.filter((F.col("buildings") >= 2) & near & F.col("fits")).drop("fits")


def count_by(df: DataFrame, column: str, count_name: str = "listings") -> DataFrame:
    """Rows per non-NULL value, largest first, ties by value; 1-based rank."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return global_row_number(counts, [F.col(count_name).desc(), F.col(column).asc()])


def listing_stats(businesses: DataFrame, organizations: DataFrame) -> DataFrame:
    """One row: listings, listings with a drive time, organizations with more than one listing."""
    # Both tables feed one global aggregate, each row tagged by its source,
    # so the single output row exists even when both tables are empty.
    b = businesses.select(F.lit(True).alias("_listing"), F.col("drive_time_minutes").isNotNull().alias("_timed"),
                          F.lit(False).alias("_multi"))
    o = organizations.select(F.lit(False).alias("_listing"), F.lit(False).alias("_timed"),
                             F.coalesce(F.col("location_count") > 1, F.lit(False)).alias("_multi"))
    return b.unionByName(o).agg(
        F.count_if("_listing").cast("long").alias("total"),
        F.count_if("_timed").cast("long").alias("with_drive_time"),
        F.count_if("_multi").cast("long").alias("multi_location_orgs"))


def tier_summary(tiered: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Zero-filled lead counts for tiers A to D; flags an implausible tier A count."""
    counts = tiered.agg(*[F.count_if(F.col("tier") == t).alias(t) for t in "ABCD"])
    rows = counts.select(F.explode(F.array(*[F.struct(F.lit(t).alias("tier"), F.col(t).cast("long").alias("leads"))
                                             for t in "ABCD"])).alias("r")).select("r.*")
    warn = (F.col("tier") == "A") & ((F.col("leads") < profile.tier_a_warn_low) | (F.col("leads") > profile.tier_a_warn_high))
    return rows.withColumn("warning", warn)


def audit_emails(businesses: DataFrame) -> DataFrame:
    """Emails shared by more than two listings, and placeholder-looking emails."""
    e = F.col("email")
    shared = businesses.filter(e.isNotNull() & (e != "")).groupBy("email").agg(F.count(F.lit(1)).alias("listings")) \
        .filter(F.col("listings") > 2).select(F.lit("shared").alias("kind"), "email", F.lit(None).cast("long").alias("id"),
                                              "listings")
    cond = F.lit(False)
    for frag in PLACEHOLDER_FRAGMENTS:
        cond = cond | e.ilike(f"%{frag}%")
    placeholder = businesses.filter(cond).select(F.lit("placeholder").alias("kind"), "email", "id",
                                                 F.lit(1).cast("long").alias("listings"))
    return shared.unionByName(placeholder)


def audit_categories(businesses: DataFrame) -> DataFrame:
    """Listings in suspect categories, and listings whose name mentions oral surgery."""
    suspect = businesses.filter(F.col("business_category").isin(*SUSPECT_CATEGORIES)).select(
        F.lit("suspect_category").alias("kind"), "id", "name", "business_category")
    oral = businesses.filter(F.col("name").ilike("%oral surg%")).select(
        F.lit("oral_surgery_name").alias("kind"), "id", "name", "business_category")
    return suspect.unionByName(oral)


def audit_org_names(organizations: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Organizations named like a person rather than a practice."""
    return organizations.filter(F.col("name").rlike(provider_pattern(profile))).select("id", "name", "location_count")


def audit_listing_orgs(businesses: DataFrame, organizations: DataFrame, fragment: str = "dental",
                       hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """The organization of every listing whose name contains ``fragment`` (ignoring ASCII case)."""
    hits = businesses.filter(F.col("name").ilike(f"%{fragment}%")).select("id", "name", "organization_id")
    orgs = organizations.select(F.col("id").alias("organization_id"), F.col("name").alias("org_name"),
                                F.col("location_count").alias("_w"))
    return lookup_join(hits, orgs, "organization_id", "_w", "left", hot_rows).select(
        "id", "name", "organization_id", "org_name")


def audit_prospects(prospects: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Checks on the call list: repeated phones, off-category words and drives over the limit.

    Columns: check, id, name, detail.  An empty result is a clean list.
    """
    keyed = prospects.withColumn("_phone", phone_key(F.col("phone")))
    repeated = keyed.filter(F.col("_phone") != "").groupBy("_phone").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    rep_rows = keyed.join(repeated, "_phone").select(
        F.lit("repeated_phone").alias("check"), "id", "name", F.concat(F.lit("phone "), F.col("phone")).alias("detail"))
    text = F.lower(F.concat_ws(" ", F.col("name"), category_label(F.col("business_category"), profile)))
    off = F.lit(False)
    for word in OFF_CATEGORY_WORDS:
        off = off | text.rlike(rf"\b{word}s?\b")
    off = off & ~(text.contains("med spa") & ~text.rlike(r"\b(salon|hotel|gym)"))
    off_rows = prospects.filter(off).select(F.lit("off_category").alias("check"), "id", "name",
                                            category_label(F.col("business_category"), profile).alias("detail"))
    far_rows = prospects.filter(F.col("drive_time_minutes") > profile.max_drive_minutes).select(
        F.lit("far_drive").alias("check"), "id", "name",
        F.concat(F.col("drive_time_minutes").cast("string"), F.lit(" min")).alias("detail"))
    return rep_rows.unionByName(off_rows).unionByName(far_rows)
