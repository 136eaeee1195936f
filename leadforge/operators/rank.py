"""Leads: listings joined to organizations, tiered, ranked and deduplicated.

The call list keeps one representative per organization and one per phone.
Both reductions are aggregates (``max``/``min`` of an ordering struct), so
they combine map-side and a chain that owns a large share of all listings
never lands in a single task as a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.functions.geo import drive_score
from leadforge.functions.keys import phone_key, provider_flag
from leadforge.functions.labels import category_fit
from leadforge.operators.skew import DEFAULT_HOT_ROWS, lookup_join
from leadforge.ordering import global_row_number
from leadforge.profile import DEFAULT_PROFILE, Profile


def leads_with_orgs(businesses: DataFrame, organizations: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every listing with its organization's name and counts (left join on id).

    Organization ids are unique, so no listing is dropped or repeated.  One
    chain's organization can own a large share of all listings, so the
    stored ``location_count`` routes its rows to a broadcast of the few
    large organizations and all others to a shuffle join.
    """
    orgs = organizations.select(
        F.col("id").alias("organization_id"),
        F.col("name").alias("org_name"),
        F.col("website_domain"),
        F.col("location_count"),
        F.col("distinct_location_count"),
        F.col("location_count").alias("_w"),
    )
    joined = lookup_join(businesses, orgs, "organization_id", "_w", "left", hot_rows)
    return joined.select(*businesses.columns, "org_name", "website_domain", "location_count",
                         "distinct_location_count")


def _locs(distinct_location_count: Column) -> Column:
    return F.coalesce(F.nullif(distinct_location_count, F.lit(0)), F.lit(1)).cast("long")


def tier_expr(fit: Column, locs: Column, minutes: Column, has_signals: Column, rating: Column,
              reviews: Column) -> Column:
    """First matching rule wins; a NULL drive time fails every comparison."""
    good = fit.isin(1, 2)
    return (
        F.when((fit == 0) | F.coalesce(minutes < 10, F.lit(False)), F.lit("D"))
        .when(good & (locs >= 2) & F.coalesce(minutes >= 10, F.lit(False)), F.lit("A"))
        .when(good & (has_signals | (locs >= 2)), F.lit("B"))
        .when(good & F.coalesce(minutes >= 10, F.lit(False)) & (rating >= 4.0) & (reviews >= 50), F.lit("B"))
        .when((fit == 3) & (locs >= 2) & F.coalesce(minutes >= 10, F.lit(False)), F.lit("B"))
        .otherwise(F.lit("C"))
    )


def score_tiers(leads: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Add ``locs``, the ranking inputs and ``tier`` to joined leads."""
    out = (
        leads
        .withColumn("locs", _locs(F.col("distinct_location_count")))
        .withColumn("rating0", F.coalesce(F.col("rating"), F.lit(0.0)))
        .withColumn("reviews0", F.coalesce(F.col("rating_count"), F.lit(0)).cast("long"))
        .withColumn("dscore", drive_score(F.col("drive_time_minutes")))
        .withColumn("has_email", F.coalesce(F.nullif(F.col("email"), F.lit("")).isNotNull(), F.lit(False)))
        .withColumn("has_signals", F.coalesce(F.size("multi_location_signals"), F.lit(0)) > 0)
    )
    return out.withColumn(
        "tier",
        tier_expr(category_fit(F.col("business_category"), profile), F.col("locs"), F.col("drive_time_minutes"),
                  F.col("has_signals"), F.col("rating0"), F.col("reviews0")),
    )


def rank_order() -> list[Column]:
    """Six-key lead order; ``id`` settles ties."""
    return [
        F.col("tier").asc(), F.col("locs").desc(), F.col("dscore").desc(), F.col("has_email").desc(),
        F.col("rating0").desc(), F.col("reviews0").desc(), F.col("id").asc(),
    ]


# Listing columns that scoring, the call list and the lead reports read.  Ranking
# materializes its input, so the raw place record, coordinates and other
# columns no lead consumer reads are left out before it.
LEAD_COLUMNS = [
    "id", "name", "address", "phone", "website", "email", "description", "rating", "rating_count",
    "drive_time_minutes", "drive_zone", "organization_id", "multi_location_signals", "business_category",
]


# Of these, what choosing and deduplicating the call list reads, besides the scores.
CALL_COLUMNS = ["id", "name", "phone", "organization_id", "drive_time_minutes"]
CALL_TIERS = ("A", "B")
SCORES = ["tier", "locs", "dscore", "has_email", "rating0", "reviews0"]


def tiered_leads(businesses: DataFrame, organizations: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """All leads with organization, scores and tier, in no order."""
    return score_tiers(leads_with_orgs(businesses.select(*LEAD_COLUMNS), organizations), profile)


def ranked_leads(businesses: DataFrame, organizations: DataFrame, profile: Profile = DEFAULT_PROFILE,
                 columns: list[str] | None = None, tiers: tuple[str, ...] | None = None) -> DataFrame:
    """All leads with tier and a 1-based ``rank`` over the whole table.

    Only ``columns`` and the scores go through the sort (all lead columns if None).  With ``tiers``,
    which must be the best ones, other leads are left out; the ranks are the same, as the tier comes
    first in the order.
    """
    leads = tiered_leads(businesses, organizations, profile)
    if tiers is not None:
        leads = leads.filter(F.col("tier").isin(*tiers))
    return global_row_number(leads if columns is None else leads.select(*columns, *SCORES), rank_order(), "rank")


def eligible_prospects(ranked: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Tier A or B with an unknown drive time or one within the limit."""
    d = F.col("drive_time_minutes")
    return ranked.filter(F.col("tier").isin(*CALL_TIERS) & (d.isNull() | (d <= profile.max_drive_minutes)))


def group_key() -> Column:
    """Organization of a lead; an unlinked listing is a group of its own."""
    return F.when(F.col("organization_id").isNotNull(), F.concat(F.lit("org:"), F.col("organization_id").cast("string"))) \
        .otherwise(F.concat(F.lit("id:"), F.col("id").cast("string")))


def pick_representative(eligible: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Best eligible lead per group and the group's best rank.

    Greater wins on (not a person, has email, drive score, rating, reviews);
    remaining ties go to the better rank.  ``group_rank`` is the best rank
    among the group's eligible rows, which need not be the representative's.
    """
    scored = eligible.withColumn("group_key", group_key()).withColumn(
        "_score",
        F.struct(
            (~provider_flag(F.col("name"), profile)).alias("practice"),
            F.col("has_email"), F.col("dscore"), F.col("rating0"), F.col("reviews0"),
            (-F.col("rank")).alias("neg_rank"), F.col("id"),
        ),
    )
    return scored.groupBy("group_key").agg(
        F.max("_score").getField("id").alias("representative_id"),
        F.min("rank").alias("group_rank"),
    )


def dedup_by_phone(representatives: DataFrame, leads: DataFrame) -> DataFrame:
    """First representative per phone key in group order; rows without a phone all stay."""
    phones = representatives.join(
        leads.select(F.col("id").alias("representative_id"), phone_key(F.col("phone")).alias("phone_key")),
        "representative_id",
    )
    keyed = phones.filter(F.col("phone_key").isNotNull())
    winners = keyed.groupBy("phone_key").agg(F.min(F.struct("group_rank", "representative_id")).alias("w")) \
        .select(F.col("w.representative_id").alias("representative_id"), F.col("w.group_rank").alias("group_rank"),
                "phone_key")
    unkeyed = phones.filter(F.col("phone_key").isNull()).select("representative_id", "group_rank", "phone_key")
    return winners.unionByName(unkeyed)


def top_prospects(ranked: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The call list: eligible leads, one per organization and per phone, re-ranked.

    Survivors are ordered by their own rank keys, ties by group order;
    ``rank`` is 1-based.  Returns the lead columns plus ``group_rank``.
    """
    reps = pick_representative(eligible_prospects(ranked, profile), profile)
    kept = dedup_by_phone(reps, ranked).select(F.col("representative_id").alias("id"), "group_rank")
    survivors = ranked.drop("rank").join(kept, "id")
    order = [
        F.col("tier").asc(), F.col("locs").desc(), F.col("dscore").desc(), F.col("has_email").desc(),
        F.col("rating0").desc(), F.col("reviews0").desc(), F.col("group_rank").asc(),
    ]
    return global_row_number(survivors, order, "rank")


def call_list(businesses: DataFrame, organizations: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """``top_prospects`` of all listings with all lead columns, which only the listings on it carry."""
    ranked = ranked_leads(businesses, organizations, profile, CALL_COLUMNS, CALL_TIERS)
    listed = top_prospects(ranked, profile).select("id", "rank", "group_rank")
    kept = businesses.select(*LEAD_COLUMNS).join(listed, "id")
    return score_tiers(leads_with_orgs(kept, organizations), profile)
