"""Business category by a prioritized rule chain, and junk-email cleaning."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.functions.keys import domain_key
from leadforge.profile import DEFAULT_PROFILE, Profile


def _any_contains(text: Column, needles) -> Column:
    out = F.lit(False)
    for n in needles:
        out = out | text.contains(n)
    return out


def _first_match(text: Column, pairs) -> Column:
    expr = None
    for needle, value in pairs:
        cond = text.contains(needle)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def _map_lookup(key: Column, mapping: dict) -> Column:
    expr = None
    for k, v in mapping.items():
        cond = key == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr


def category_expr(name_l: Column, keyword_category: Column, website: Column, primary_type: Column,
                  profile: Profile = DEFAULT_PROFILE) -> Column:
    """Category of one listing from its lower-cased name and the category of its first query keyword.

    1. A website on a hospital-system domain.
    2. A veto primary type, unless the name sounds medical.
    3. The first query keyword, corrected by the name (oral surgery, eye care,
       physical therapy) and overridden by institutional names.
    4. The primary type's category, else ``medical_clinic``.
    """
    ptype = F.coalesce(primary_type, F.lit(""))
    domain = domain_key(website)

    is_hospital = F.coalesce(domain.isin(list(profile.hospital_domains)), F.lit(False))
    vetoed = ptype.isin(list(profile.veto_types)) & ~_any_contains(name_l, profile.medical_name_keywords)
    veto_category = F.coalesce(_map_lookup(ptype, profile.primary_type_categories), F.lit("cosmetic_spa"))

    corrected = (
        F.when(name_l.rlike(r"(?U)oral surg|maxillofacial"), F.lit("oral_surgery"))
        .when((keyword_category == "medical_clinic") & name_l.rlike(r"(?U)\beye\b|vision|optical|ophthalm"),
              F.lit("optometry"))
        .when((keyword_category == "medical_clinic") & name_l.rlike(r"(?U)physical therapy|physiotherapy"),
              F.lit("physical_therapy"))
        .otherwise(keyword_category)
    )
    phrases = "|".join(rf"\b{re.escape(p)}\b" for p in profile.institutional_phrases)
    exempt = "|".join(re.escape(w) for w in profile.institutional_exempt)
    institutional = name_l.rlike(f"(?U){phrases}") & ~name_l.rlike(f"(?U){exempt}")
    fallback = F.coalesce(_map_lookup(ptype, profile.primary_type_categories), F.lit("medical_clinic"))

    return (
        F.when(is_hospital, F.lit("hospital_system"))
        .when(vetoed, veto_category)
        .when(keyword_category.isNotNull() & institutional, F.lit("institutional"))
        .when(keyword_category.isNotNull(), corrected)
        .otherwise(fallback)
    )


def classify_businesses(businesses: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Replace ``business_category`` of every listing by the rule chain's answer.

    What several rules read is a column of its own first, so it is computed once per listing.
    """
    lowered = businesses.withColumns({f"_{name}": F.lower(F.coalesce(name, F.lit(""))) for name in ("name", "search_query")})
    staged = lowered.withColumn("_keyword", _first_match(F.col("_search_query"), profile.query_keywords))
    category = category_expr(F.col("_name"), F.col("_keyword"), F.col("website"), F.col("primary_type"), profile)
    return staged.withColumn("business_category", category).drop("_name", "_search_query", "_keyword")


def junk_email_condition(email: Column, profile: Profile = DEFAULT_PROFILE) -> Column:
    """True when the lower-cased email is a placeholder, platform or asset address."""
    e = F.lower(email)
    cond = F.lit(False)
    for s in profile.junk_email_contains:
        cond = cond | e.contains(s)
    for s in profile.junk_email_prefixes:
        cond = cond | e.startswith(s)
    for s in profile.junk_email_suffixes:
        cond = cond | e.endswith(s)
    return F.coalesce(cond, F.lit(False))


def clean_junk_emails(businesses: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Set junk emails to NULL; others, '' and NULL included, keep their exact value.

    Adds ``cleaned``, true only where a value was removed.
    """
    junk = junk_email_condition(F.col("email"), profile)
    return (
        businesses.withColumn("cleaned", junk)
        .withColumn("email", F.when(F.col("cleaned"), F.lit(None).cast("string")).otherwise(F.col("email")))
    )
