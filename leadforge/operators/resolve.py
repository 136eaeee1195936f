"""Organization resolution: domain groups, phone-plus-building merges, name groups.

Pass 1 makes one organization per website domain.  Pass 2 merges listings
that share a phone and a building into one organization; it is a single hop
over pass-1 state, not connected components, so it is expressed without a
loop:

* each acting group (two or more listings, not already all in one
  organization) has ``seq`` = its smallest listing id and a target = its
  earliest-created member organization, else a new organization;
* a listing's pass-2 organization is its group's target, else its pass-1 one;
* the last acting group (largest ``seq``) aimed at an organization names it,
  and the organization is recounted over the members it had at that moment:
  listings finally in it, plus listings that left it in a later group;
* untargeted organizations keep their pass-1 name and counts; emptied ones go.

Pass 3 groups two or more domain-less listings by normalized name into new
organizations that take those listings from wherever pass 2 put them.

Organization ids are ``4 * first member id + pass``, so creation order is
(pass, first member id) and ids are stable across re-runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.functions.geo import haversine_miles
from leadforge.functions.keys import with_listing_keys
from leadforge.operators.skew import DEFAULT_HOT_ROWS, by_shuffle, lookup_join
from leadforge.ordering import materialize
from leadforge.profile import DEFAULT_PROFILE, Profile

HOSPITAL_NOTE = "Hospital/health system"
SIGNALS_NOTE = "Multi-location via website signals"
NAME_NOTE = "Matched by name similarity"

ORG_COLUMNS = ["id", "name", "website_domain", "location_count", "notes", "distinct_location_count"]

# Listing columns that resolution reads.
KEY_INPUTS = ["id", "name", "address", "phone", "website", "lat", "lng", "multi_location_signals"]


def name_choice() -> Column:
    """Ordering struct for the organization name: practice names first, then longest, then earliest."""
    return F.struct((~F.col("is_provider")).alias("practice"), F.length("name").alias("len"),
                    (-F.col("id")).alias("neg_id"), F.col("name").alias("name"), F.col("id").alias("id"))


def keyed_listings(businesses: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Listing columns resolution needs, with the keys computed once."""
    base = businesses.select(
        *KEY_INPUTS[:-1], (F.coalesce(F.size("multi_location_signals"), F.lit(0)) > 0).alias("has_signals"))
    return with_listing_keys(base, profile)


def orgs_by_domain(keyed: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Pass 1: one organization per domain, singletons included.

    Columns: domain, org1 (id), name, name_id, location_count,
    distinct_location_count, notes, first_id.
    """
    groups = keyed.filter(F.col("domain").isNotNull()).groupBy("domain").agg(
        F.min("id").alias("first_id"),
        F.count(F.lit(1)).alias("location_count"),
        F.count_distinct("address_key").alias("distinct_location_count"),
        F.max(name_choice()).alias("_best"),
        F.max(F.col("has_signals").cast("int")).alias("_sig"),
    )
    hospital = F.when(F.col("domain").isin(list(profile.hospital_domains)), F.lit(HOSPITAL_NOTE))
    signals = F.when((F.col("location_count") == 1) & (F.col("_sig") == 1), F.lit(SIGNALS_NOTE))
    return groups.select(
        "domain",
        (F.col("first_id") * 4 + 1).alias("org1"),
        F.col("_best.name").alias("name"),
        F.col("_best.id").alias("name_id"),
        "location_count",
        "distinct_location_count",
        F.nullif(F.concat_ws("; ", hospital, signals), F.lit("")).alias("notes"),
        "first_id",
    )


def orgs_by_name(keyed: DataFrame) -> DataFrame:
    """Pass 3 groups: two or more domain-less listings sharing a name key ('' included)."""
    return keyed.filter(F.col("domain").isNull()).groupBy("name_key").agg(
        F.min("id").alias("first_id"),
        F.count(F.lit(1)).alias("location_count"),
        F.count_distinct("address_key").alias("distinct_location_count"),
        F.max(name_choice()).alias("_best"),
    ).filter(F.col("location_count") >= 2).select(
        "name_key",
        F.col("_best.name").alias("name"),
        "location_count",
        "distinct_location_count",
        F.lit(NAME_NOTE).alias("notes"),
        "first_id",
        (F.col("first_id") * 4 + 3).alias("org3"),
    )


def phone_address_groups(with_org1: DataFrame) -> DataFrame:
    """Acting pass-2 groups with their sequence, target and chosen name."""
    candidates = with_org1.filter(
        F.col("phone").isNotNull() & (F.col("phone") != "") & F.col("phone_key").isNotNull()
        & (F.col("address_key") != ""))
    groups = candidates.groupBy("phone_key", "address_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("id").alias("seq"),
        F.min("org1").alias("min_org"),
        F.max("org1").alias("max_org"),
        F.count("org1").alias("n_with_org"),
        F.max(name_choice()).alias("_best"),
    )
    together = (F.col("n_with_org") == F.col("n")) & (F.col("min_org") == F.col("max_org"))
    acting = groups.filter((F.col("n") >= 2) & ~together)
    return acting.select(
        "phone_key", "address_key", "seq", "n",
        F.coalesce(F.col("min_org"), F.col("seq") * 4 + 2).alias("target"),
        F.col("min_org").isNull().alias("is_new"),
        F.col("_best.name").alias("group_name"),
    )


def resolve(businesses: DataFrame, profile: Profile = DEFAULT_PROFILE,
            hot_rows: int = DEFAULT_HOT_ROWS) -> dict[str, DataFrame]:
    """Run the three passes.

    Returns ``links`` (id, org1, org2, org3, organization_id), ``pass1``,
    ``after_pass2`` and ``organizations`` (the final organization table).
    """
    keyed = materialize(keyed_listings(businesses, profile))
    # One row per domain; read by the lookup below, the organization table and callers.
    pass1 = materialize(orgs_by_domain(keyed, profile))
    callers = keyed.select("id", "name", "is_provider", "domain", "name_key", "phone", "phone_key", "address_key")
    with_org1 = lookup_join(callers, pass1.select("domain", "org1", F.col("location_count").alias("_w")),
                            "domain", "_w", "left", hot_rows).drop("_w")

    acting = materialize(phone_address_groups(with_org1))
    # A central phone at one building can gather a large share of all
    # listings, so big groups are attached by broadcast, the rest by shuffle.
    # The group's name and kind ride along, so the targets below come from
    # the materialized rows instead of recomputing the groups.
    with_org2 = lookup_join(
        with_org1,
        acting.select("phone_key", "address_key", F.col("seq").alias("grp_seq"), "target", "group_name", "is_new",
                      F.col("n").alias("_w")),
        ["phone_key", "address_key"], "_w", "left", hot_rows,
    ).drop("_w").withColumn("org2", F.coalesce(F.col("target"), F.col("org1")))
    with_org2 = materialize(with_org2.drop("name", "is_provider", "phone", "phone_key"))

    # A group's rows are exactly its members, so the row count is the sum of group sizes.
    targets = with_org2.filter(F.col("grp_seq").isNotNull()).groupBy("target").agg(
        F.max(F.struct(F.col("grp_seq").alias("seq"), "group_name", "is_new")).alias("_last"),
        F.count(F.lit(1)).alias("_w"))
    # A targeted organization's rows are its merged group rows plus, for an
    # existing one, its pass-1 members; that sum routes the lookups below.
    targets = materialize(targets.join(pass1.select(F.col("org1").alias("target"), F.col("location_count").alias("_pw")),
                           "target", "left").select(
        F.col("target"), F.col("_last.seq").alias("last_seq"), F.col("_last.group_name").alias("group_name"),
        F.col("_last.is_new").alias("is_new"), (F.col("_w") + F.coalesce(F.col("_pw"), F.lit(0))).alias("_w")))

    # Members of each targeted organization when its last group ran.
    stayed = with_org2.select(F.col("org2").alias("target"), "address_key").filter(F.col("target").isNotNull())
    left_later = lookup_join(
        with_org2.filter(F.col("org1").isNotNull() & (F.col("org1") != F.col("org2")))
        .select(F.col("org1").alias("target"), "address_key", "grp_seq"),
        targets.select("target", "last_seq", "_w"), "target", "_w", "inner", hot_rows,
    ).filter(F.col("grp_seq") > F.col("last_seq")).select("target", "address_key")
    members = lookup_join(stayed.unionByName(left_later), targets.select("target", "_w"), "target", "_w",
                          "left_semi", hot_rows)
    recount = members.groupBy("target").agg(F.count(F.lit(1)).alias("location_count"),
                                            F.count_distinct("address_key").alias("distinct_location_count"))

    survivors = with_org2.filter(F.col("org2").isNotNull()).select(F.col("org2").alias("id")).distinct()
    pass1_orgs = pass1.select(
        F.col("org1").alias("id"), "name", F.col("domain").alias("website_domain"),
        "location_count", "notes", "distinct_location_count")
    targeted = targets.join(recount, "target", "left").select(
        F.col("target").alias("id"), F.col("group_name"), F.col("is_new"),
        F.col("location_count").alias("new_location_count"),
        F.col("distinct_location_count").alias("new_distinct"))
    old = pass1_orgs.join(targeted.filter(~F.col("is_new")), "id", "left").select(
        "id", F.coalesce("group_name", "name").alias("name"), "website_domain",
        F.coalesce("new_location_count", "location_count").alias("location_count"), "notes",
        F.coalesce("new_distinct", "distinct_location_count").alias("distinct_location_count"),
    )
    new = targeted.filter(F.col("is_new")).select(
        "id", F.col("group_name").alias("name"), F.lit(None).cast("string").alias("website_domain"),
        F.col("new_location_count").alias("location_count"), F.lit(None).cast("string").alias("notes"),
        F.col("new_distinct").alias("distinct_location_count"),
    )
    after_pass2 = old.unionByName(new).join(survivors, "id", "left_semi")

    pass3 = orgs_by_name(keyed)
    links = lookup_join(
        with_org2.select("id", "name_key", "domain", "org1", "org2"),
        pass3.select("name_key", "org3", F.col("location_count").alias("_w")),
        "name_key", "_w", "left", hot_rows,
    ).withColumn("org3", F.when(F.col("domain").isNull(), F.col("org3"))).drop("_w") \
        .withColumn("organization_id", F.coalesce("org3", "org2"))
    pass3_orgs = pass3.select(
        F.col("org3").alias("id"), "name", F.lit(None).cast("string").alias("website_domain"),
        "location_count", "notes", "distinct_location_count")
    organizations = after_pass2.unionByName(pass3_orgs).select(*ORG_COLUMNS)
    return {
        "keyed": keyed,
        "pass1": pass1,
        "links": links.select("id", "org1", "org2", "org3", "organization_id"),
        "after_pass2": after_pass2.select(*ORG_COLUMNS),
        "organizations": organizations,
    }


def relink(businesses: DataFrame, links: DataFrame) -> DataFrame:
    """Listings with their resolved ``organization_id`` (one row per listing, joined on the unique id)."""
    return businesses.drop("organization_id").join(by_shuffle(links.select("id", "organization_id")), "id", "left") \
        .select(*businesses.columns)


def close_address_pairs(keyed: DataFrame, pass1: DataFrame | None = None,
                        profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Different buildings of one domain lying closer than the threshold; nothing is merged.

    Each building sits at its lowest-id listing.  Points are bucketed into 3-D
    grid cells one threshold wide on a sphere of the earth's radius (valid at
    the poles and the date line); a point is compared only with its own cell
    and the 26 around it, so no domain is paired all-against-all.

    The organization name comes from ``pass1`` when given; otherwise the
    name choice (a max) is taken per building in the same aggregate and
    maxed again per domain, so the listings are read once.
    """
    thr = profile.close_pair_miles
    r = profile.earth_radius_miles
    buildings = keyed.filter(F.col("domain").isNotNull()).groupBy("domain", "address_key").agg(
        F.min(F.struct("id", "lat", "lng")).alias("_p"), F.max(name_choice()).alias("_best"))
    if pass1 is None:
        names = buildings.groupBy("domain").agg(F.max("_best").getField("name").alias("org_name"))
    else:
        names = pass1.select("domain", F.col("name").alias("org_name"))
    sites = buildings.select("domain", "address_key", F.col("_p.id").alias("pid"), F.col("_p.lat").alias("lat"),
                             F.col("_p.lng").alias("lng"))
    sites = sites.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull() & (F.col("lat") != 0)
                         & (F.col("lng") != 0))
    lat_r, lng_r = F.radians("lat"), F.radians("lng")
    xyz = [F.cos(lat_r) * F.cos(lng_r), F.cos(lat_r) * F.sin(lng_r), F.sin(lat_r)]
    cells = sites.select("*", *[F.floor(c * F.lit(r / thr)).alias(n) for c, n in zip(xyz, ("cx", "cy", "cz"))])
    # Of two opposite neighbours one is enough: the other building looks from the other side.
    steps = [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1) if (x, y, z) >= (0, 0, 0)]
    around = F.array(*[F.struct(*[(F.col(n) + i).alias(n) for n, i in zip(("cx", "cy", "cz"), step)],
                                F.lit(step == (0, 0, 0)).alias("own")) for step in steps])
    place = lambda side: F.struct("address_key", "pid", "lat", "lng").alias(side)
    near = cells.select("domain", place("q"), F.inline(around))
    home = cells.select("domain", place("p"), "cx", "cy", "cz")
    pairs = home.join(by_shuffle(near), ["domain", "cx", "cy", "cz"]).filter(~F.col("own") | (F.col("p.pid") < F.col("q.pid")))
    first_is_p = F.col("p.pid") < F.col("q.pid")
    pairs = pairs.select("domain", F.when(first_is_p, F.col("p")).otherwise(F.col("q")).alias("p"),
                         F.when(first_is_p, F.col("q")).otherwise(F.col("p")).alias("q"))
    miles = haversine_miles(F.col("p.lat"), F.col("p.lng"), F.col("q.lat"), F.col("q.lng"), r)
    close = pairs.select("domain", F.least("p.address_key", "q.address_key").alias("key_a"),
                         F.greatest("p.address_key", "q.address_key").alias("key_b"), miles.alias("miles")).filter(F.col("miles") < thr)
    named = close.join(by_shuffle(names), "domain")
    return named.select("domain", "key_a", "key_b", "org_name",
                        F.floor(F.col("miles") * F.lit(1609)).cast("long").alias("metres"))


def approx_distinct_locations(keyed: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated buildings per domain from mergeable sketches.

    The empty key counts as one building.  Domains with fewer than 100 listings
    are counted exactly.  Beyond, a sketch with about 0.8% relative standard
    error saves large shared domains the exact distinct shuffle.
    """
    named = keyed.filter(F.col("domain").isNotNull()).select(
        "domain", F.when(F.col("address_key") == "", F.lit(" ")).otherwise(F.col("address_key")).alias("building"))
    sketched = named.groupBy("domain").agg(
        F.count(F.lit(1)).alias("listings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("building", lg_k)).alias("_est"))
    small = sketched.filter("listings < 100").select("domain")
    exact = named.join(small, "domain", "left_semi").groupBy("domain").agg(F.count_distinct("building").alias("_exact"))
    return sketched.join(exact, "domain", "left").select(
        "domain", "listings", F.greatest(F.coalesce("_exact", "_est").cast("double"), F.lit(1.0)).alias("est_locations"))
