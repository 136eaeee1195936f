"""Organizations kept up to date: new listings change only the organizations that they touch.

The passes of a full resolution look at listings with an equal domain, with an equal phone and
building, or with an equal name and no domain.  A new listing can only change those groups that it
belongs to, so only their members are resolved again, by the same rules, and only organizations that
gain or lose a member get new counts.  New listings have larger ids than stored ones, which keeps
the ids of the other organizations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.operators import resolve
from leadforge.ordering import materialize

LINKS = ["org1", "org2", "org3", "organization_id"]
#: What the listings of one group have in common.
COMMON = {"group": ["phone_key", "address_key"], "name": ["name_key"]}


def stored_links(resolved: dict[str, DataFrame]) -> DataFrame:
    """Listings with their keys and organizations, as ``update`` needs them of an earlier resolution."""
    return resolved["keyed"].join(resolved["links"].select("id", *LINKS), "id")


def update(links: DataFrame, new: DataFrame) -> dict[str, DataFrame]:
    """Resolve the ``new`` keyed listings into the organizations of the stored ``links``.

    Returns ``links``, the rows to write (new ones and those whose organization changed),
    ``organizations`` with the counts of all organizations that gained or lost a member, and
    ``firsts``: ``(id, first_id_before, first_id_after)`` per listing that is new or whose
    organization now has another first member.
    """
    known = links.join(new.select("domain").distinct(), "domain", "left_semi").groupBy("domain").agg(F.min("org1").alias("_known"))
    fresh = new.filter("domain is not null").groupBy("domain").agg((F.min("id") * 4 + 1).alias("_own"))
    arrived = new.join(fresh, "domain", "left").join(known, "domain", "left").withColumn("org1", F.coalesce("_known", "_own"))
    arrived = arrived.select(*new.columns, "org1", *[F.lit(None).cast("long").alias(name) for name in LINKS[1:]], F.lit(True).alias("new"))

    callable_ = "phone <> '' and phone_key is not null and address_key <> ''"
    touched = {"group": new.filter(callable_), "name": new.filter("domain is null")}
    # Stored listings that no group can hold stay where they are.
    members = links.filter("domain is null or (phone_key is not null and address_key <> '')")
    members = members.withColumn("new", F.lit(False)).select(arrived.columns)
    for kind, keys in COMMON.items():
        members = members.join(touched[kind].select(*keys).distinct().withColumn(f"in_{kind}", F.lit(True)), keys, "left")
    members = members.filter("in_group or (in_name and domain is null)")
    rows = materialize(members.unionByName(arrived.withColumns({f"in_{kind}": F.lit(True) for kind in COMMON})))

    groups = resolve.phone_address_groups(rows.filter("in_group")).select("phone_key", "address_key", "target")
    names = resolve.orgs_by_name(rows.filter("in_name")).select("name_key", F.col("org3").alias("_named"))
    again = rows.join(groups, ["phone_key", "address_key"], "left").join(names, "name_key", "left")
    again = again.withColumn("_org2", F.when(F.col("in_group"), F.coalesce("target", "org1")).otherwise(F.col("org2"))).withColumn(
        "_org3", F.when(F.col("domain").isNull(), F.when(F.col("in_name"), F.col("_named")).otherwise(F.col("org3"))))
    again = again.withColumn("_organization_id", F.coalesce("_org3", "_org2"))
    changed = materialize(again.filter(F.col("new") | ~F.col("_organization_id").eqNullSafe(F.col("organization_id"))))

    moved = changed.select(F.col("organization_id").alias("org")).union(changed.select("_organization_id")).filter("org is not null").distinct()
    before = links.select("id", "address_key", F.col("organization_id").alias("before"))
    touched_before = before.join(moved.withColumnRenamed("org", "before"), "before", "left_semi")
    stayed = touched_before.join(changed.select("id"), "id", "left_anti").withColumn("after", F.col("before"))
    states = stayed.unionByName(
        changed.select("id", "address_key", F.col("organization_id").alias("before"), F.col("_organization_id").alias("after")))
    states = materialize(states.join(changed.select("id", "new"), "id", "left"))
    first = lambda side: states.filter(F.col(side).isNotNull()).groupBy(side).agg(F.min("id").alias(f"first_id_{side}"))
    firsts = states.join(first("before"), "before", "left").join(first("after"), "after", "left")
    kept = rows.drop(*LINKS, "new", "in_group", "in_name").columns
    return {
        "links": changed.select(*kept, "org1", *[F.col(f"_{name}").alias(name) for name in LINKS[1:]]),
        "organizations": states.filter("after is not null").groupBy(F.col("after").alias("id")).agg(
            F.min("id").alias("first_id"), F.count(F.lit(1)).alias("location_count"),
            F.count_distinct("address_key").alias("distinct_location_count")),
        "firsts": firsts.filter(F.col("new") | ~F.col("first_id_before").eqNullSafe(F.col("first_id_after"))).select(
            "id", "first_id_before", "first_id_after"),
    }
