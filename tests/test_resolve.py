"""Organization resolution on a small hand-traced case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadforge.operators import rank, resolve
from tests.conftest import listing_rows

# Invented practices, traced by hand through the three passes.
CASE = [
    (1, "Alder Dental", "https://www.alder.test", "555-010-0001", "10 Oak St Suite 1, Arden", 4.1),
    (2, "Alder Dental Group", "alder.test/north", "555-010-0002", "20 Elm Rd, Canton", 4.2),
    (3, "Kim Lee, DDS", "https://lee.test", "(555) 010-0001", "10 Oak Street Suite 2, Arden", 4.9),
    (4, "Lee Smiles", "https://lee.test", "555-010-0004", "40 Ash Ave, Arden", 4.5),
    (5, "Birch Clinic - North", None, "555-010-0005", "50 Fir Ln, Arden", 3.0),
    (6, "Birch Clinic, LLC", None, "555-010-0005", "50 Fir Lane, Arden", 3.5),
    (7, "Cedar Care", None, "555-010-0002", "70 Yew Ct, Arden", 4.8),
    (8, "Dr. Ana Ruiz", "https://ruiz.test", None, "80 Bay Dr, Arden", 3.0),
]


def case_frame(spark, phone_of_4=None):
    rows = []
    for i, name, web, phone, addr, rating in CASE:
        if i == 4 and phone_of_4:
            phone = phone_of_4
        rows.append(dict(
            id=i, place_id=f"p{i}", name=name, website=web, phone=phone, address=addr, rating=rating,
            rating_count=100, business_category="dentist", drive_time_minutes=15.0,
            multi_location_signals=[("heading", "Our Locations", "/", None)] if i == 8 else None,
        ))
    return listing_rows(spark, rows)


@pytest.mark.parametrize("hot_rows", [1_000_000, 1])
def test_three_passes(spark, hot_rows):
    out = resolve.resolve(case_frame(spark), hot_rows=hot_rows)
    orgs = {r["id"]: r.asDict() for r in out["organizations"].collect()}
    links = {r["id"]: r["organization_id"] for r in out["links"].collect()}
    alder, lee, ruiz, birch2, birch3 = 4 * 1 + 1, 4 * 3 + 1, 4 * 8 + 1, 4 * 5 + 2, 4 * 5 + 3
    assert set(orgs) == {alder, lee, ruiz, birch2, birch3}
    assert orgs[alder]["name"] == "Alder Dental"
    assert (orgs[alder]["location_count"], orgs[alder]["distinct_location_count"]) == (3, 2)
    assert (orgs[lee]["name"], orgs[lee]["location_count"], orgs[lee]["distinct_location_count"]) == ("Lee Smiles", 2, 2)
    assert orgs[ruiz]["notes"] == "Multi-location via website signals"
    assert orgs[birch2]["name"] == "Birch Clinic - North"
    assert (orgs[birch2]["location_count"], orgs[birch2]["distinct_location_count"]) == (2, 1)
    assert orgs[birch3]["notes"] == "Matched by name similarity"
    assert links == {1: alder, 2: alder, 3: alder, 4: lee, 5: birch3, 6: birch3, 7: None, 8: ruiz}


def _call_list(spark, businesses):
    out = resolve.resolve(businesses)
    relinked = resolve.relink(businesses, out["links"])
    ranked = rank.ranked_leads(relinked, out["organizations"])
    return ranked, rank.top_prospects(ranked)


def test_tiers_order_and_call_list(spark):
    ranked, top = _call_list(spark, case_frame(spark))
    tiers = {r["id"]: r["tier"] for r in ranked.collect()}
    assert tiers == {1: "A", 2: "A", 3: "A", 4: "A", 5: "C", 6: "C", 7: "B", 8: "B"}
    assert [r["id"] for r in ranked.orderBy("rank").collect()] == [3, 4, 2, 1, 7, 8, 6, 5]
    assert [r["id"] for r in top.orderBy("rank").collect()] == [4, 2, 8]


def test_call_list_follows_group_order(spark):
    _, top = _call_list(spark, case_frame(spark, phone_of_4="555-010-0002"))
    assert [r["id"] for r in top.orderBy("rank").collect()] == [2, 8]


def test_close_pairs_use_grid_cells(spark):
    rows = [
        dict(id=1, place_id="a", name="A", website="a.test", address="1 Oak St, X", lat=35.0, lng=-82.0),
        dict(id=2, place_id="b", name="A", website="a.test", address="2 Oak St, X", lat=35.0005, lng=-82.0),
        dict(id=3, place_id="c", name="A", website="a.test", address="3 Oak St, X", lat=35.01, lng=-82.0),
        dict(id=4, place_id="d", name="A", website="a.test", address="4 Oak St, X", lat=0.0, lng=-82.0),
    ]
    keyed = resolve.keyed_listings(listing_rows(spark, rows))
    got = resolve.close_address_pairs(keyed, resolve.orgs_by_domain(keyed)).collect()
    assert [(r["key_a"], r["key_b"], r["metres"]) for r in got] == [("1 oak st, x", "2 oak st, x", 55)]


def test_close_buildings_are_met_by_shuffle_in_every_direction(spark, capsys):
    # Buildings around one in the middle, 55 metres away, so that each lies in another cell of the grid.
    steps = [(x, y) for x in (-1, 0, 1) for y in (-1, 0, 1)]
    rows = [dict(id=i, place_id=str(i), name="A", website="a.test", address=f"{i} Oak St, X",
                 lat=35.0 + 0.0005 * x, lng=-82.0 + 0.0006 * y) for i, (x, y) in enumerate(steps, 1)]
    keyed = resolve.keyed_listings(listing_rows(spark, rows))
    pairs = resolve.close_address_pairs(keyed)
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
    middle = [r for r in pairs.collect() if "5 oak st, x" in (r["key_a"], r["key_b"])]
    assert len(middle) == 8 and all(r["key_a"] < r["key_b"] for r in middle)


def test_phone_groups_are_counted_in_one_shuffle(spark, capsys):
    # Invented groups at one building: together, apart, one half and one wholly without organization, one alone, one listing twice.
    groups = {"together": [5, 5], "apart": [5, 9], "half": [5, None], "none": [None, None], "alone": [5], "twice": [13, 13]}
    rows = [(0 if phone == "twice" else i, "Oak", False, phone, phone, "1 oak st", org) for phone, orgs in groups.items() for i, org in enumerate(orgs, 1)]
    rows += [(1, "Oak", False, "", "x", "1 oak st", 5), (2, "Oak", False, None, "x", "1 oak st", 9), (3, "Oak", False, "y", None, "1 oak st", 5)]
    found = resolve.phone_address_groups(spark.createDataFrame(
        rows, "id long, name string, is_provider boolean, phone string, phone_key string, address_key string, org1 long"))
    assert {r.phone_key: (r.target, r.is_new) for r in found.collect()} == {"apart": (5, False), "half": (5, False), "none": (6, True)}
    found.explain()
    assert capsys.readouterr().out.split("Initial Plan")[-1].count("Exchange") == 1
