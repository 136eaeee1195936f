"""The hot-key split join returns exactly the rows of a plain join, whatever the threshold."""

from __future__ import annotations

import os

import pytest

from leadforge.operators import rank, reports
from leadforge.operators.skew import lookup_join
from leadforge.sources.tables import load, spread_scan


@pytest.fixture(scope="module")
def frames(spark):
    # Key "a" is hot (five rows), "b" warm, "c" has no partner, NULL keys never match.
    big = spark.createDataFrame(
        [(i, k, p) for i, (k, p) in enumerate(
            [("a", 1)] * 5 + [("b", 1), ("b", 2), ("c", 1), (None, 1), ("a", None), (None, None)])],
        "id long, k string, p long")
    small = spark.createDataFrame(
        [("a", 1, "A1", 5), ("a", None, "Anull", 1), ("b", 1, "B1", 1), ("b", 2, "B2", None), ("d", 1, "D1", 0)],
        "k string, p long, v string, w long")
    return big, small


def _rows(df):
    """Rows as tuples in a fixed order that tolerates NULLs."""
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()),
                  key=lambda r: tuple((v is None, repr(v)) for v in r))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
@pytest.mark.parametrize("hot_rows", [1, 2, 10**6])
def test_single_key_matches_plain_join(frames, how, hot_rows):
    big, small = frames
    one = small.filter("p = 1").drop("p")
    got = lookup_join(big, one, "k", "w", how, hot_rows).drop("w")
    assert _rows(got) == _rows(big.join(one, "k", how).drop("w"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
@pytest.mark.parametrize("hot_rows", [1, 2, 10**6])
def test_two_keys_match_plain_join(frames, how, hot_rows):
    big, small = frames
    got = lookup_join(big, small, ["k", "p"], "w", how, hot_rows).drop("w")
    assert _rows(got) == _rows(big.join(small, ["k", "p"], how).drop("w"))


@pytest.mark.parametrize("hot_rows", [1, 10**6])
def test_leads_keep_every_listing_once(spark, hot_rows):
    listings = spark.createDataFrame(
        [(1, 10), (2, 10), (3, 10), (4, 11), (5, None), (6, 99)], "id long, organization_id long")
    orgs = spark.createDataFrame(
        [(10, "Chain", "chain.test", 3, 2), (11, "Solo", None, None, None)],
        "id long, name string, website_domain string, location_count long, distinct_location_count long")
    got = rank.leads_with_orgs(listings, orgs, hot_rows)
    assert got.columns == ["id", "organization_id", "org_name", "website_domain", "location_count",
                           "distinct_location_count"]
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 10, "Chain", "chain.test", 3, 2), (2, 10, "Chain", "chain.test", 3, 2), (3, 10, "Chain", "chain.test", 3, 2),
        (4, 11, "Solo", None, None, None), (5, None, None, None, None, None), (6, 99, None, None, None, None)]


@pytest.mark.parametrize("odd", [True, False])
def test_org_lookups_do_not_depend_on_the_hot_threshold(spark, data_root, odd):
    folder = os.path.join(data_root, "odd" if odd else "sf0.001")
    b, o = load(spark, folder, "businesses"), load(spark, folder, "organizations")
    for job in (lambda h: rank.leads_with_orgs(b, o, h), lambda h: reports.audit_listing_orgs(b, o, hot_rows=h),
                lambda h: reports.organization_rollup(b, o, hot_rows=h)):
        assert _rows(job(1)) == _rows(job(10**6))


def test_spread_scan_keeps_rows_and_leaves_wide_inputs_alone(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000, numPartitions=1)
    spread = spread_scan(narrow)
    assert spread.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread.collect()) == list(range(1000))
    wide = spark.range(0, 1000, numPartitions=cores + 1)
    assert spread_scan(wide) is wide
