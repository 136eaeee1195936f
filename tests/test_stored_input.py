"""Stored tables are read whole, in any layout, and jobs store what they promise.  Pages are made up."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from leadforge.operators import pages, reports
from leadforge.operators.resolve import approx_distinct_locations
from leadforge.plans import collect
from leadforge.session import checkpoint_root
from leadforge.sources.tables import read_table


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The smallest tables, each stored as a folder of part files."""
    out = tmp_path_factory.mktemp("folders")
    for name in ("businesses", "route_requests", "route_responses", "metro_areas", "search_log", "search_responses"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return str(out)


def test_half_written_snapshot_is_an_error(spark, tmp_path):
    (tmp_path / "half" / "_temporary").mkdir(parents=True)
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path / "half"), "businesses").count()
    assert read_table(spark, str(tmp_path / "none"), "businesses").count() == 0


def newest(spark, label):
    root = checkpoint_root(spark).removeprefix("file:")
    return max((os.path.join(root, x) for x in os.listdir(root) if x.startswith(label)), key=os.path.getmtime)


def test_search_log_is_stored_with_its_listings(spark, data_root):
    small = f"{data_root}/sf0.001"
    new = collect.append_search_log(spark, small).count()
    stored = spark.read.parquet(newest(spark, "search-log")).count()
    assert new > 0 and stored == new + spark.read.parquet(f"{small}/search_log.parquet").count()


def one(spark, value, column):
    return spark.createDataFrame([(value,)], "x string").select(column(F.col("x"))).first()[0]


def test_unclosed_links_are_read_once(spark):
    start = time.monotonic()
    page = "<h2>Locations</h2>" + "<a href='/x'>all locations</a>" + "<a href='/y'>unclosed <h3>" * 20_000
    got = pages.page_features(spark.createDataFrame([("u", page)], "url string, html string")).first()
    assert (got.links, got.headings) == (["all locations"], ["Locations"])
    assert time.monotonic() - start < 10


def test_empty_address_counts_as_a_building(spark):
    rows = [("d", ""), ("d", "1 x st"), ("d", "2 x st")] + [("big", f"{i} x st") for i in range(1500)]
    got = {r.domain: r.est_locations for r in approx_distinct_locations(
        spark.createDataFrame(rows, "domain string, address_key string")).collect()}
    assert got["d"] == 3 and abs(got["big"] - 1500) < 60


def test_audit_compares_phone_keys(spark):
    rows = [(1, "Spartan Dental", "(603) 555-0100", "dental", 9.0), (2, "B", "603.555.0100", "dental", 9.0), (3, "Day Spa", None, "dental", 9.0)]
    got = reports.audit_prospects(spark.createDataFrame(
        rows, "id long, name string, phone string, business_category string, drive_time_minutes double")).collect()
    assert {(r.check, r.id) for r in got} == {("repeated_phone", 1), ("repeated_phone", 2), ("off_category", 3)}
