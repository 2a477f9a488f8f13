"""Catalog search, paging, export and profiles against brute-force versions over collected rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import analytics, catalog, profiles
from reelhouse.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return Warehouse.from_folder(spark, sf001)


def _page(rows, page, per_page):
    last = max(1, math.ceil(len(rows) / per_page))
    try:
        number = int(str(page))
    except ValueError:
        number = 1
    number = last if number < 1 or number > last else number
    return rows[(number - 1) * per_page:number * per_page]


def _desc_nulls_last(value):
    return (value is None, -(value or 0))


@pytest.mark.parametrize("q,sort,page", [("", "release", 1), ("the", "rating", "2"), (" BITTER ", "revenue", 99),
                                         ("a", "title", "x"), ("zzzz-none", "release", 1), ("e", "unknown", 0)])
def test_movie_search_pages(wh, q, sort, page):
    films = [r.asDict() for r in catalog.top_ratings(wh).collect()]
    needle = q.strip().upper()
    matches = [f for f in films if not needle or needle in f["title"].upper()]
    keys = {"release": lambda f: (f["release_date"] is None, -(f["release_date"].toordinal() if f["release_date"] else 0)),
            "rating": lambda f: _desc_nulls_last(f["top_rating"]),
            "revenue": lambda f: _desc_nulls_last(f["revenue"]),
            "title": lambda f: (f["title"].encode("utf-8"),)}
    key = keys.get(sort, keys["release"])
    ordered = sorted(matches, key=lambda f: (*key(f), f["movie_id"]))
    expected = [f["movie_id"] for f in _page(ordered, page, 24)]
    got = catalog.movie_search(wh, q, sort, page).collect()
    assert [r["movie_id"] for r in got] == expected
    if got:
        assert got[0]["total_matches"] == len(matches)
        assert got[0]["position"] == ordered.index(next(f for f in ordered if f["movie_id"] == expected[0])) + 1


@pytest.mark.parametrize("gender,known_for,sort", [("2", None, "popularity"), ("9", "Acting", "name"),
                                                   (None, "Directing", "popularity"), ("1", "Nonsense", "name")])
def test_person_search_filters(wh, gender, known_for, sort):
    people = [r.asDict() for r in wh.dim_person.collect()]
    matches = [p for p in people if (gender not in ("1", "2", "3") or p["gender"] == int(gender))
               and (known_for not in ("Acting", "Directing") or p["known_for_department"] == known_for)]
    if sort == "name":
        ordered = sorted(matches, key=lambda p: (p["name"].encode("utf-8"), p["person_id"]))
    else:
        ordered = sorted(matches, key=lambda p: (*_desc_nulls_last(p["popularity"]), p["person_id"]))
    got = catalog.person_search(wh, "", sort, gender, known_for, 1).collect()
    assert [r["person_id"] for r in got] == [p["person_id"] for p in ordered[:30]]


def test_studio_search_and_filmography(wh):
    counts = {r["company_id"]: r["n"] for r in wh.bridge_movie_company.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    studios = [r.asDict() for r in wh.dim_company.collect() if r["company_id"] in counts]
    ordered = sorted(studios, key=lambda s: (-counts[s["company_id"]], s["name"].encode("utf-8"), s["company_id"]))
    got = catalog.studio_search(wh).collect()
    assert [r["company_id"] for r in got] == [s["company_id"] for s in ordered[:30]]
    top = got[0]
    films = catalog.studio_filmography(wh, top["slug"]).collect()
    assert films[0]["total_matches"] == counts[top["company_id"]]
    assert catalog.studio_filmography(wh, "no-such-studio").count() == 0


def test_export_rules(wh):
    row = catalog.catalog_export(wh, "https://img.example/base", "w500", "https://titles.example/").where(
        F.col("poster_url") != "").first()
    assert row["poster_url"].startswith("https://img.example/base/w500/")
    assert catalog.catalog_export(wh).where((F.col("runtime") == 0) | (F.col("budget") == 0)).count() == 0


def test_movie_profile_counts(wh):
    credits = [r.asDict() for r in wh.fact_credit.collect()]
    profile = {r["movie_id"]: r for r in profiles.movie_profile(wh).collect()}
    for movie_id in sorted(profile)[:40]:
        rows = [c for c in credits if c["movie_id"] == movie_id]
        got = profile[movie_id]
        assert got["credit_count"] == len(rows)
        assert got["cast_count"] == sum(1 for c in rows if c["department"] == "Acting")
        assert got["crew_person_count"] == len({c["person_id"] for c in rows if c["department"] != "Acting"})
        assert got["genres"] == sorted(got["genres"])


def test_approximate_reach_is_close_and_exact_for_small_counts(wh):
    exact = {r["department"]: r for r in wh.fact_credit.groupBy("department").agg(
        F.countDistinct("person_id").alias("people"), F.countDistinct("movie_id").alias("films")).collect()}
    rows = analytics.approx_department_reach(wh, exact_below=100).collect()
    assert len(rows) == len(exact)
    for row in rows:
        for found, true in ((row["people_approx"], exact[row["department"]]["people"]),
                            (row["films_approx"], exact[row["department"]]["films"])):
            assert found == true if true < 100 else abs(found - true) <= 0.05 * true
