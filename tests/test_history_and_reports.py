"""Film history, load accounting, per-date gold, the fetch backlog, and reports checked by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

from casebuilders import (D1, D2, as_sorted, credit, credits_bridge_df, credits_df, detail, details_df, genre_docs_df,
                          movie, movies_df, people_df)

from reelhouse.plans import analytics, profiles
from reelhouse.plans.history import TRACKED, film_history
from reelhouse.plans.listings import fetch_backlog
from reelhouse.plans.runs import revenue_by_genre_from_raw
from reelhouse.plans.warehouse import SilverTables, Warehouse, dim_movie
from reelhouse.sources import schemas as S
from reelhouse.sources.tables import CatalogTables

D3 = datetime.date(2025, 6, 13)
D4 = datetime.date(2025, 6, 14)
WRITTEN = datetime.datetime(2025, 6, 11, 4, 0, 0)


def _links(spark, key, rows):
    """rows: (movie_id, key, name, ingestion_date), as film links with a name."""
    extra = {"company_id": "company_id long, company_name string, logo_path string, origin_country string",
             "language_code": "language_code string, language_name string, english_name string"}[key]
    pad = {"company_id": (None, None), "language_code": (None,)}[key]
    return spark.createDataFrame([(m, k, n, *pad, day, WRITTEN) for m, k, n, day in rows],
                                 f"movie_id long, {extra}, ingestion_date date, written_at timestamp")


def _countries(spark, rows):
    return spark.createDataFrame([(*r, WRITTEN) for r in rows], "movie_id long, country_code string, country_name string, "
                                                                "relation string, ingestion_date date, written_at timestamp")


def _silver(spark, movies, credits=(), people=(), companies=(), countries=(), languages=(), genres=((28, "Action"),)):
    docs = genre_docs_df(spark, [("g/1.json", D1, list(genres))])
    from reelhouse.plans.silver import silver_genres
    return SilverTables({"genre_docs": docs}, overrides={
        "movies": movies_df(spark, movies), "credits_bridge": credits_bridge_df(spark, list(credits)),
        "people": people_df(spark, list(people)), "genres": silver_genres(docs).rows,
        "movie_companies": _links(spark, "company_id", companies),
        "movie_languages": _links(spark, "language_code", languages), "movie_countries": _countries(spark, list(countries))})


# history

def test_a_value_that_returns_starts_a_new_period(spark):
    rows = [movie(1, D1, "A", revenue=5), movie(1, D2, "A", revenue=None), movie(1, D3, "A", revenue=None, rating=2.0),
            movie(1, D4, "A", revenue=5), movie(1, D4, "A", revenue=5), movie(2, D1, "B"), movie(2, D2, None),
            movie(2, D3, "B", votes=99), movie(3, D2, "c"), movie(3, D3, "C ")]
    got = film_history(movies_df(spark, rows)).select("movie_id", "version", "title", "revenue", "valid_from",
                                                      "valid_to", "is_current").collect()
    assert as_sorted(got) == as_sorted([
        (1, 1, "A", 5, D1, D2, False), (1, 2, "A", None, D2, D4, False), (1, 3, "A", 5, D4, None, True),
        (2, 1, "B", 100, D1, None, True), (3, 1, "c", 100, D2, D3, False), (3, 2, "C ", 100, D3, None, True)])


def test_current_periods_equal_the_film_dimension(spark, sf001):
    movies = CatalogTables(spark, sf001)["movies"]
    current = film_history(movies).where("is_current").select("movie_id", *TRACKED)
    assert as_sorted(current.collect()) == as_sorted(dim_movie(movies).select("movie_id", *TRACKED).collect())


# fetch backlog

def test_listed_films_that_have_not_landed_since(spark):
    pages = spark.createDataFrame([
        ("p/1", D1, "popular", None, 1, 9, [(1, "a"), (2, "b"), (None, "x"), (1, "a")]),
        ("p/1", D1, "popular", None, 1, 9, [(1, "a"), (2, "b"), (None, "x"), (1, "a")]),
        ("d/1", D3, "discover", 1999, 1, None, [(3, "c"), (4, "d")]), ("d/2", D2, "discover", 1999, 2, None, None),
        ("d/3", D2, "discover", 1999, 3, None, [(4, "d"), (5, "e")])], S.LISTING_PAGE)
    details = [detail("a", D1, id=1), detail("b", D2, id=2), detail("c", D2, id=3), detail("d", D4, id=4), detail("n", D4)]
    credits = [credit("a", D2, id=1), credit("c", D3, id=3), credit("d", D2, id=4)]
    got = fetch_backlog(pages, details_df(spark, details), credits_df(spark, credits)).collect()
    assert as_sorted(got) == as_sorted([(2, D1, False, True), (3, D3, True, False), (4, D3, False, True), (5, D2, True, True)])
    details += [detail(f"new/{r['movie_id']}", r["last_listed"], id=r["movie_id"]) for r in got]
    credits += [credit(f"new/{r['movie_id']}", r["last_listed"], id=r["movie_id"]) for r in got]
    assert fetch_backlog(pages, details_df(spark, details), credits_df(spark, credits)).count() == 0


# load report


# gold by date

def _catalog(spark, folder, movies, credits, people):
    for name, df in {"movies": movies_df(spark, movies), "credits_bridge": credits_bridge_df(spark, credits),
                     "people": people_df(spark, people),
                     "genre_docs": genre_docs_df(spark, [("g/1", D1, [(28, "Action")]), ("g/2", D2, [(28, "Acts"), (28, "Act")])])
                     }.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return CatalogTables(spark, folder)


# reports over the warehouse

def test_collections_languages_and_countries(spark):
    saga, lost = (5, "Saga"), (6, "Lost")
    wh = Warehouse(_silver(
        spark, [movie(1, collection=saga, genres=(28, 12), rating=8.0, revenue=0), movie(2, collection=saga, rating=6.005,
                                                                                    release=datetime.date(2003, 1, 1)),
                movie(3, collection=lost, release=None), movie(3, D2, collection=None, release=None), movie(4, genres=None)],
        companies=[(1, 7, "S", D1), (2, 7, "S", D1), (2, 8, "S", D1)],
        countries=[(1, "US", "States", "production", D1), (1, "FR", "France", "production", D1), (2, "US", "States", "production", D1),
                   (2, "FR", "France", "origin", D1), (3, "US", "States", "production", D1), (4, "US", "States", "production", D1)],
        languages=[(1, "en", "English", D1), (2, "en", "English", D1), (4, "xx", "", D1)], genres=((28, "Action"), (12, "Family"))))
    assert as_sorted(profiles.collection_profile(wh, 2026).collect()) == as_sorted(
        [(5, "Saga", 2, 100, 7.005, "1994–2003"), (6, "Lost", 0, None, None, "—")])
    assert as_sorted(analytics.language_reach(wh).collect()) == as_sorted(
        [("en", "English", None, 2, 2, Decimal("7.01")), ("xx", "", None, 1, 0, None)])
    assert as_sorted(analytics.country_output_by_decade(wh).collect()) == as_sorted(
        [("US", "States", 1990, 2), ("US", "States", 2000, 1), ("FR", "France", 1990, 1)])


def _released(movie_id, year, rating, revenue):
    return movie(movie_id, release=datetime.date(year, 5, 1) if year else None, rating=rating, revenue=revenue)


def test_studio_and_director_reports(spark):
    studios = {10: ("Alpha", (1, 2, 3)), 11: ("Beta", (1, 2, 3)), 12: ("Gamma", (4, 5, 6))}
    wh = Warehouse(_silver(
        spark,
        [_released(1, 1994, 8.0, 100), _released(2, 1995, 7.0, 50), _released(3, 1995, 6.0, 31),
         _released(4, 2001, 9.0, 1000), _released(5, 2002, 5.0, 1), _released(6, None, 7.0, 5)],
        credits=[(film, 100 if film < 4 else 101, "crew", "Directing", "Director", None, D1) for film in range(1, 6)],
        people=[(100, "Ann", 1.0, D1), (101, "Bo", 1.0, D1)],
        companies=[(film, key, name, D1) for key, (name, films) in studios.items() for film in films]), {
        "slugs": spark.createDataFrame([("company", key, name.lower()) for key, (name, _) in studios.items()],
                                       "entity string, id long, slug string")})
    # equal counts go to the first name, and a film without a date is in no decade
    assert [tuple(r) for r in analytics.studio_output_by_decade(wh).collect()] == [(1990, "Alpha", 3), (2000, "Gamma", 2)]
    assert [tuple(r) for r in analytics.top_studios_by_revenue(wh).collect()] == [
        ("gamma", "Gamma", 3, 1006, Decimal("335.33"), Decimal("7.00")),
        ("alpha", "Alpha", 3, 181, Decimal("60.33"), Decimal("7.00")),
        ("beta", "Beta", 3, 181, Decimal("60.33"), Decimal("7.00"))]
    # Bo has directed two films only
    assert [tuple(r) for r in analytics.director_trend_over_time(wh).collect()] == [
        (100, "Ann", 1994, 1, Decimal("8.00")), (100, "Ann", 1995, 2, Decimal("6.50"))]


def test_revenue_by_genre_from_landed_documents(spark):
    action, adventure = (28, "Action"), (12, "Adventure")
    film = {"title": "T", "release_date": "1994-01-01", "vote_average": "8.0", "vote_count": "9"}
    docs = details_df(spark, [
        detail("d/1a", id=1, revenue="5", genres=[action], **film),
        detail("d/1b", id=1, revenue="100", genres=[action], **film),
        detail("d/2", id=2, revenue="51", genres=[action, adventure], **film),
        detail("d/3", id=None, revenue="7", genres=[adventure], **film)])
    tables = {"detail_docs": docs, "genre_docs": genre_docs_df(spark, [("g/1.json", D1, [action, adventure])])}
    assert [tuple(r) for r in revenue_by_genre_from_raw(tables).collect()] == [
        (28, "Action", 2, 151, Decimal("75.50")), (12, "Adventure", 1, 51, Decimal("51.00"))]
