"""Catalog reads over the warehouse: home page lists, search with sort and paging.

Search text is trimmed; an empty text matches everything, otherwise the name or
title must contain it literally, both sides upper-cased.  An unknown sort falls back
to the default.  Every order ends with the entity key so pages are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.labels import DEPARTMENT_ORDER
from reelhouse.functions.text import contains_ignore_case
from reelhouse.operators.paging import paged
from reelhouse.operators.ranking import SortKey
from reelhouse.plans.warehouse import Warehouse

MOVIES_PER_PAGE = 24
PEOPLE_PER_PAGE = 30
STUDIOS_PER_PAGE = 30


def _text_filter(df: DataFrame, column: str, q: str | None) -> DataFrame:
    needle = (q or "").strip()
    if not needle:
        return df
    return df.where(contains_ignore_case(F.col(column), needle))


def top_ratings(wh: Warehouse) -> DataFrame:
    """Highest fact rating per film (null for films without metrics)."""
    best = wh.fact_movie_metrics.groupBy("movie_id").agg(F.max("rating").alias("top_rating"))
    return wh.dim_movie.select("movie_id", "title", "release_date", "revenue", "poster_path").join(
        best, "movie_id", "left")


def catalog_summary(wh: Warehouse) -> DataFrame:
    """One row of totals; ``avg_rating`` weighs a film by its number of genres."""
    movies = wh.dim_movie.agg(F.count(F.lit(1)).alias("movie_count"))
    people = wh.dim_person.agg(F.count(F.lit(1)).alias("person_count"))
    credits = wh.fact_credit.agg(F.count(F.lit(1)).alias("credit_count"))
    rating = F.col("rating").cast("double")
    weighted = wh.fact_movie_metrics.agg(F.avg(rating).alias("avg_rating"))
    per_film = (wh.fact_movie_metrics.groupBy("movie_id").agg(F.avg(rating).alias("_film_avg"))
                .agg(F.avg("_film_avg").alias("avg_rating_per_film")))
    return movies.crossJoin(people).crossJoin(credits).crossJoin(weighted).crossJoin(per_film)


def _numbered_top(df: DataFrame, order: list[SortKey], limit: int) -> DataFrame:
    top = df.orderBy(*[k.expr() for k in order]).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*[k.expr() for k in order])).cast("int"))


def top_rated_movies(wh: Warehouse, limit: int = 12) -> DataFrame:
    order = [SortKey("top_rating", ascending=False), SortKey("movie_id")]
    return _numbered_top(top_ratings(wh), order, limit).select("position", "movie_id", "title", "top_rating")


def newest_movies(wh: Warehouse, mosaic: bool = False) -> DataFrame:
    films = wh.dim_movie
    limit = 12
    if mosaic:
        films = films.where(F.col("poster_path").isNotNull())
        limit = 120
    order = [SortKey("release_date", ascending=False), SortKey("movie_id")]
    return _numbered_top(films, order, limit).select("position", "movie_id", "title", "release_date", "poster_path")


_MOVIE_SORTS = {
    "release": [SortKey("release_date", ascending=False)],
    "rating": [SortKey("top_rating", ascending=False)],
    "revenue": [SortKey("revenue", ascending=False)],
    "title": [SortKey("title")],
}


def search_movies(films: DataFrame, q: str | None = "", sort: str | None = "release", page=1) -> DataFrame:
    """Title search over (movie_id, title, release_date, revenue, top_rating) rows."""
    matches = _text_filter(films, "title", q)
    order = _MOVIE_SORTS.get(sort or "release", _MOVIE_SORTS["release"]) + [SortKey("movie_id")]
    return paged(matches, order, page, MOVIES_PER_PAGE).select(
        "position", "movie_id", "title", "release_date", "revenue", "top_rating", "total_matches")


def movie_search(wh: Warehouse, q: str | None = "", sort: str | None = "release", page=1) -> DataFrame:
    return search_movies(top_ratings(wh), q, sort, page)


_PERSON_SORTS = {
    "popularity": [SortKey("popularity", ascending=False)],
    "name": [SortKey("name")],
}


def search_people(people: DataFrame, q: str | None = "", sort: str | None = "popularity", gender=None,
                  known_for: str | None = None, page=1) -> DataFrame:
    matches = _text_filter(people, "name", q)
    if str(gender) in ("1", "2", "3"):
        matches = matches.where(F.col("gender") == int(str(gender)))
    if known_for in DEPARTMENT_ORDER:
        matches = matches.where(F.col("known_for_department") == known_for)
    order = _PERSON_SORTS.get(sort or "popularity", _PERSON_SORTS["popularity"]) + [SortKey("person_id")]
    return paged(matches, order, page, PEOPLE_PER_PAGE).select(
        "position", "person_id", "name", "popularity", "total_matches")


def person_search(wh: Warehouse, q: str | None = "", sort: str | None = "popularity", gender=None,
                  known_for: str | None = None, page=1) -> DataFrame:
    return search_people(wh.dim_person, q, sort, gender, known_for, page)


def people_by_department(wh: Warehouse, department: str = "Acting", q: str | None = "",
                         sort: str | None = "popularity", gender=None, known_for: str | None = None,
                         page=1) -> DataFrame:
    holders = wh.fact_credit.where(F.col("department") == department).select("person_id")
    people = wh.dim_person.join(holders, "person_id", "left_semi")
    return search_people(people, q, sort, gender, known_for, page)


def studio_film_counts(wh: Warehouse) -> DataFrame:
    counts = wh.bridge_movie_company.groupBy("company_id").agg(F.count(F.lit(1)).alias("film_count"))
    return (wh.dim_company.select("company_id", "name").join(counts, "company_id", "inner")
            .join(wh.slugs_of("company", "company_id"), "company_id", "left"))


_STUDIO_SORTS = {
    "film_count": [SortKey("film_count", ascending=False), SortKey("name")],
    "name": [SortKey("name")],
}


def studio_search(wh: Warehouse, q: str | None = "", sort: str | None = "film_count", page=1) -> DataFrame:
    matches = _text_filter(studio_film_counts(wh), "name", q)
    order = _STUDIO_SORTS.get(sort or "film_count", _STUDIO_SORTS["film_count"]) + [SortKey("company_id")]
    return paged(matches, order, page, STUDIOS_PER_PAGE).select(
        "position", "company_id", "name", "slug", "film_count", "total_matches")


def studio_filmography(wh: Warehouse, slug: str, q: str | None = "", sort: str | None = "release",
                       page=1) -> DataFrame:
    studio = wh.slugs_of("company", "company_id").where(F.col("slug") == slug).select("company_id")
    links = wh.bridge_movie_company.join(studio, "company_id", "left_semi").select("movie_id")
    films = top_ratings(wh).join(links, "movie_id", "left_semi")
    return search_movies(films, q, sort, page)


def busiest_studio_slug(wh: Warehouse) -> str | None:
    """Slug of the studio with the most films (ties: smallest id), for a default page."""
    row = (studio_film_counts(wh).orderBy(F.col("film_count").desc(), "company_id").select("slug").limit(1)
           .collect())
    return row[0]["slug"] if row else None


def catalog_export(wh: Warehouse, image_base: str = "https://images.example.org/t/p", size: str = "w342",
                   title_base: str = "https://www.imdb.com/title/") -> DataFrame:
    """Display projection of every film: image URLs, external link, unknown zero amounts."""

    def image(path: str) -> F.Column:
        return F.when(F.coalesce(F.col(path), F.lit("")) == "", F.lit("")).otherwise(
            F.concat(F.lit(f"{image_base}/{size}"), F.col(path)))

    def known_amount(col: str) -> F.Column:
        return F.when(F.col(col) != 0, F.col(col))

    return wh.dim_movie.select(
        "movie_id", "title", image("poster_path").alias("poster_url"), image("backdrop_path").alias("backdrop_url"),
        F.when(F.coalesce(F.col("imdb_id"), F.lit("")) != "", F.concat(F.lit(title_base), F.col("imdb_id")))
        .alias("external_url"),
        F.when(F.col("original_title") != F.col("title"), F.col("original_title")).alias("original_title"),
        known_amount("runtime").alias("runtime"), known_amount("budget").alias("budget"),
        known_amount("revenue").alias("revenue"))
