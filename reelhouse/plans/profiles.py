"""Entity profiles for every film, person and studio at once.

A profile page of the catalog shows one entity; here each job computes all of them
in one pass, and a single page is a ``where`` on the result.  Lists are built with
sorted ``collect_list`` per film or per (person, film), groups whose size is bounded
by one film's credits.  Per-person numbering uses ``split_row_number`` because one
person can be credited on a large share of all films.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.labels import activity_label, department_rank
from reelhouse.operators.ranking import SortKey, row_number_in, split_row_number
from reelhouse.plans.warehouse import Warehouse


def current_year() -> int:
    return datetime.date.today().year


def _empty_strings() -> F.Column:
    return F.array().cast(T.ArrayType(T.StringType()))


def movie_profile(wh: Warehouse) -> DataFrame:
    credits = wh.fact_credit
    genres = (wh.fact_movie_metrics.select("movie_id", "genre_id").distinct()
              .join(F.broadcast(wh.dim_genre), "genre_id", "inner")
              .groupBy("movie_id").agg(F.sort_array(F.collect_set("genre_name")).alias("genres")))
    directors = (credits.where(F.col("job") == "Director").select("movie_id", "person_id").distinct()
                 .join(wh.dim_person.select("person_id", "name"), "person_id", "inner")
                 .groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("name", "person_id"))).alias("_d"))
                 .select("movie_id", F.transform("_d", lambda x: x.getField("name")).alias("directors")))
    studios = (wh.bridge_movie_company.select("movie_id", "company_id")
               .join(wh.dim_company.select("company_id", "name"), "company_id", "inner")
               .groupBy("movie_id").agg(F.sort_array(F.collect_list("name")).alias("studios")))
    rating = wh.ratings.groupBy("movie_id").agg(F.max("rating").alias("rating"))
    counts = credits.groupBy("movie_id").agg(
        F.count_if(F.col("department") == "Acting").alias("cast_count"),
        F.count_distinct(F.when(F.col("department") != "Acting", F.col("person_id"))).alias("crew_person_count"),
        F.count(F.lit(1)).alias("credit_count"))
    films = wh.dim_movie.select("movie_id", "title").join(wh.slugs_of("movie", "movie_id"), "movie_id", "left")
    joined = (films.join(genres, "movie_id", "left").join(directors, "movie_id", "left")
              .join(studios, "movie_id", "left").join(rating, "movie_id", "left").join(counts, "movie_id", "left"))
    return joined.select(
        "movie_id", "slug", "title",
        F.coalesce("genres", _empty_strings()).alias("genres"),
        F.coalesce("directors", _empty_strings()).alias("directors"),
        F.coalesce("studios", _empty_strings()).alias("studios"),
        "rating",
        F.coalesce("cast_count", F.lit(0)).cast("long").alias("cast_count"),
        F.coalesce("crew_person_count", F.lit(0)).cast("long").alias("crew_person_count"),
        F.coalesce("credit_count", F.lit(0)).cast("long").alias("credit_count"))


def movie_cast(wh: Warehouse) -> DataFrame:
    """Billed cast of every film: ordering, then job, then person."""
    acting = wh.fact_credit.where(F.col("department") == "Acting")
    numbered = row_number_in(acting, ["movie_id"], [SortKey("ordering"), SortKey("job"), SortKey("person_id")])
    return (numbered.join(wh.dim_person.select("person_id", "name"), "person_id", "left")
            .select("movie_id", "position", "person_id", "name", "character_name", "ordering"))


def movie_crew_merged(wh: Warehouse) -> DataFrame:
    """One row per film and crew person: best-ranked department, jobs joined by ' / '."""
    crew = wh.fact_credit.where(F.col("department") != "Acting").select(
        "movie_id", "person_id", "department", "job", department_rank(F.col("department")).alias("_rank"))
    merged = crew.groupBy("movie_id", "person_id").agg(
        F.sort_array(F.collect_list(F.struct("_rank", "job", "department"))).alias("_jobs"))
    return merged.select(
        "movie_id", "person_id", F.col("_jobs")[0].getField("department").alias("department"),
        F.array_join(F.transform("_jobs", lambda x: x.getField("job")), " / ").alias("jobs"))


def movie_crew_by_department(wh: Warehouse) -> DataFrame:
    merged = movie_crew_merged(wh).join(wh.dim_person.select("person_id", "name"), "person_id", "left")
    grouped = merged.groupBy("movie_id", "department").agg(
        F.sort_array(F.collect_list(F.struct("name", "person_id"))).alias("_people"),
        F.count(F.lit(1)).alias("person_count"))
    ranked = grouped.withColumn("_rank", department_rank(F.col("department")))
    numbered = row_number_in(ranked, ["movie_id"], [SortKey("_rank")], out="dept_position")
    return numbered.select("movie_id", "department", "dept_position",
                           F.transform("_people", lambda x: x.getField("name")).alias("people"), "person_count")


def person_filmography(wh: Warehouse) -> DataFrame:
    """One row per person and film, labels merged in department order, newest first."""
    credits = wh.fact_credit
    label = F.when((F.col("department") == "Acting") & (F.coalesce(F.col("character_name"), F.lit("")) != ""),
                   F.col("character_name")).otherwise(F.col("job"))
    labelled = credits.select("person_id", "movie_id", department_rank(F.col("department")).alias("_rank"), "job",
                              label.alias("_label"))
    merged = labelled.groupBy("person_id", "movie_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_rank", "job", "_label"))),
                                 lambda x: x.getField("_label")), " / ").alias("labels"))
    films = merged.join(wh.dim_movie.select("movie_id", "title", "release_date"), "movie_id", "inner")
    days = F.datediff(F.col("release_date"), F.lit("1970-01-01").cast("date"))
    # newest first; the null lead of an undated film sorts last
    lead = -days
    numbered = split_row_number(films, ["person_id"],
                                [SortKey("release_date", ascending=False), SortKey("movie_id")], lead)
    return numbered.select("person_id", "movie_id", "position", "title", "release_date", "labels")


def _film_years(wh: Warehouse, links: DataFrame, entity_id: str) -> DataFrame:
    """(entity, first_year, last_year) over the entity's dated films."""
    dated = links.join(wh.dim_movie.select("movie_id", F.year("release_date").alias("_year")), "movie_id", "inner")
    return dated.groupBy(entity_id).agg(F.min("_year").cast("int").alias("first_year"),
                                        F.max("_year").cast("int").alias("last_year"))


def activity_period(wh: Warehouse, as_of_year: int | None = None) -> DataFrame:
    year = as_of_year if as_of_year is not None else current_year()
    person_films = wh.fact_credit.select(F.col("person_id").alias("id"), "movie_id").distinct()
    studio_films = wh.bridge_movie_company.join(wh.dim_company.select("company_id"), "company_id", "left_semi").select(
        F.col("company_id").alias("id"), "movie_id").distinct()
    people = _film_years(wh, person_films.join(wh.dim_person.select(F.col("person_id").alias("id")), "id",
                                               "left_semi"), "id").withColumn("entity", F.lit("person"))
    studios = _film_years(wh, studio_films, "id").withColumn("entity", F.lit("company"))
    both = people.unionByName(studios)
    return both.select("entity", "id", "first_year", "last_year",
                       activity_label(F.col("first_year"), F.col("last_year"), year).alias("label"))


def person_profile(wh: Warehouse, as_of_year: int | None = None) -> DataFrame:
    year = as_of_year if as_of_year is not None else current_year()
    per_film = wh.fact_credit.groupBy("person_id", "movie_id").agg(F.count(F.lit(1)).alias("_credits"))
    rated = per_film.join(wh.ratings, "movie_id", "left")
    dated = per_film.join(wh.dim_movie.select("movie_id", F.year("release_date").alias("_year")), "movie_id", "left")
    stats = per_film.groupBy("person_id").agg(F.count(F.lit(1)).alias("film_count"),
                                              F.sum("_credits").alias("credit_count"))
    ratings = rated.groupBy("person_id").agg(F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    years = dated.groupBy("person_id").agg(F.min("_year").alias("_first"), F.max("_year").alias("_last"))
    joined = (wh.dim_person.select("person_id", "name").join(stats, "person_id", "left")
              .join(ratings, "person_id", "left").join(years, "person_id", "left"))
    return joined.select(
        "person_id", "name", F.coalesce("film_count", F.lit(0)).cast("long").alias("film_count"),
        F.coalesce("credit_count", F.lit(0)).cast("long").alias("credit_count"), "avg_rating",
        activity_label(F.col("_first"), F.col("_last"), year).alias("career_period"))


def studio_profile(wh: Warehouse, as_of_year: int | None = None) -> DataFrame:
    year = as_of_year if as_of_year is not None else current_year()
    films = wh.bridge_movie_company.select("company_id", "movie_id").distinct()
    with_film = films.join(wh.dim_movie.select("movie_id", "revenue", F.year("release_date").alias("_year")),
                           "movie_id", "left")
    stats = with_film.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("film_count"), F.sum("revenue").cast("long").alias("total_revenue"),
        F.min("_year").alias("_first"), F.max("_year").alias("_last"))
    ratings = films.join(wh.ratings, "movie_id", "inner").groupBy("company_id").agg(
        F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    joined = (wh.dim_company.select("company_id", "name").join(stats, "company_id", "inner")
              .join(ratings, "company_id", "left"))
    return joined.select("company_id", "name", "film_count", "total_revenue", "avg_rating",
                         activity_label(F.col("_first"), F.col("_last"), year).alias("period"))


def collection_profile(wh: Warehouse, as_of_year: int | None = None) -> DataFrame:
    """Films, revenue, mean rating and active period of every collection, also of one without films."""
    year = as_of_year if as_of_year is not None else current_year()
    films = wh.dim_movie.where(F.col("collection_id").isNotNull()).select(
        "collection_id", "movie_id", "revenue", F.year("release_date").alias("_year"))
    stats = films.groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("film_count"), F.sum("revenue").alias("total_revenue"),
        F.min("_year").alias("_first"), F.max("_year").alias("_last"))
    ratings = films.select("collection_id", "movie_id").join(wh.ratings, "movie_id").groupBy("collection_id").agg(
        F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    joined = (wh.dim_collection.select("collection_id", "name").join(stats, "collection_id", "left")
              .join(ratings, "collection_id", "left"))
    return joined.select("collection_id", "name", F.coalesce("film_count", F.lit(0)).alias("film_count"),
                         "total_revenue", "avg_rating",
                         activity_label(F.col("_first"), F.col("_last"), year).alias("period"))


def person_collaborators(wh: Warehouse, min_films: int = 2) -> DataFrame:
    """Each person's repeat collaborators from either end of an edge, strongest first."""
    edges = wh.fact_collaboration.where(F.col("films_together") >= min_films)
    cols = ["films_together", "first_year", "last_year"]
    both = (edges.select(F.col("person_a_id").alias("person_id"), F.col("person_b_id").alias("collaborator_id"), *cols)
            .unionByName(edges.select(F.col("person_b_id").alias("person_id"),
                                      F.col("person_a_id").alias("collaborator_id"), *cols)))
    numbered = split_row_number(
        both, ["person_id"], [SortKey("films_together", ascending=False), SortKey("collaborator_id")],
        F.col("collaborator_id"), exact=[SortKey("films_together", ascending=False)], out="rank")
    names = wh.dim_person.select(F.col("person_id").alias("collaborator_id"), F.col("name").alias("collaborator_name"))
    return numbered.join(names, "collaborator_id", "left").select(
        "person_id", "collaborator_id", "collaborator_name", "films_together", "first_year", "last_year", "rank")
