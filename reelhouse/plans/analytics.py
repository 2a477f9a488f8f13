"""Dashboard analytics over the loaded warehouse.

"Ratings" are the distinct (film, rating) pairs of the metrics fact; a film whose
rating changed between loads joins twice, as in the warehouse's own SQL.  Averages
are exact decimals rounded half away from zero to two places; descending sorts put
nulls first, the database's default; every limit ends its order with a key so ties
are stable.  Calendar membership is a range predicate (see ``in_calendar``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.casting import exact_mean
from reelhouse.functions.labels import decade_of, in_calendar
from reelhouse.plans.warehouse import Warehouse

# Crafts paired with directors in the partnership report.
PARTNER_CRAFTS = ["Original Music Composer", "Director of Photography", "Editor", "Production Design",
                  "Screenplay"]


def _avg2(col: str, precision: int = 10, in_scale: int | None = None) -> F.Column:
    """Exact mean, rounded half away from zero to 2 places (ratings have 2 places, money 0)."""
    scale = in_scale if in_scale is not None else (2 if col == "rating" else 0)
    return exact_mean(F.col(col), scale, 2).try_cast(f"decimal({precision},2)")


def _dated_films(wh: Warehouse) -> DataFrame:
    return wh.dim_movie.where(in_calendar(F.col("release_date")))


def movies_by_decade(wh: Warehouse) -> DataFrame:
    films = _dated_films(wh).select("movie_id", "revenue", decade_of(F.col("release_date")).alias("decade"))
    joined = films.join(wh.ratings, "movie_id", "left")
    return joined.groupBy("decade").agg(
        F.countDistinct("movie_id").alias("movie_count"), _avg2("rating").alias("avg_rating"),
        F.sum("revenue").cast("long").alias("total_revenue")).orderBy("decade")


def revenue_by_genre(wh: Warehouse) -> DataFrame:
    pairs = wh.fact_movie_metrics.select("movie_id", "genre_id").distinct()
    joined = (pairs.join(F.broadcast(wh.dim_genre), "genre_id", "inner")
              .join(wh.dim_movie.select("movie_id", "revenue"), "movie_id", "inner"))
    return (joined.groupBy("genre_id", "genre_name").agg(
        F.countDistinct("movie_id").alias("movie_count"), F.sum("revenue").cast("long").alias("total_revenue"),
        _avg2("revenue", 12).alias("avg_revenue_per_movie"))
        .orderBy(F.col("total_revenue").desc_nulls_first(), "genre_id"))


def studio_output_by_decade(wh: Warehouse, limit: int = 20) -> DataFrame:
    links = wh.bridge_movie_company.select("movie_id", "company_id")
    films = _dated_films(wh).select("movie_id", decade_of(F.col("release_date")).alias("decade"))
    joined = (links.join(films, "movie_id", "inner")
              .join(wh.dim_company.select("company_id", F.col("name").alias("studio_name")), "company_id", "inner"))
    counts = joined.groupBy("decade", "company_id", "studio_name").agg(F.countDistinct("movie_id").alias("movie_count"))
    ranked = counts.withColumn("_rank", F.rank().over(
        Window.partitionBy("decade").orderBy(F.col("movie_count").desc(), F.col("studio_name").asc())))
    return (ranked.where(F.col("_rank") == 1).orderBy("decade", "company_id").limit(limit)
            .select("decade", "studio_name", "movie_count"))


def top_studios_by_revenue(wh: Warehouse, limit: int = 20, min_films: int = 3) -> DataFrame:
    links = wh.bridge_movie_company.select("movie_id", "company_id").distinct()
    companies = wh.dim_company.select("company_id", F.col("name").alias("studio_name")).join(
        wh.slugs_of("company", "company_id").withColumnRenamed("slug", "studio_slug"), "company_id", "left")
    joined = (links.join(companies, "company_id", "inner")
              .join(wh.dim_movie.select("movie_id", "revenue"), "movie_id", "inner")
              .join(wh.ratings, "movie_id", "left"))
    agg = joined.groupBy("company_id", "studio_slug", "studio_name").agg(
        F.countDistinct("movie_id").alias("movie_count"), F.sum("revenue").cast("long").alias("total_revenue"),
        # a studio's mean revenue can exceed 10 digits, so it gets two more
        _avg2("revenue", 12).alias("avg_revenue_per_movie"), _avg2("rating").alias("avg_rating"))
    return (agg.where(F.col("movie_count") >= min_films)
            .orderBy(F.col("total_revenue").desc_nulls_first(), "company_id").limit(limit)
            .select("studio_slug", "studio_name", "movie_count", "total_revenue", "avg_revenue_per_movie",
                    "avg_rating"))


def _director_credits(wh: Warehouse) -> DataFrame:
    return wh.fact_credit.where(F.col("job") == "Director").select("movie_id", "person_id")


def top_rated_directors(wh: Warehouse, limit: int = 20, min_films: int = 3) -> DataFrame:
    rated = wh.fact_movie_metrics.select("movie_id", "rating", "vote_count").distinct()
    joined = (_director_credits(wh)
              .join(wh.dim_person.select("person_id", F.col("name").alias("director_name")), "person_id", "inner")
              .join(rated, "movie_id", "inner"))
    agg = joined.groupBy("person_id", "director_name").agg(
        F.countDistinct("movie_id").alias("movie_count"), _avg2("rating").alias("avg_rating"),
        F.sum("vote_count").cast("long").alias("total_votes"))
    return (agg.where(F.col("movie_count") >= min_films)
            .orderBy(F.col("avg_rating").desc_nulls_first(), F.col("total_votes").desc_nulls_first(), "person_id")
            .limit(limit)
            .select(F.col("person_id").alias("director_id"), "director_name", "movie_count", "avg_rating",
                    "total_votes"))


def most_productive_actors(wh: Warehouse, limit: int = 20) -> DataFrame:
    acting = wh.fact_credit.where(F.col("department") == "Acting").select("person_id", "movie_id")
    counts = acting.groupBy("person_id").agg(F.countDistinct("movie_id").alias("movie_count"))
    joined = counts.join(wh.dim_person.select("person_id", F.col("name").alias("actor_name"), "popularity"),
                         "person_id", "inner")
    return (joined.orderBy(F.col("movie_count").desc(), F.col("popularity").desc_nulls_first(), "person_id")
            .limit(limit)
            .select(F.col("person_id").alias("actor_id"), "actor_name", "popularity", "movie_count"))


def director_trend_over_time(wh: Warehouse, limit: int = 300, min_films: int = 3) -> DataFrame:
    directing = _director_credits(wh)
    prolific = directing.groupBy("person_id").agg(F.countDistinct("movie_id").alias("_n")).where(
        F.col("_n") >= min_films).select("person_id")
    films = _dated_films(wh).select("movie_id", F.year("release_date").alias("year"))
    joined = (directing.join(prolific, "person_id", "left_semi")
              .join(wh.dim_person.select("person_id", F.col("name").alias("director_name")), "person_id", "inner")
              .join(films, "movie_id", "inner")
              .join(wh.ratings, "movie_id", "inner"))
    agg = joined.groupBy("person_id", "director_name", "year").agg(
        F.countDistinct("movie_id").alias("movie_count"), _avg2("rating").alias("avg_rating"))
    return (agg.orderBy("director_name", "year", "person_id").limit(limit)
            .select(F.col("person_id").alias("director_id"), "director_name", F.col("year").cast("int").alias("year"),
                    "movie_count", "avg_rating"))


def genre_growth_over_time(wh: Warehouse, limit: int = 300) -> DataFrame:
    pairs = wh.fact_movie_metrics.select("movie_id", "genre_id").distinct()
    films = _dated_films(wh).select("movie_id", F.year("release_date").alias("year"))
    joined = pairs.join(F.broadcast(wh.dim_genre), "genre_id", "inner").join(films, "movie_id", "inner")
    agg = joined.groupBy("genre_id", "genre_name", "year").agg(F.countDistinct("movie_id").alias("movie_count"))
    return (agg.orderBy(F.col("year").desc(), "genre_name", "genre_id").limit(limit)
            .select("genre_id", "genre_name", F.col("year").cast("int").alias("year"), "movie_count"))


def department_reach(wh: Warehouse) -> DataFrame:
    agg = wh.fact_credit.groupBy("department").agg(
        F.count(F.lit(1)).alias("credits"), F.countDistinct("person_id").alias("people"),
        F.countDistinct("movie_id").alias("films"))
    per_film = F.round(F.col("credits").cast("decimal(20,0)") / F.col("films").cast("decimal(20,0)"), 1)
    return (agg.withColumn("credits_per_film", per_film.cast("decimal(10,1)"))
            .orderBy(F.col("credits").desc(), "department"))


def actor_collaboration_frequency(wh: Warehouse, limit: int = 50, min_films: int = 2) -> DataFrame:
    actors = wh.fact_credit.where(F.col("department") == "Acting").select("person_id").distinct()
    names = wh.dim_person.select("person_id", "name")
    edges = wh.fact_collaboration.where(F.col("films_together") >= min_films)
    joined = (edges
              .join(actors.withColumnRenamed("person_id", "person_a_id"), "person_a_id", "left_semi")
              .join(actors.withColumnRenamed("person_id", "person_b_id"), "person_b_id", "left_semi")
              .join(names.select(F.col("person_id").alias("person_a_id"), F.col("name").alias("actor_1_name")),
                    "person_a_id", "inner")
              .join(names.select(F.col("person_id").alias("person_b_id"), F.col("name").alias("actor_2_name")),
                    "person_b_id", "inner"))
    return (joined.orderBy(F.col("films_together").desc(), "actor_1_name", "actor_2_name", "person_a_id",
                           "person_b_id").limit(limit)
            .select(F.col("person_a_id").alias("actor_1_id"), "actor_1_name", F.col("person_b_id").alias("actor_2_id"),
                    "actor_2_name", F.col("films_together").alias("movies_together")))


def signature_partnerships(wh: Warehouse, limit: int = 40, min_films: int = 3) -> DataFrame:
    """Director and key-craft collaborator pairs, grouped by their names.

    Both sides are cut to their jobs before the film-level self-join, so the pair
    expansion is bounded by one film's directors times its key-craft credits.
    """
    films = _dated_films(wh).select("movie_id", F.year("release_date").alias("year"))
    names = wh.dim_person.select("person_id", "name")
    directors = (_director_credits(wh).join(films, "movie_id", "inner")
                 .join(names, "person_id", "inner")
                 .select("movie_id", "year", F.col("person_id").alias("director_id"),
                         F.col("name").alias("director_name")))
    crafts = (wh.fact_credit.where(F.col("job").isin(PARTNER_CRAFTS))
              .select("movie_id", "person_id", F.col("job").alias("craft"))
              .join(names, "person_id", "inner")
              .select("movie_id", F.col("person_id").alias("collaborator_id"),
                      F.col("name").alias("collaborator_name"), "craft"))
    pairs = directors.join(crafts, "movie_id", "inner").where(F.col("director_id") != F.col("collaborator_id"))
    agg = pairs.groupBy("director_name", "collaborator_name", "craft").agg(
        F.countDistinct("movie_id").alias("films_together"),
        F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year"))
    return (agg.where(F.col("films_together") >= min_films)
            .orderBy(F.col("films_together").desc(), "director_name", "collaborator_name", "craft").limit(limit))


def approx_department_reach(wh: Warehouse, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Department reach with HyperLogLog++ distinct counts.

    A count estimated below a margin over ``exact_below`` is replaced by the exact one.  People
    and films are decided apart, so no exact set grows past that margin.
    """
    credits = wh.fact_credit.select("department", "person_id", "movie_id")
    approx = credits.groupBy("department").agg(
        F.count(F.lit(1)).alias("credits"),
        F.approx_count_distinct("person_id", rsd).alias("_people"),
        F.approx_count_distinct("movie_id", rsd).alias("_films"))
    margin = int(exact_below * 1.2)
    few_people, few_films = F.col("_people") < margin, F.col("_films") < margin
    small = approx.where(few_people | few_films).select("department", "_people", "_films")
    exact = credits.join(small, "department").groupBy("department").agg(
        F.countDistinct(F.when(few_people, F.col("person_id"))).alias("_people_exact"),
        F.countDistinct(F.when(few_films, F.col("movie_id"))).alias("_films_exact"))
    joined = approx.join(exact, "department", "left")
    people = F.when(F.col("_people") < margin, F.col("_people_exact")).otherwise(F.col("_people"))
    films = F.when(F.col("_films") < margin, F.col("_films_exact")).otherwise(F.col("_films"))
    return joined.select(
        "department", "credits", people.cast("long").alias("people_approx"), films.cast("long").alias("films_approx"),
        F.round(F.col("credits") / films, 1).alias("credits_per_film"))


def language_reach(wh: Warehouse) -> DataFrame:
    """Films, studios and mean rating per spoken language; a film counts for each of its languages."""
    spoken = wh.bridge_movie_language.select("movie_id", "language_code").distinct()
    films = spoken.groupBy("language_code").agg(F.count(F.lit(1)).alias("film_count"))
    # distinct pairs first, so that a language of half the catalog combines before its last shuffle
    studios = (spoken.join(wh.bridge_movie_company.select("movie_id", "company_id"), "movie_id")
               .select("language_code", "company_id").distinct()
               .groupBy("language_code").agg(F.count(F.lit(1)).alias("studio_count")))
    ratings = spoken.join(wh.ratings, "movie_id").groupBy("language_code").agg(_avg2("rating").alias("avg_rating"))
    names = wh.dim_language.select("language_code", F.col("name").alias("language_name"), "english_name")
    return (films.join(names, "language_code", "left").join(studios, "language_code", "left")
            .join(ratings, "language_code", "left")
            .select("language_code", "language_name", "english_name", "film_count",
                    F.coalesce("studio_count", F.lit(0)).alias("studio_count"), "avg_rating"))


def country_output_by_decade(wh: Warehouse) -> DataFrame:
    """Films per production country and release decade; a film counts once in each of its countries."""
    made_in = (wh.bridge_movie_country.where(F.col("relation") == "production").select("movie_id", "country_code")
               .distinct())
    films = _dated_films(wh).select("movie_id", decade_of(F.col("release_date")).alias("decade"))
    counts = made_in.join(films, "movie_id").groupBy("country_code", "decade").agg(F.count(F.lit(1)).alias("movie_count"))
    names = wh.dim_country.select("country_code", F.col("name").alias("country_name"))
    return counts.join(names, "country_code", "left").select("country_code", "country_name", "decade", "movie_count")
