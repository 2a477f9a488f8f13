"""Gold layer: aggregates over current films and the collaboration graph.

A current film is each film's silver row of its latest ingestion date; current
credits are the distinct silver credit rows of that film and date.  Gold averages
round half-to-even to three places; gold sums count null as zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.casting import exact_mean
from reelhouse.functions.labels import decade_of
from reelhouse.operators.dedup import keep_greatest


def _avg3(col: str) -> F.Column:
    """Mean of the exact decimal values, rounded half to even at 3 places, as a double."""
    return exact_mean(F.col(col), 9, 3, half_even=True).cast("double")


def _sum0(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


FILM_MEASURES = ["movie_id", "title", "release_date", "vote_average", "vote_count", "revenue", "genre_ids",
                 "ingestion_date"]


def current_films(movies: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each film's row of its latest ingestion date (``columns``: the ones to carry)."""
    rows = movies.where(F.col("movie_id").isNotNull())
    if columns is not None:
        rows = rows.select(*columns)
    return keep_greatest(rows, ["movie_id"], ["ingestion_date"])


def current_credits(credits: DataFrame, films: DataFrame) -> DataFrame:
    """Distinct credits of current films; repeats go last, where rows already lie by film."""
    cols = ["movie_id", "person_id", "credit_type", "department", "role", "ordering", "ingestion_date"]
    return (credits.select(*cols)
            .join(films.select("movie_id", "ingestion_date"), ["movie_id", "ingestion_date"], "left_semi").distinct())


def latest_names(people: DataFrame) -> DataFrame:
    """Each person's name from their people row of the latest ingestion date."""
    return keep_greatest(people, ["person_id"], ["ingestion_date"], ["name"])


def genre_names(genre_docs: DataFrame) -> DataFrame:
    """Name of each genre id in the latest genre document listing it (later entry wins)."""
    entries = genre_docs.select("ingestion_date", "landed_path", F.posexplode("genres").alias("pos", "g")).where(
        F.col("g.id").isNotNull()).select("ingestion_date", "landed_path", "pos",
                                         F.col("g.id").alias("genre_id"), F.col("g.name").alias("genre_name"))
    return keep_greatest(entries, ["genre_id"], ["ingestion_date", "landed_path", "pos"], ["genre_name"])


# The datasets below are built over all given films at once, or, with ``per=["ingestion_date"]``, for
# each date from the rows of that date alone.

def genre_metrics(films: DataFrame, names: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    per_genre = films.select(*per, "movie_id", "vote_average", "revenue", F.explode("genre_ids").alias("genre_id")).where(
        F.col("genre_id").isNotNull())
    agg = per_genre.groupBy(*per, "genre_id").agg(
        F.count(F.lit(1)).alias("movie_count"), _avg3("vote_average").alias("avg_rating"),
        _sum0("revenue").alias("total_revenue"))
    # the genre list has a fixed size: a broadcast is safe
    return agg.join(F.broadcast(names), [*per, "genre_id"], "left").select(
        *per, "genre_id", "genre_name", "movie_count", "avg_rating", "total_revenue")


def decade_stats(films: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    dated = films.where(F.col("release_date").isNotNull()).withColumn("decade", decade_of(F.col("release_date")))
    return dated.groupBy(*per, "decade").agg(
        F.count(F.lit(1)).alias("movie_count"), _avg3("vote_average").alias("avg_rating"),
        _sum0("revenue").alias("total_revenue"))


def actor_filmography(films: DataFrame, credits: DataFrame, names: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    cast = credits.where((F.col("credit_type") == "cast") & F.col("person_id").isNotNull())
    rated = cast.select(*per, "movie_id", "person_id").join(films.select(*per, "movie_id", "vote_average"),
                                                            [*per, "movie_id"], "left")
    agg = rated.groupBy(*per, "person_id").agg(F.count(F.lit(1)).alias("film_count"),
                                         _avg3("vote_average").alias("avg_rating"))
    return agg.join(names, [*per, "person_id"], "left").select(*per, "person_id", "name", "film_count", "avg_rating")


def director_ratings(films: DataFrame, credits: DataFrame, names: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    directing = credits.where((F.col("credit_type") == "crew") & (F.col("role") == "Director")
                              & F.col("person_id").isNotNull())
    rated = directing.select(*per, "movie_id", "person_id").join(
        films.select(*per, "movie_id", "vote_average", "revenue"), [*per, "movie_id"], "left")
    agg = rated.groupBy(*per, "person_id").agg(F.count(F.lit(1)).alias("film_count"),
                                         _avg3("vote_average").alias("avg_rating"),
                                         _sum0("revenue").alias("total_revenue"))
    return agg.join(names, [*per, "person_id"], "left").select(*per, "person_id", "name", "film_count", "avg_rating",
                                                               "total_revenue")


def key_credits(credits: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Distinct (film, person) pairs with top-ten billing or a key crew job."""
    from reelhouse.plans.warehouse import KEY_CREW_JOBS
    is_key = (((F.col("credit_type") == "cast") & F.col("ordering").isNotNull() & (F.col("ordering") < 10))
              | ((F.col("credit_type") == "crew") & F.col("role").isin(KEY_CREW_JOBS)))
    return credits.where(is_key & F.col("person_id").isNotNull()).select(*per, "movie_id", "person_id").distinct()


def collaboration_edges(pairs: DataFrame, films: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Undirected weighted edges (a < b) between people sharing key credits on a film.

    Pairs are formed inside each film (an equi-join on the film with an ``a < b``
    residual), so the expansion is bounded by the largest film's key credits; the
    release year travels with one side and names are never joined here.
    """
    film = [*per, "movie_id"]
    dated = pairs.join(films.select(*film, F.year("release_date").alias("year")), film, "left")
    a = dated.select(*film, F.col("person_id").alias("person_a_id"), "year")
    b = pairs.select(*film, F.col("person_id").alias("person_b_id"))
    together = a.join(b, film).where(F.col("person_a_id") < F.col("person_b_id"))
    return together.groupBy(*per, "person_a_id", "person_b_id").agg(
        F.count(F.lit(1)).alias("films_together"),
        F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year"))


class Gold:
    """Gold datasets of one set of silver tables."""

    def __init__(self, silver):
        self.silver = silver

    @cached_property
    def films(self) -> DataFrame:
        return current_films(self.silver.movies, FILM_MEASURES)

    @cached_property
    def credits(self) -> DataFrame:
        return current_credits(self.silver.credits, self.films)

    @cached_property
    def names(self) -> DataFrame:
        return latest_names(self.silver.people)

    @cached_property
    def genre_metrics(self) -> DataFrame:
        return genre_metrics(self.films, genre_names(self.silver.genre_docs))

    @cached_property
    def decade_stats(self) -> DataFrame:
        return decade_stats(self.films)

    @cached_property
    def actor_filmography(self) -> DataFrame:
        return actor_filmography(self.films, self.credits, self.names)

    @cached_property
    def director_ratings(self) -> DataFrame:
        return director_ratings(self.films, self.credits, self.names)

    @cached_property
    def key_credits(self) -> DataFrame:
        return key_credits(self.credits)

    @cached_property
    def collaboration_edges(self) -> DataFrame:
        return collaboration_edges(self.key_credits, self.films)

    def datasets(self) -> dict[str, DataFrame]:
        return {
            "genre_metrics": self.genre_metrics,
            "decade_stats": self.decade_stats,
            "actor_filmography": self.actor_filmography,
            "director_ratings": self.director_ratings,
            "collaboration_edges": self.collaboration_edges,
        }


def cast_size_quantiles(films: DataFrame, credits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of cast size per release decade (approximate ranks).

    Cast size counts a current film's distinct (person, role) cast credits; films
    without cast count 0.  ``percentile_approx`` keeps a bounded summary per decade,
    with a rank error of at most films / ``accuracy``.
    """
    cast = credits.where(F.col("credit_type") == "cast").select("movie_id", "person_id", "role").distinct()
    sizes = cast.groupBy("movie_id").agg(F.count(F.lit(1)).alias("cast_size"))
    dated = films.where(F.col("release_date").isNotNull()).select(
        "movie_id", decade_of(F.col("release_date")).alias("decade"))
    per_film = dated.join(sizes, "movie_id", "left").withColumn("cast_size", F.coalesce("cast_size", F.lit(0)))
    return per_film.groupBy("decade").agg(
        F.count(F.lit(1)).alias("films"), F.max("cast_size").cast("long").alias("max_cast"),
        F.percentile_approx("cast_size", [0.5, 0.9], accuracy).alias("_q")).select(
        "decade", "films", "max_cast", F.col("_q")[0].cast("long").alias("median_cast"),
        F.col("_q")[1].cast("long").alias("p90_cast"))
