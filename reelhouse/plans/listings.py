"""Fetch lists from landed listing pages, and the corpus definition.

The daily run chooses its films from listing pages (popular films, or the most-voted
films of each release year).  Over landed pages these become explodes with the page
and array position carried as data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.dedup import keep_greatest, keep_least
from reelhouse.operators.ranking import SortKey, row_number_in


def _stored_once(pages: DataFrame) -> DataFrame:
    """Copies of one stored page (same landed path) count once."""
    return keep_greatest(pages, ["landed_path"], ["ingestion_date"])


def popular_listing_ids(pages: DataFrame, max_pages: int = 5) -> DataFrame:
    """Ordered film ids of popular pages 1..max_pages per date; repeats kept."""
    popular = _stored_once(pages.where(F.col("source") == "popular")).where(F.col("page").between(1, max_pages))
    entries = popular.select("ingestion_date", "page", "landed_path",
                             F.posexplode("results").alias("pos", "r")).where(F.col("r.id").isNotNull())
    # one date's list is bounded by max_pages pages, so a plain window is enough
    numbered = row_number_in(entries, ["ingestion_date"],
                             [SortKey("page"), SortKey("landed_path"), SortKey("pos")])
    return numbered.select("ingestion_date", "position", F.col("r.id").alias("movie_id"),
                           F.col("r.title").alias("title"))


def discover_listing_ids(pages: DataFrame, start_year: int = 1970, end_year: int = 2026,
                         pages_per_year: int | None = None) -> DataFrame:
    """Distinct film ids per date at their first sighting by (year, page, position).

    Within a date and year, pages are read in ascending order and reading stops after
    the first page that is empty or is the last page (``page == total_pages``).
    """
    discover = _stored_once(pages.where(F.col("source") == "discover")).where(
        F.col("discover_year").between(start_year, end_year))
    if pages_per_year is not None:
        discover = discover.where(F.col("page") <= pages_per_year)
    stops = F.coalesce(F.size("results") <= 0, F.lit(True)) | F.coalesce(
        F.col("page") == F.col("total_pages"), F.lit(False))
    year = Window.partitionBy("ingestion_date", "discover_year")
    first_stop = discover.withColumn("_stop", F.min(F.when(stops, F.col("page"))).over(year))
    read = first_stop.where(F.col("_stop").isNull() | (F.col("page") <= F.col("_stop")))
    entries = read.select("ingestion_date", "discover_year", "page", F.posexplode("results").alias("pos", "r")).where(
        F.col("r.id").isNotNull()).select("ingestion_date", F.col("r.id").alias("movie_id"), "discover_year", "page",
                                          "pos")
    first = keep_least(entries, ["ingestion_date", "movie_id"], ["discover_year", "page", "pos"])
    return first.select("ingestion_date", "movie_id", F.col("discover_year").cast("int").alias("first_year"),
                        F.col("page").cast("int").alias("first_page"),
                        (F.col("pos") + 1).cast("int").alias("first_position"))


def fetch_backlog(pages: DataFrame, details: DataFrame, credits: DataFrame) -> DataFrame:
    """Listed films whose details or credits have not landed since a listing last named them.

    A document counts for its ingestion date, whenever its file arrived.
    """
    listed = (pages.select("ingestion_date", F.explode("results.id").alias("movie_id"))
              .where(F.col("movie_id").isNotNull())
              .groupBy("movie_id").agg(F.max("ingestion_date").alias("last_listed")))

    def landed(docs: DataFrame, name: str) -> DataFrame:
        return (docs.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("movie_id"))
                .agg(F.max("ingestion_date").alias(name)))

    def missing(name: str) -> F.Column:
        return F.coalesce(F.col(name) < F.col("last_listed"), F.lit(True))

    both = (listed.join(landed(details, "_details"), "movie_id", "left")
            .join(landed(credits, "_credits"), "movie_id", "left"))
    return both.select("movie_id", "last_listed", missing("_details").alias("details_missing"),
                       missing("_credits").alias("credits_missing")).where("details_missing or credits_missing")


def corpus_selection(films: DataFrame, start_year: int = 1970, end_year: int = 2026, min_votes: int = 300,
                     per_year: int = 20) -> DataFrame:
    """Most-voted current films per release year (``films``: current silver versions)."""
    eligible = films.where(F.col("release_date").isNotNull()).withColumn(
        "release_year", F.year("release_date").cast("int")).where(
        F.col("release_year").between(start_year, end_year) & (F.col("vote_count") >= min_votes))
    ranked = eligible.withColumn("rank", F.row_number().over(
        Window.partitionBy("release_year").orderBy(F.col("vote_count").desc(), F.col("movie_id").asc())).cast("int"))
    # the rank filter becomes a per-partition group limit before the shuffle
    return ranked.where(F.col("rank") <= per_year).select("release_year", "rank", "movie_id", "title", "vote_count")
