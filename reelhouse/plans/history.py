"""The film dimension with its history: when each film's catalog data changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.plans.warehouse import eligible_movies

TRACKED = ["title", "release_date", "runtime", "budget", "revenue", "status", "collection_id"]


def film_history(movies: DataFrame) -> DataFrame:
    """One row per film and period in which all tracked columns stayed the same from load to load.

    A version equal to the one before it extends the period; a value that returns after a
    change starts a new one.  Two nulls are equal.  A film has at most one version per load
    date, so its window stays small.
    """
    versions = eligible_movies(movies).select("movie_id", *TRACKED, "ingestion_date").distinct()
    by_date = Window.partitionBy("movie_id").orderBy("ingestion_date", *TRACKED)
    now = F.struct(*TRACKED)
    starts = versions.withColumn("_same", now.eqNullSafe(F.lag(now).over(by_date))).where(~F.col("_same"))
    next_start = F.lead("ingestion_date").over(by_date)
    return starts.select(
        "movie_id", F.row_number().over(by_date).alias("version"), *TRACKED,
        F.col("ingestion_date").alias("valid_from"), next_start.alias("valid_to"), next_start.isNull().alias("is_current"))
