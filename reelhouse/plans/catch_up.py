"""From landed documents to an up-to-date warehouse: missing silver dates first, then every pending date."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.changes import keyed_changes
from reelhouse.plans import silver
from reelhouse.plans.incremental import IncrementalLoader
from reelhouse.session import written
from reelhouse.sources.partitions import replace_dates, write_quarantine
from reelhouse.sources.tables import CatalogTables, OverlaidTables

# Documents and builder of each silver table.  The dates of movies tell what is built, so it is written last.
BUILDERS: dict[str, tuple[str, Callable[[DataFrame], silver.SilverResult]]] = {
    "people": ("credit_docs", silver.silver_people),
    "credits_bridge": ("credit_docs", silver.silver_credits),
    "movie_companies": ("detail_docs", silver.silver_movie_companies),
    "movie_countries": ("detail_docs", silver.silver_movie_countries),
    "movie_languages": ("detail_docs", silver.silver_movie_languages),
    "movies": ("detail_docs", silver.silver_movies),
}


def _with_built(tables: CatalogTables, name: str, out: str) -> DataFrame:
    given = tables[name]
    return given.unionByName(given.sparkSession.read.schema(given.schema).parquet(f"{out}/silver/{name}"))


def build_missing_silver(tables: CatalogTables, out: str) -> CatalogTables:
    """Write silver for the documents dated after the latest silver date; returns the catalog with those dates.

    Documents of earlier dates play no part, even if they landed late.  The dates are stored under
    ``out``, where the next call finds them.
    """
    for name in BUILDERS:
        tables[name].limit(0).write.mode("append").partitionBy("ingestion_date").parquet(f"{out}/silver/{name}")
    grown = OverlaidTables(tables, {name: partial(_with_built, tables, name, out) for name in BUILDERS})
    latest = grown["movies"].agg(F.max("ingestion_date")).first()[0]
    for name, (documents, build) in BUILDERS.items():
        docs = tables[documents]
        result = build(docs if latest is None else docs.where(F.col("ingestion_date") > F.lit(latest)))
        rows = result.rows.withColumn("written_at", F.current_timestamp())
        replace_dates(rows.hint("rebalance", "ingestion_date"), f"{out}/silver/{name}")
        if result.rejects is not None:
            write_quarantine(result.rejects, f"{out}/quarantine/{name}")
    return grown


def catalog_catch_up(tables: CatalogTables, out: str) -> DataFrame:
    """Bring the warehouse stored under ``out`` up to date with every landed document.

    One row per film of the warehouse: (movie_id, title, status, genre_count, credit_count), where
    ``status`` is new, updated or same as before the run.
    """
    loader = IncrementalLoader(tables.spark, tables, f"{out}/warehouse")
    stored_anew = loader.bootstrap()
    before = written(loader.warehouse()["dim_movie"], "films-before")
    loader.tables = build_missing_silver(tables, out)
    if not loader.run_together()["load_dimensions"] and stored_anew:
        loader.renew_slugs()
    stored = loader.warehouse()
    films = stored["dim_movie"]
    status = F.when(F.col("change") == "added", "new").when(F.col("change") == "changed", "updated").otherwise("same")
    changes = keyed_changes(before, films, ["movie_id"], [c for c in films.columns if c != "movie_id"])
    genres = stored["fact_movie_metrics"].groupBy("movie_id").agg(F.count_distinct("genre_id").alias("genre_count"))
    credits = stored["fact_credit"].groupBy("movie_id").agg(F.count(F.lit(1)).alias("credit_count"))
    return (changes.select("movie_id", F.col("after.title").alias("title"), status.alias("status"))
            .join(genres, "movie_id", "left").join(credits, "movie_id", "left")
            .na.fill(0, ["genre_count", "credit_count"]))
