"""Composed runs: the daily end-to-end run, the dashboard refresh, revenue from raw.

These are plain compositions of the silver, quality, gold and warehouse plans with
writes at the edges; there is no scheduler.  A rerun replaces exactly the folder
of its date, also by an empty result; every warehouse table is a new snapshot version.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import analytics, quality
from reelhouse.plans import gold as gold_plans
from reelhouse.plans import silver as silver_plans
from reelhouse.plans.warehouse import SilverTables, Warehouse
from reelhouse.sources.partitions import replace_date
from reelhouse.sources.snapshots import SnapshotStore
from reelhouse.sources.tables import CatalogTables


def silver_for_date(tables: CatalogTables, day: datetime.date) -> dict[str, DataFrame]:
    """The seven silver tables of one landing date (genres: latest list up to that date)."""
    on_day = F.col("ingestion_date") == F.lit(day).cast("date")
    details = tables["detail_docs"].where(on_day)
    credits = tables["credit_docs"].where(on_day)
    genre_docs = tables["genre_docs"].where(F.col("ingestion_date") <= F.lit(day).cast("date"))
    latest_list = genre_docs.agg(F.max("ingestion_date").alias("_d"))
    genre_docs = genre_docs.join(latest_list, F.col("ingestion_date") == F.col("_d"), "left_semi")
    return {
        "movies": silver_plans.silver_movies(details).rows,
        "people": silver_plans.silver_people(credits).rows,
        "credits_bridge": silver_plans.silver_credits(credits).rows,
        "genres": silver_plans.silver_genres(genre_docs).rows,
        "movie_companies": silver_plans.silver_movie_companies(details).rows,
        "movie_countries": silver_plans.silver_movie_countries(details).rows,
        "movie_languages": silver_plans.silver_movie_languages(details).rows,
    }


def _silver_tables(tables: CatalogTables, silver: dict[str, DataFrame], day: datetime.date) -> SilverTables:
    return SilverTables(tables, genre_until=day, overrides={
        "movies": silver["movies"], "people": silver["people"], "credits_bridge": silver["credits_bridge"],
        "genres": silver["genres"], "movie_companies": silver["movie_companies"],
        "movie_countries": silver["movie_countries"], "movie_languages": silver["movie_languages"]})


def end_to_end_run(spark: SparkSession, tables: CatalogTables, day: datetime.date, out: str) -> DataFrame:
    """Silver, silver checks, gold, an empty warehouse loaded with ``day``, warehouse checks.

    Returns (stage, table_name, rows) for every table written.  A rerun writes the
    same partitions and snapshot contents again.
    """
    out = out.rstrip("/")
    counts: list[tuple[str, str, int]] = []

    def record(stage: str, name: str, path: str, dated: bool = True) -> None:
        df = spark.read.parquet(path)
        if dated and "ingestion_date" in df.columns:
            df = df.where(F.col("ingestion_date") == F.lit(day).cast("date"))
        counts.append((stage, name, df.count()))

    silver = silver_for_date(tables, day)
    for name, df in silver.items():
        replace_date(df, f"{out}/silver/{name}", day)
        record("silver", f"silver_{name}", f"{out}/silver/{name}")

    def stored_day(layer: str, name: str) -> DataFrame:
        return spark.read.parquet(f"{out}/{layer}/{name}").where(F.col("ingestion_date") == F.lit(day).cast("date"))

    stored_silver = {name: stored_day("silver", name) for name in silver}

    suite = quality.silver_suite(stored_silver)
    replace_date(suite.results, f"{out}/checks/silver", day)
    record("silver_checks", "dq_silver_suite", f"{out}/checks/silver")
    replace_date(suite.quarantine, f"{out}/quarantine/silver", day)

    silver_tables = _silver_tables(tables, stored_silver, day)
    gold = gold_plans.Gold(silver_tables)
    for name, df in {**gold.datasets(), "key_credits": gold.key_credits}.items():
        replace_date(df, f"{out}/gold/{name}", day)
        record("gold", f"gold_{name}" if name != "key_credits" else name, f"{out}/gold/{name}")

    store = SnapshotStore(spark, f"{out}/warehouse/ingestion_date={day.isoformat()}")
    wh = Warehouse(silver_tables)
    for name, df in wh.tables().items():
        store.write(name, df)
        store.prune(name)
        record("warehouse", name, store.latest_path(name), dated=False)
    stored = Warehouse(silver_tables, {name: store.read(name) for name in wh.tables()})
    checks = quality.warehouse_suite(spark, stored, tables["detail_docs"].where(
        F.col("ingestion_date") == F.lit(day).cast("date")), tables["credit_docs"].where(
        F.col("ingestion_date") == F.lit(day).cast("date")), silver_tables.genre_docs, date=day,
        silver_films=stored_silver["movies"], gold={name: stored_day("gold", name) for name in gold.datasets()})
    replace_date(checks, f"{out}/checks/warehouse", day)
    record("warehouse_checks", "dq_warehouse_suite", f"{out}/checks/warehouse")
    return spark.createDataFrame(counts, "stage string, table_name string, rows long")


DASHBOARD = {
    "movies_by_decade": analytics.movies_by_decade,
    "revenue_by_genre": analytics.revenue_by_genre,
    "studio_output_by_decade": analytics.studio_output_by_decade,
    "top_studios_by_revenue": analytics.top_studios_by_revenue,
}
DASHBOARD_INPUTS = ["dim_movie", "dim_genre", "dim_company", "dim_person", "dim_collection",
                    "fact_movie_metrics", "bridge_movie_company"]


def dashboard_refresh(spark: SparkSession, wh: Warehouse, out: str) -> DataFrame:
    """Write the four dashboard tables from one snapshot of the warehouse.

    The warehouse tables they read are first written as one snapshot and read back,
    so all four results describe the same state even if loads continue meanwhile.
    """
    store = SnapshotStore(spark, f"{out.rstrip('/')}/snapshot")
    for name in DASHBOARD_INPUTS:
        store.write(name, getattr(wh, name))
    store.write("slugs", wh.slugs)
    snapshot = Warehouse(wh.silver, {name: store.read(name) for name in [*DASHBOARD_INPUTS, "slugs"]})
    return write_dashboard(snapshot, out)


def write_dashboard(wh: Warehouse, out: str) -> DataFrame:
    """Write the four dashboard tables from stored warehouse tables: (query_name, rows)."""
    counts = []
    for name, query in DASHBOARD.items():
        path = f"{out.rstrip('/')}/dashboard/{name}"
        query(wh).write.mode("overwrite").parquet(path)
        counts.append((name, wh.spark.read.parquet(path).count()))
    return wh.spark.createDataFrame(counts, "query_name string, rows long")


def revenue_by_genre_from_raw(tables: CatalogTables) -> DataFrame:
    """Revenue by genre from landed film documents through silver and the warehouse rules."""
    silver = SilverTables(tables, overrides={
        "movies": silver_plans.silver_movies(tables["detail_docs"]).rows,
        "genres": silver_plans.silver_genres(tables["genre_docs"]).rows})
    return analytics.revenue_by_genre(Warehouse(silver))
