"""Named jobs: each takes a Spark session and a catalog folder and returns a DataFrame.

A catalog folder holds the landed document tables and the silver tables as
``<root>/<table>.parquet``.  These functions only wire tables to the plans; all the
work is in ``reelhouse.plans`` and ``reelhouse.streaming``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import (analytics, backfill, catalog, catch_up, fetch, gold, history, incremental, listings, network,
                             profiles, publish, quality, reconciliation, related, replay, runs, silver)
from reelhouse.plans import load_report as reports
from reelhouse.plans.warehouse import SilverTables, Warehouse
from reelhouse.session import fresh_work_dir
from reelhouse.sources import json_files, schemas
from reelhouse.sources.snapshots import SnapshotStore
from reelhouse.sources.tables import CatalogTables, read_table


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.from_folder(spark, root)


def _gold(spark: SparkSession, root: str) -> gold.Gold:
    return gold.Gold(SilverTables(CatalogTables(spark, root)))


# ------------------------------------------------------------------ silver

def silver_movies(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_movies(read_table(spark, root, "detail_docs")).rows


def silver_people(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_people(read_table(spark, root, "credit_docs")).rows


def silver_credits(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_credits(read_table(spark, root, "credit_docs")).rows


def silver_genres(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_genres(read_table(spark, root, "genre_docs")).rows


def silver_movie_companies(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_movie_companies(read_table(spark, root, "detail_docs")).rows


def silver_movie_countries(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_movie_countries(read_table(spark, root, "detail_docs")).rows


def silver_movie_languages(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_movie_languages(read_table(spark, root, "detail_docs")).rows


def credit_orphan_report(spark: SparkSession, root: str) -> DataFrame:
    details = read_table(spark, root, "detail_docs")
    credit_docs = read_table(spark, root, "credit_docs")
    return silver.credit_orphan_report(silver.silver_credits(credit_docs).rows,
                                       silver.silver_movies(details).rows,
                                       silver.silver_people(credit_docs).rows)


# ------------------------------------------------------------------ warehouse

def dim_movie(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_movie


def dim_person(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_person


def dim_collection(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_collection


def dim_genre(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_genre


def dim_company(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_company


def dim_country(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_country


def dim_language(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_language


def assign_slugs(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).slugs


def fact_movie_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fact_movie_metrics


def fact_credit(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fact_credit


def bridge_movie_company(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).bridge_movie_company


def bridge_movie_country(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).bridge_movie_country


def bridge_movie_language(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).bridge_movie_language


def fact_collaboration(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fact_collaboration


def film_history(spark: SparkSession, root: str) -> DataFrame:
    """Every film's periods of unchanged catalog data."""
    return history.film_history(read_table(spark, root, "movies"))


def load_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load all facts and bridges into ``out`` and account for every silver row."""
    store = SnapshotStore(spark, out or fresh_work_dir(spark, "loads"))
    return reports.load_report(SilverTables(CatalogTables(spark, root)), store)


# ------------------------------------------------------------------ gold

def gold_genre_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root).genre_metrics


def gold_decade_stats(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root).decade_stats


def gold_actor_filmography(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root).actor_filmography


def gold_director_ratings(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root).director_ratings


def key_credits(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root).key_credits


def gold_collaboration_edges(spark: SparkSession, root: str) -> DataFrame:
    return _gold(spark, root).collaboration_edges


def gold_backfill(spark: SparkSession, root: str, days: list[datetime.date] | None = None,
                  out: str | None = None) -> DataFrame:
    """Write the gold datasets of every silver date (or of ``days``) to ``out`` and check what was written."""
    return backfill.gold_backfill(CatalogTables(spark, root), out or fresh_work_dir(spark, "gold"), days)


# ------------------------------------------------------------------ analytics

def movies_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return analytics.movies_by_decade(_wh(spark, root))


def revenue_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_by_genre(_wh(spark, root))


def studio_output_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return analytics.studio_output_by_decade(_wh(spark, root))


def top_studios_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_studios_by_revenue(_wh(spark, root))


def top_rated_directors(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_rated_directors(_wh(spark, root))


def most_productive_actors(spark: SparkSession, root: str) -> DataFrame:
    return analytics.most_productive_actors(_wh(spark, root))


def director_trend_over_time(spark: SparkSession, root: str) -> DataFrame:
    return analytics.director_trend_over_time(_wh(spark, root))


def genre_growth_over_time(spark: SparkSession, root: str) -> DataFrame:
    return analytics.genre_growth_over_time(_wh(spark, root))


def department_reach(spark: SparkSession, root: str) -> DataFrame:
    return analytics.department_reach(_wh(spark, root))


def actor_collaboration_frequency(spark: SparkSession, root: str) -> DataFrame:
    return analytics.actor_collaboration_frequency(_wh(spark, root))


def signature_partnerships(spark: SparkSession, root: str) -> DataFrame:
    return analytics.signature_partnerships(_wh(spark, root))


def language_reach(spark: SparkSession, root: str) -> DataFrame:
    return analytics.language_reach(_wh(spark, root))


def country_output_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return analytics.country_output_by_decade(_wh(spark, root))


# ------------------------------------------------------------------ catalog reads

def catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_summary(_wh(spark, root))


def top_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    return catalog.top_rated_movies(_wh(spark, root))


def newest_movies(spark: SparkSession, root: str, mosaic: bool = False) -> DataFrame:
    return catalog.newest_movies(_wh(spark, root), mosaic)


def movie_search(spark: SparkSession, root: str, q: str = "", sort: str = "release", page=1) -> DataFrame:
    return catalog.movie_search(_wh(spark, root), q, sort, page)


def person_search(spark: SparkSession, root: str, q: str = "", sort: str = "popularity", gender=None,
                  known_for=None, page=1) -> DataFrame:
    return catalog.person_search(_wh(spark, root), q, sort, gender, known_for, page)


def people_by_department(spark: SparkSession, root: str, department: str = "Acting", q: str = "",
                         sort: str = "popularity", gender=None, known_for=None, page=1) -> DataFrame:
    return catalog.people_by_department(_wh(spark, root), department, q, sort, gender, known_for, page)


def studio_search(spark: SparkSession, root: str, q: str = "", sort: str = "film_count", page=1) -> DataFrame:
    return catalog.studio_search(_wh(spark, root), q, sort, page)


def studio_filmography(spark: SparkSession, root: str, slug: str | None = None, q: str = "",
                       sort: str = "release", page=1) -> DataFrame:
    """Films of one studio; without a slug, the studio with the most films."""
    wh = _wh(spark, root)
    if slug is None:
        slug = catalog.busiest_studio_slug(wh) or ""
    return catalog.studio_filmography(wh, slug, q, sort, page)


def catalog_export(spark: SparkSession, root: str, image_base: str = "https://images.example.org/t/p",
                   size: str = "w342", title_base: str = "https://www.imdb.com/title/") -> DataFrame:
    return catalog.catalog_export(_wh(spark, root), image_base, size, title_base)


# ------------------------------------------------------------------ profiles

def movie_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.movie_profile(_wh(spark, root))


def movie_cast(spark: SparkSession, root: str) -> DataFrame:
    return profiles.movie_cast(_wh(spark, root))


def movie_crew_merged(spark: SparkSession, root: str) -> DataFrame:
    return profiles.movie_crew_merged(_wh(spark, root))


def movie_crew_by_department(spark: SparkSession, root: str) -> DataFrame:
    return profiles.movie_crew_by_department(_wh(spark, root))


def person_filmography(spark: SparkSession, root: str) -> DataFrame:
    return profiles.person_filmography(_wh(spark, root))


def person_profile(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    return profiles.person_profile(_wh(spark, root), as_of_year)


def studio_profile(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    return profiles.studio_profile(_wh(spark, root), as_of_year)


def collection_profile(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    return profiles.collection_profile(_wh(spark, root), as_of_year)


def person_collaborators(spark: SparkSession, root: str) -> DataFrame:
    return profiles.person_collaborators(_wh(spark, root))


def activity_period(spark: SparkSession, root: str, as_of_year: int | None = None) -> DataFrame:
    return profiles.activity_period(_wh(spark, root), as_of_year)


def related_films(spark: SparkSession, root: str) -> DataFrame:
    """The ten films closest to each film by the key people they share."""
    return related.related_films(_gold(spark, root).key_credits, _wh(spark, root).dim_movie)


# ------------------------------------------------------------------ listings and corpus

def popular_listing_ids(spark: SparkSession, root: str, max_pages: int = 5) -> DataFrame:
    return listings.popular_listing_ids(read_table(spark, root, "listing_pages"), max_pages)


def discover_listing_ids(spark: SparkSession, root: str, start_year: int = 1970, end_year: int = 2026,
                         pages_per_year: int | None = None) -> DataFrame:
    return listings.discover_listing_ids(read_table(spark, root, "listing_pages"), start_year, end_year,
                                         pages_per_year)


def fetch_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Listed films to fetch again: their details or credits never landed since."""
    return listings.fetch_backlog(*[read_table(spark, root, t) for t in ("listing_pages", "detail_docs", "credit_docs")])


def corpus_selection(spark: SparkSession, root: str, start_year: int = 1970, end_year: int = 2026,
                     min_votes: int = 300, per_year: int = 20) -> DataFrame:
    films = gold.current_films(read_table(spark, root, "movies"), gold.FILM_MEASURES)
    return listings.corpus_selection(films, start_year, end_year, min_votes, per_year)


# ------------------------------------------------------------------ graph and statistics

def collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    return network.collaboration_components(_gold(spark, root).collaboration_edges)


def degrees_of_separation(spark: SparkSession, root: str, source_person_id: int | None = None) -> DataFrame:
    """Hops from one person; without a source, from the best-connected person."""
    g = _gold(spark, root)
    edges = g.collaboration_edges
    if source_person_id is None:
        source_person_id = network.best_connected_person(edges)
    people = g.key_credits.select("person_id").distinct()
    return network.degrees_of_separation(edges, people, source_person_id if source_person_id is not None else -1)


def approx_department_reach(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_department_reach(_wh(spark, root))


def cast_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    g = _gold(spark, root)
    return gold.cast_size_quantiles(g.films, g.credits)


# ------------------------------------------------------------------ quality

def dq_silver_suite(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    silver_tables = SilverTables(CatalogTables(spark, root))
    return quality.silver_suite(quality.silver_entities(silver_tables), strict).results


def dq_fk_integrity(spark: SparkSession, root: str) -> DataFrame:
    return quality.fk_integrity(_wh(spark, root).tables(with_slugs=False))


def dq_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.constraint_report(_wh(spark, root).tables())


def dq_warehouse_suite(spark: SparkSession, root: str) -> DataFrame:
    tables = CatalogTables(spark, root)
    wh = Warehouse(SilverTables(tables))
    return quality.warehouse_suite(spark, wh, tables["detail_docs"], tables["credit_docs"], tables["genre_docs"])


# ------------------------------------------------------------------ landing, incremental, runs

def json_landing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land every detail and credit document as one JSON file; rows describe the files."""
    out = out or fresh_work_dir(spark, "landing")
    details = json_files.land_documents(read_table(spark, root, "detail_docs"), out, schemas.DETAIL_JSON)
    credits = json_files.land_documents(read_table(spark, root, "credit_docs"), out, schemas.CREDIT_JSON)
    landed = details.unionByName(credits)
    # materialise once: the files are written exactly when this table is
    return _materialise(spark, landed, "landed-files")


def _materialise(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = fresh_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def pending_partitions(spark: SparkSession, root: str) -> DataFrame:
    return incremental.pending_partitions(read_table(spark, root, "movies"), read_table(spark, root, "etl_watermarks"))


def late_partition_report(spark: SparkSession, root: str) -> DataFrame:
    return incremental.late_partitions(read_table(spark, root, "movies"), read_table(spark, root, "etl_watermarks"))


def incremental_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load every pending silver date into a warehouse stored under ``out``."""
    loader = incremental.IncrementalLoader(spark, CatalogTables(spark, root), out or fresh_work_dir(spark, "warehouse"))
    run = loader.run()
    return incremental.control_report(loader, {k: len(v) for k, v in run.dates_loaded.items()})


def incremental_resume(spark: SparkSession, root: str, stop_after: int = 2, out: str | None = None) -> DataFrame:
    """A run stopped after ``stop_after`` dates per loader (next date half written), then resumed."""
    loader = incremental.IncrementalLoader(spark, CatalogTables(spark, root), out or fresh_work_dir(spark, "warehouse"))
    first = loader.run(stop_after=stop_after, fail_partway=True)
    second = loader.run()
    totals = {k: len(first.dates_loaded.get(k, [])) + len(second.dates_loaded.get(k, [])) for k in incremental.LOADERS}
    return incremental.control_report(loader, totals, "dates_loaded_total").drop("updated_at")


def site_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The nightly site refresh over the warehouse stored under ``out``; rows are its pages."""
    out = out or fresh_work_dir(spark, "site")
    return publish.site_publish(incremental.IncrementalLoader(spark, CatalogTables(spark, root), f"{out}/warehouse"), out)


def warehouse_rebuild(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the warehouse stored under ``out`` from all silver history; rows tell how far it had drifted."""
    out = out or fresh_work_dir(spark, "warehouse")
    return publish.warehouse_rebuild(incremental.IncrementalLoader(spark, CatalogTables(spark, root), out))


def catalog_catch_up(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build silver for newly landed dates and load the warehouse stored under ``out``; rows are its films."""
    return catch_up.catalog_catch_up(CatalogTables(spark, root), out or fresh_work_dir(spark, "catalog"))


def credit_reconciliation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Films per job in the landed credit documents, and how many of them the warehouse stores or rejects."""
    return reconciliation.credit_reconciliation(read_table(spark, root, "detail_docs"), read_table(spark, root, "credit_docs"),
                                                SnapshotStore(spark, out or fresh_work_dir(spark, "reconciliation")))


def quarantine_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load all silver dates, then store the rejected rows whose missing film, person or studio came later."""
    return replay.quarantine_replay(SilverTables(CatalogTables(spark, root)),
                                    SnapshotStore(spark, out or fresh_work_dir(spark, "replay")))


def collaboration_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add the pending silver dates to the collaboration graph stored under ``out``; rows are the edges that differ."""
    return network.collaboration_refresh(CatalogTables(spark, root), SnapshotStore(spark, out or fresh_work_dir(spark, "graph")))


def end_to_end_run(spark: SparkSession, root: str, day=None, out: str | None = None) -> DataFrame:
    """The daily run for one landing date (default: the latest landed date)."""
    tables = CatalogTables(spark, root)
    if day is None:
        day = tables["detail_docs"].agg(F.max("ingestion_date")).collect()[0][0]
    elif isinstance(day, str):
        day = datetime.date.fromisoformat(day)
    return runs.end_to_end_run(spark, tables, day, out or fresh_work_dir(spark, "daily-run"))


def revenue_by_genre_from_raw(spark: SparkSession, root: str) -> DataFrame:
    return runs.revenue_by_genre_from_raw(CatalogTables(spark, root))


def dashboard_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return runs.dashboard_refresh(spark, _wh(spark, root), out or fresh_work_dir(spark, "dashboard"))


def keyed_fetch(spark: SparkSession, root: str, partitions: int = 8) -> DataFrame:
    """Fetch the details and credits of the popular fetch list from a landed copy of the catalog."""
    landing = fresh_work_dir(spark, "catalog-copy")
    landed = json_landing(spark, root, landing)
    landed.count()
    fetch_list = listings.popular_listing_ids(read_table(spark, root, "listing_pages"))
    requests = fetch.listing_requests(fetch_list, landed)
    return fetch.fetch(requests, fetch.LandedFetcher(json_files.qualified(spark, landing)), partitions=partitions)
