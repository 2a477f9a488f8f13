"""Incremental warehouse loading driven by silver partitions and loader watermarks.

Two loaders progress independently: ``load_dimensions`` merges the dimension tables,
``load_facts`` the facts and bridges.  Each records the last silver date it finished
in the control table; a date at or before the watermark is never picked up again,
even if its partition was written later (a late partition).

A run loads the pending dates one by one in ascending order; for each date it merges
that date's rows into the stored tables, rewriting only the parts that hold one of its
keys (see ``sources.keyed``), and only then advances the watermark, so a run that stops
half-way resumes after the last finished date and a partly written date is simply
merged again.  Rows that break a key constraint are never published.  Each stored dimension carries ``_since``, the first date its key was
loaded, so facts of date d resolve against the dimension "as loaded up to d" with a
single join, even when the dimension loader has already moved further.

Only the list of pending dates (one value per partition) reaches the driver.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.merge import upsert
from reelhouse.operators.resolve import key_registry
from reelhouse.plans import quality
from reelhouse.plans import silver as silver_plans
from reelhouse.plans import warehouse as W
from reelhouse.session import written
from reelhouse.sources.keyed import KeyedTables
from reelhouse.sources.partitions import replace_date, replace_dates
from reelhouse.sources.snapshots import SnapshotStore
from reelhouse.sources.tables import CatalogTables

LOADERS = ("load_dimensions", "load_facts")

CONTROL_SCHEMA = T.StructType([
    T.StructField("loader_name", T.StringType()),
    T.StructField("last_ingestion_date", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
])

# Stored dimensions: key column, builder over one silver slice, eligible-row filter.
DIMENSIONS = {
    "dim_movie": ("movie_id", lambda s: W.dim_movie(s.movies), lambda s: W.eligible_movies(s.movies)),
    "dim_person": ("person_id", lambda s: W.dim_person(s.people), lambda s: W.eligible_people(s.people)),
    "dim_collection": ("collection_id", lambda s: W.dim_collection(s.movies),
                       lambda s: W.eligible_collections(s.movies)),
    "dim_genre": ("genre_id", lambda s: W.dim_genre(s.genres), lambda s: W.eligible_genres(s.genres)),
    "dim_company": ("company_id", lambda s: W.dim_company(s.companies), lambda s: W.eligible_companies(s.companies)),
    "dim_country": ("country_code", lambda s: W.dim_country(s.countries),
                    lambda s: W.eligible_countries(s.countries)),
    "dim_language": ("language_code", lambda s: W.dim_language(s.languages),
                     lambda s: W.eligible_languages(s.languages)),
}

# Dimensions that store a page address: (entity, key, name column).
SLUGGED = {
    "dim_movie": ("movie", "movie_id", "title"),
    "dim_person": ("person", "person_id", "name"),
    "dim_collection": ("collection", "collection_id", "name"),
    "dim_company": ("company", "company_id", "name"),
}

FACT_KEYS = {
    "fact_movie_metrics": ["movie_id", "date_id", "genre_id"],
    "fact_credit": W.CREDIT_FACT_KEY,
    "bridge_movie_company": ["movie_id", "company_id"],
    "bridge_movie_country": ["movie_id", "country_code", "relation"],
    "bridge_movie_language": ["movie_id", "language_code"],
}


# ---------------------------------------------------------------- reports

def available_dates(movies: DataFrame) -> DataFrame:
    return movies.select("ingestion_date").distinct()


def _loaders(watermarks: DataFrame, loaders=LOADERS) -> DataFrame:
    spark = watermarks.sparkSession
    named = spark.createDataFrame([(n,) for n in loaders], "loader_name string")
    return named.unionByName(watermarks.select("loader_name")).distinct().join(watermarks, "loader_name", "left")


def pending_partitions(movies: DataFrame, watermarks: DataFrame, loaders=LOADERS) -> DataFrame:
    """(loader, date, rank) for every available date strictly after the loader's watermark."""
    dates = available_dates(movies)
    pending = _loaders(watermarks, loaders).crossJoin(dates).where(
        F.col("last_ingestion_date").isNull() | (F.col("ingestion_date") > F.col("last_ingestion_date")))
    from pyspark.sql import Window
    ranked = pending.withColumn("pending_rank", F.row_number().over(
        Window.partitionBy("loader_name").orderBy("ingestion_date")).cast("int"))
    return ranked.select("loader_name", "ingestion_date", "pending_rank")


def partition_writes(movies: DataFrame) -> DataFrame:
    """Per silver date: when its partition was first written and how many rows it holds."""
    return movies.groupBy("ingestion_date").agg(F.min("written_at").alias("first_written_at"),
                                                F.count(F.lit(1)).alias("rows"))


def late_partitions(movies: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Partitions at or before a watermark that were written after the loader ran."""
    writes = partition_writes(movies)
    return (watermarks.crossJoin(writes)
            .where((F.col("ingestion_date") <= F.col("last_ingestion_date"))
                   & (F.col("first_written_at") > F.col("updated_at")))
            .select("loader_name", "ingestion_date", "first_written_at", "rows"))


def loaded_dates(movies: DataFrame, watermarks: DataFrame, loader: str) -> list[datetime.date]:
    """Dates a loader has already loaded: at or before its watermark and written in time."""
    writes = partition_writes(movies)
    mark = watermarks.where(F.col("loader_name") == loader)
    rows = (writes.crossJoin(mark).where((F.col("ingestion_date") <= F.col("last_ingestion_date"))
                                         & (F.col("first_written_at") <= F.col("updated_at")))
            .select("ingestion_date").orderBy("ingestion_date").collect())
    return [r["ingestion_date"] for r in rows]


# ---------------------------------------------------------------- loading

def _with_since(dim: DataFrame, eligible: DataFrame, key: str) -> DataFrame:
    since = key_registry(eligible, key, out="_since")
    return dim.join(since, key, "left")


@dataclass
class LoadRun:
    """Outcome of one incremental run per loader."""

    dates_loaded: dict[str, list[datetime.date]] = field(default_factory=dict)
    stopped: bool = False


class IncrementalLoader:
    """Loads silver partitions into a stored warehouse under ``root``."""

    def __init__(self, spark: SparkSession, tables: CatalogTables, root: str):
        self.spark = spark
        self.tables = tables
        self.store = KeyedTables(spark, root, check=quality.assert_keys)
        self.states = SnapshotStore(spark, f"{root.rstrip('/')}/control")
        self.root = root.rstrip("/")

    # ---- state

    def control(self) -> DataFrame:
        stored = self.states.read("etl_watermarks")
        return stored if stored is not None else self.tables["etl_watermarks"]

    def watermark(self, loader: str) -> datetime.date | None:
        row = self.control().where(F.col("loader_name") == loader).select("last_ingestion_date").collect()
        return row[0][0] if row else None

    def set_watermark(self, loader: str, day: datetime.date) -> None:
        now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        update = self.spark.createDataFrame([(loader, day, now)], CONTROL_SCHEMA)
        merged = upsert(self.control(), update, ["loader_name"])
        self.states.write("etl_watermarks", merged)

    def _silver(self, dates: list[datetime.date], genre_until: datetime.date | None) -> W.SilverTables:
        return W.SilverTables(self.tables, dates, genre_until=genre_until)

    def bootstrap(self) -> bool:
        """Store the warehouse the control table describes, if nothing is stored yet; its slugs come later.

        Each loader has loaded the dates at or before its watermark whose movies
        partition was written no later than the watermark's update time.
        """
        if self.states.exists("etl_watermarks"):
            return False
        movies = self.tables["movies"]
        control = self.tables["etl_watermarks"]
        dim_dates = loaded_dates(movies, control, "load_dimensions")
        fact_dates = loaded_dates(movies, control, "load_facts")
        dims = self._silver(dim_dates, max(dim_dates) if dim_dates else datetime.date(1, 1, 1))
        self.replace_dimensions(dims)
        self.replace_facts(self.facts(self._silver(fact_dates, None)))
        self.states.write("etl_watermarks", control)
        return True

    def _replace(self, name: str, rows: DataFrame) -> Callable[[], object]:
        return lambda: self.store.replace(name, rows, quality.TABLE_KEYS[name])

    def replace_dimensions(self, silver: W.SilverTables) -> None:
        """Store the dimensions anew from all rows of ``silver``; their slugs are still to be assigned."""
        stored = {"dim_date": W.dim_date(self.spark)}
        for name, (key, build, eligible) in DIMENSIONS.items():
            stored[name] = _with_since(build(silver), eligible(silver), key)
            if name in SLUGGED:
                stored[name] = stored[name].withColumn("slug", F.lit(None).cast("string"))
        self._write_all({name: self._replace(name, rows) for name, rows in stored.items()})

    def replace_facts(self, loads: dict[str, W.LoadResult]) -> None:
        self._write_all({name: self._replace(name, load.rows) for name, load in loads.items()})

    # ---- slugs

    def stored_slugs(self) -> DataFrame:
        """(entity, id, slug) of every row of the four dimensions that have a page."""
        parts = [self.store.read(name).select(F.lit(entity).alias("entity"), F.col(key).alias("id"), "slug")
                 for name, (entity, key, _) in SLUGGED.items()]
        return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])

    def renew_slugs(self) -> None:
        """Assign slugs over the whole stored dimensions and store those that are new or different."""
        slugs = written(W.assign_slugs(W.slug_entities(*[self.store.read(name) for name in SLUGGED])), "slugs")
        moved = slugs.join(self.stored_slugs().withColumnRenamed("slug", "stored"), ["entity", "id"])
        moved = written(moved.where(~F.col("slug").eqNullSafe(F.col("stored"))), "moved-slugs")
        self._write_all({name: self._merge(name, moved.where(F.col("entity") == entity)
                                           .select(F.col("id").alias(key), "slug"), ["slug"])
                         for name, (entity, key, _) in SLUGGED.items()})

    # ---- one date

    def _registry(self, dim: str, key: str) -> DataFrame:
        return self.store.read(dim).select(key, F.col("_since").alias(f"{key}_since"))

    def facts(self, silver: W.SilverTables) -> dict[str, W.LoadResult]:
        reg = self._registry
        movie = reg("dim_movie", "movie_id")
        return {
            "fact_movie_metrics": W.fact_movie_metrics(silver.movies, None, movie, reg("dim_genre", "genre_id")),
            "fact_credit": W.fact_credit(silver.credits, None, None, movie, reg("dim_person", "person_id")),
            "bridge_movie_company": W.bridge_movie_company(silver.companies, None, movie,
                                                           reg("dim_company", "company_id")),
            "bridge_movie_country": W.bridge_movie_country(silver.countries, None, movie,
                                                           reg("dim_country", "country_code")),
            "bridge_movie_language": W.bridge_movie_language(silver.languages, None, movie,
                                                             reg("dim_language", "language_code")),
        }

    def _merge(self, name: str, updates: DataFrame, columns: list[str] | None = None) -> Callable[[], object]:
        return lambda: self.store.merge(name, updates, quality.TABLE_KEYS[name], columns)

    def _write_all(self, writes: dict[str, Callable[[], object]], fail_after_tables: int | None = None, day=None) -> None:
        """Write several tables; independent Spark jobs are submitted concurrently.

        With ``fail_after_tables`` only that many tables are written, one by one,
        before the run stops, as a crash part-way through a date would leave it.
        """
        if fail_after_tables is not None:
            for write in list(writes.values())[:fail_after_tables]:
                write()
            raise InterruptedError(f"stopped while loading {day}")
        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            for future in [pool.submit(write) for write in writes.values()]:
                future.result()

    def load_dimensions(self, days: Sequence[datetime.date], fail_after_tables: int | None = None,
                        again: bool = False) -> None:
        """Merge ascending dates into every dimension (genre lists dated up to the last of them).

        With ``again`` some of the dates were loaded before with fewer rows: a key may now be known
        from an earlier date than the stored one.
        """
        silver = self._silver(list(days), days[-1])
        genres = W.SilverTables(self.tables, genre_until=days[-1])
        merges = {}
        for name, (key, build, eligible) in DIMENSIONS.items():
            source = genres if name == "dim_genre" else silver
            update = _with_since(build(source), eligible(source), key)
            kept = {key} if again else {key, "_since"}
            if again:
                known = self.store.read(name).select(key, F.col("_since").alias("_known"))
                update = update.join(known, key, "left").withColumn("_since", F.least("_since", "_known")).drop("_known")
            merges[name] = self._merge(name, update, [c for c in update.columns if c not in kept])
        self._write_all(merges, fail_after_tables, days[0])

    def load_facts(self, days: Sequence[datetime.date], fail_after_tables: int | None = None,
                   again: bool = False) -> None:
        """Merge ascending dates into every fact and bridge; rejects go to the quarantine folder."""
        results = self.facts(self._silver(list(days), None))
        writes = {name: self._merge(name, result.rows) for name, result in results.items()}
        writes |= {f"rejected {name}": partial(self.quarantine, name, result.rejects, *days)
                   for name, result in results.items()}
        self._write_all(writes, fail_after_tables, days[0])

    def quarantine(self, name: str, rejects: DataFrame, *days: datetime.date) -> None:
        """Rejected rows of one table and some dates; a rerun without any clears what an earlier one left."""
        folder = f"{self.root}/quarantine/{name}"
        stored = [day for day in days if self.store.has(f"{folder}/ingestion_date={day.isoformat()}")]
        if stored and len(days) > 1:
            rejects = written(rejects, "rejects")
        for day in stored:
            replace_date(rejects.where(F.col("ingestion_date") == F.lit(day)), folder, day)
        if len(stored) < len(days):
            replace_dates(rejects.where(~F.col("ingestion_date").isin(stored)) if stored else rejects, folder)

    # ---- runs

    def pending(self, loader: str) -> list[datetime.date]:
        rows = (pending_partitions(self.tables["movies"], self.control(), [loader])
                .where(F.col("loader_name") == loader).orderBy("ingestion_date").collect())
        return [r["ingestion_date"] for r in rows]

    def due(self, loader: str) -> list[datetime.date]:
        """Pending dates a loader may load now: facts never run ahead of the dimensions they resolve against."""
        days = self.pending(loader)
        if loader == "load_facts":
            mark = self.watermark("load_dimensions")
            days = [day for day in days if mark is not None and day <= mark]
        return days

    def steps(self) -> dict[str, Callable[..., None]]:
        return {"load_dimensions": self.load_dimensions, "load_facts": self.load_facts}

    def run_together(self) -> dict[str, list[datetime.date]]:
        """Load every pending date with one merge per table.

        The tables end as ``run`` leaves them, for the work of one date instead of many; a run
        that stops half-way loads all of its dates again.
        """
        stored_anew = self.bootstrap()
        loaded = {}
        for loader, load in self.steps().items():
            loaded[loader] = self.due(loader)
            if loaded[loader]:
                load(loaded[loader])
                self.set_watermark(loader, loaded[loader][-1])
        if stored_anew or loaded["load_dimensions"]:
            self.renew_slugs()
        self.prune()
        return loaded

    def run(self, stop_after: int | None = None, fail_partway: bool = False) -> LoadRun:
        """Load every pending date of each loader; optionally stop after ``stop_after`` dates.

        With ``fail_partway`` the date after the stop is left half written, as a
        crash would leave it.
        """
        stored_anew = self.bootstrap()
        outcome = LoadRun()
        steps = self.steps()
        for loader in LOADERS:
            done: list[datetime.date] = []
            for day in self.due(loader):
                if stop_after is not None and len(done) >= stop_after:
                    outcome.stopped = True
                    if fail_partway:
                        try:
                            steps[loader]([day], fail_after_tables=1)
                        except InterruptedError:
                            pass
                    break
                steps[loader]([day])
                self.set_watermark(loader, day)
                done.append(day)
            outcome.dates_loaded[loader] = done
        if stored_anew or outcome.dates_loaded.get("load_dimensions"):
            self.renew_slugs()
        self.prune()
        return outcome

    def prune(self) -> None:
        """Delete what this run wrote and has replaced since."""
        for name in [*DIMENSIONS, *FACT_KEYS]:
            self.store.prune(name)
        self.states.prune("etl_watermarks")

    def warehouse(self) -> dict[str, DataFrame]:
        """The stored tables, without slugs and the bookkeeping column."""
        return {name: self.store.read(name).drop("_since", "slug") for name in [*DIMENSIONS, "dim_date", *FACT_KEYS]}

    def stored_warehouse(self) -> W.Warehouse:
        """The stored tables for queries; only the collaboration fact is still derived from silver."""
        return W.Warehouse(W.SilverTables(self.tables), {**self.warehouse(), "slugs": self.stored_slugs()})


def control_report(loader: IncrementalLoader, counts: dict[str, int], column: str = "dates_loaded") -> DataFrame:
    counted = loader.spark.createDataFrame([(k, int(v)) for k, v in counts.items()], f"loader_name string, {column} long")
    return loader.control().join(counted, "loader_name", "left").select(
        "loader_name", "last_ingestion_date", F.coalesce(F.col(column), F.lit(0)).cast("long").alias(column),
        "updated_at")


def full_load_tables(spark: SparkSession, tables: CatalogTables, dates: list[datetime.date]) -> dict[str, DataFrame]:
    """The bulk warehouse over a set of silver dates, for comparison with incremental runs."""
    genre_until = max(dates) if dates else None
    wh = W.Warehouse(W.SilverTables(tables, dates, genre_until=genre_until))
    return {
        "dim_movie": wh.dim_movie, "dim_person": wh.dim_person, "dim_collection": wh.dim_collection,
        "dim_genre": wh.dim_genre, "dim_company": wh.dim_company, "dim_country": wh.dim_country,
        "dim_language": wh.dim_language, "fact_movie_metrics": wh.fact_movie_metrics, "fact_credit": wh.fact_credit,
        "bridge_movie_company": wh.bridge_movie_company, "bridge_movie_country": wh.bridge_movie_country,
        "bridge_movie_language": wh.bridge_movie_language,
    }


def silver_genre_rows(tables: CatalogTables) -> DataFrame:
    return silver_plans.silver_genres(tables["genre_docs"]).rows
