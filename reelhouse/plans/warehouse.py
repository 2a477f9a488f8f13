"""Star-schema warehouse built from silver tables by key merges in date order.

The warehouse of a set of silver dates is what loading those dates one by one, in
ascending order, dimensions before facts, would leave behind.  Each rule is stated
over all dates at once:

* a dimension keeps, per key, its row from the latest eligible date (a merge that
  overwrites every column and never deletes);
* a fact or bridge row of date d resolves its keys against the dimensions as loaded
  up to d, i.e. against each key's first eligible date (``operators.resolve``);
* facts merge by key too, so each key keeps its accepted row of the latest date,
  and stale keys of earlier dates stay.

Nothing iterates over dates: every table is one plan over all silver partitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.casting import half_away
from reelhouse.functions.labels import in_calendar
from reelhouse.functions.text import ascii_fold, dash_slug, is_ascii
from reelhouse.operators.dedup import keep_greatest, keep_least
from reelhouse.operators.resolve import first_failure, key_registry, mark_known
from reelhouse.plans import silver as silver_plans
from reelhouse.sources.tables import CatalogTables

DIM_MOVIE_COLUMNS = ["movie_id", "title", "release_date", "runtime", "budget", "revenue", "original_language",
                     "status", "overview", "tagline", "poster_path", "backdrop_path", "collection_id", "imdb_id",
                     "original_title", "homepage"]
DIM_PERSON_COLUMNS = ["person_id", "name", "gender", "popularity", "profile_path", "known_for_department"]

# Crew jobs that make a credit count for collaboration pairs.
KEY_CREW_JOBS = ["Director", "Screenplay", "Writer", "Story", "Original Music Composer",
                 "Director of Photography", "Editor", "Production Design", "Producer"]


class SilverTables:
    """The silver tables a warehouse load reads, restricted to a set of dates if given.

    ``dates`` (a list of partition dates) limits every table to those partitions with
    a literal ``IN`` filter, which reaches the Parquet scan (partition pruning on a
    partitioned layout, row-group statistics otherwise); the genre list is built from
    the landed genre documents, up to ``genre_until`` when given.
    """

    def __init__(self, tables: CatalogTables, dates: list | None = None, genre_until=None,
                 overrides: dict[str, DataFrame] | None = None):
        self.tables = tables
        self.dates = dates
        self.genre_until = genre_until
        self.overrides = overrides or {}

    @property
    def spark(self):
        return self.tables.spark

    def _dated(self, name: str) -> DataFrame:
        df = self.overrides[name] if name in self.overrides else self.tables[name]
        if "written_at" in df.columns:
            df = df.drop("written_at")
        if self.dates is not None:
            df = df.where(F.col("ingestion_date").isin(list(self.dates)))
        return df

    @cached_property
    def movies(self) -> DataFrame:
        return self._dated("movies")

    @cached_property
    def people(self) -> DataFrame:
        return self._dated("people")

    @cached_property
    def credits(self) -> DataFrame:
        return self._dated("credits_bridge")

    @cached_property
    def companies(self) -> DataFrame:
        return self._dated("movie_companies")

    @cached_property
    def countries(self) -> DataFrame:
        return self._dated("movie_countries")

    @cached_property
    def languages(self) -> DataFrame:
        return self._dated("movie_languages")

    @cached_property
    def genre_docs(self) -> DataFrame:
        docs = self.tables["genre_docs"]
        return docs if self.genre_until is None else docs.where(
            F.col("ingestion_date") <= F.lit(str(self.genre_until)).cast("date"))

    @cached_property
    def genres(self) -> DataFrame:
        return self.overrides["genres"] if "genres" in self.overrides else silver_plans.silver_genres(self.genre_docs).rows


@dataclass
class LoadResult:
    """Rows a loader keeps and the rows it quarantines (with ``rejection_reason``).

    ``accepted`` has the rows of every date before they merge by key.
    """

    rows: DataFrame
    rejects: DataFrame
    accepted: DataFrame | None = None


# ---------------------------------------------------------------- dimensions

def eligible_movies(movies: DataFrame) -> DataFrame:
    return movies.where(F.col("movie_id").isNotNull() & F.col("title").isNotNull())


def dim_movie(movies: DataFrame) -> DataFrame:
    """Latest eligible version of each film (null titles are not eligible)."""
    rows = eligible_movies(movies).select(*DIM_MOVIE_COLUMNS, "ingestion_date")
    latest = keep_greatest(rows, ["movie_id"], ["ingestion_date"])
    return latest.select(*DIM_MOVIE_COLUMNS)


def dim_movie_rejects(movies: DataFrame) -> DataFrame:
    return movies.where(F.col("title").isNull()).withColumn("rejection_reason", F.lit("null title"))


def eligible_people(people: DataFrame) -> DataFrame:
    return people.where(F.col("person_id").isNotNull() & F.col("name").isNotNull())


def dim_person(people: DataFrame) -> DataFrame:
    """Latest named version of each person; popularity stored at four places."""
    rows = eligible_people(people).select(*DIM_PERSON_COLUMNS, "ingestion_date")
    latest = keep_greatest(rows, ["person_id"], ["ingestion_date"])
    return latest.select("person_id", "name", "gender", half_away(F.col("popularity"), 4, 10).alias("popularity"),
                         "profile_path", "known_for_department")


def eligible_collections(movies: DataFrame) -> DataFrame:
    return movies.where(F.col("collection_id").isNotNull() & F.col("collection_name").isNotNull())


def dim_collection(movies: DataFrame) -> DataFrame:
    latest = keep_greatest(eligible_collections(movies), ["collection_id"],
                           ["ingestion_date", "collection_name", "collection_poster_path"],
                           ["collection_name", "collection_poster_path"])
    return latest.select("collection_id", F.col("collection_name").alias("name"),
                         F.col("collection_poster_path").alias("poster_path"))


def eligible_genres(genres: DataFrame) -> DataFrame:
    return genres.where(F.col("genre_id").isNotNull() & F.col("genre_name").isNotNull())


def dim_genre(genres: DataFrame) -> DataFrame:
    latest = keep_greatest(eligible_genres(genres), ["genre_id"], ["ingestion_date"], ["genre_name"])
    return latest.select("genre_id", "genre_name")


def eligible_companies(companies: DataFrame) -> DataFrame:
    return companies.where(F.col("company_id").isNotNull() & F.col("company_name").isNotNull())


def dim_company(companies: DataFrame) -> DataFrame:
    latest = keep_greatest(eligible_companies(companies), ["company_id"],
                           ["ingestion_date", "company_name", "logo_path", "origin_country"],
                           ["company_name", "logo_path", "origin_country"])
    return latest.select("company_id", F.col("company_name").alias("name"), "logo_path", "origin_country")


def eligible_countries(countries: DataFrame) -> DataFrame:
    return countries.where(F.col("country_code").isNotNull() & F.col("country_name").isNotNull())


def dim_country(countries: DataFrame) -> DataFrame:
    latest = keep_greatest(eligible_countries(countries), ["country_code"], ["ingestion_date", "country_name"],
                           ["country_name"])
    return latest.select("country_code", F.col("country_name").alias("name"))


def eligible_languages(languages: DataFrame) -> DataFrame:
    return languages.where(F.col("language_code").isNotNull() & F.col("language_name").isNotNull())


def dim_language(languages: DataFrame) -> DataFrame:
    latest = keep_greatest(eligible_languages(languages), ["language_code"],
                           ["ingestion_date", "language_name", "english_name"], ["language_name", "english_name"])
    return latest.select("language_code", F.col("language_name").alias("name"), "english_name")


def dim_date(spark, start: str = "1900-01-01", end: str = "2035-12-31") -> DataFrame:
    """Inclusive daily calendar with a yyyymmdd key; generated, never read."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
                                 .alias("full_date"))
    return days.select(
        date_key(F.col("full_date")).alias("date_id"), "full_date",
        F.year("full_date").alias("year"), F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"), (F.floor(F.year("full_date") / 10) * 10).cast("int").alias("decade"))


def date_key(day) -> "F.Column":
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


# ---------------------------------------------------------------- slugs

def slug_entities(movies: DataFrame, people: DataFrame, collections: DataFrame, companies: DataFrame) -> DataFrame:
    """(entity, id, name) of every dimension row that carries a slug."""
    return (movies.select(F.lit("movie").alias("entity"), F.col("movie_id").alias("id"), F.col("title").alias("name"))
            .unionByName(people.select(F.lit("person").alias("entity"), F.col("person_id").alias("id"), "name"))
            .unionByName(collections.select(F.lit("collection").alias("entity"), F.col("collection_id").alias("id"),
                                            "name"))
            .unionByName(companies.select(F.lit("company").alias("entity"), F.col("company_id").alias("id"), "name")))


def assign_slugs(entities: DataFrame) -> DataFrame:
    """Unique URL slug per (entity, id).

    Entities sharing a base are numbered by id: the first keeps the base, the k-th
    gets ``base-k``.  When a numbered slug still equals another candidate, the
    smallest id keeps it and the others get ``candidate--id`` (no base contains
    ``--``, so these never clash).  Numbering uses ``split_row_number``, so a base
    shared by a large share of all names (``untitled``) is ranked in parallel.
    """
    from reelhouse.operators.ranking import SortKey, split_row_number

    # only non-ASCII names go through the Python decomposition; the rest stays in the JVM
    plain = entities.where(is_ascii(F.col("name"))).withColumn("base", dash_slug(F.col("name")))
    folded = entities.where(~is_ascii(F.col("name"))).withColumn("base", dash_slug(ascii_fold(F.col("name"))))
    based = plain.unionByName(folded)
    numbered = split_row_number(based, ["entity", "base"], [SortKey("id")], F.col("id"), out="_k")
    candidate = numbered.withColumn(
        "candidate", F.when(F.col("_k") == 1, F.col("base")).otherwise(F.concat_ws("-", "base", F.col("_k"))))
    owner = candidate.groupBy("entity", "candidate").agg(F.min("id").alias("_owner"))
    resolved = candidate.join(owner, ["entity", "candidate"], "inner")
    slug = F.when(F.col("id") == F.col("_owner"), F.col("candidate")).otherwise(
        F.concat(F.col("candidate"), F.lit("--"), F.col("id").cast("string")))
    return resolved.select("entity", "id", slug.alias("slug"))


# ---------------------------------------------------------------- facts

def check_films(movies: DataFrame, movie_registry: DataFrame) -> DataFrame:
    """Each distinct film row with its ``rejection_reason``, null if it loads."""
    return judge_films(movies.select("movie_id", "release_date", "genre_ids", "vote_average", "vote_count", "revenue",
                                     "budget", "popularity", "ingestion_date").distinct(), movie_registry)


def judge_films(films: DataFrame, movie_registry: DataFrame) -> DataFrame:
    """Add the ``rejection_reason`` of film rows."""
    checked = mark_known(films, "movie_id", movie_registry, "movie_id", "movie_id_since", "_movie_known")
    reason = first_failure([
        ("unknown movie_id", ~F.col("_movie_known")),
        ("missing release_date", F.col("release_date").isNull()),
        ("unknown date_id", ~in_calendar(F.col("release_date"))),
        ("no genres", F.coalesce(F.size("genre_ids") <= 0, F.lit(True))),
    ])
    return checked.withColumn("rejection_reason", reason).drop("_movie_known")


def judge_genres(films: DataFrame, genre_registry: DataFrame) -> DataFrame:
    """One row per genre of each film, with its ``rejection_reason``."""
    per_genre = films.withColumn("genre_id", F.explode(F.array_distinct("genre_ids")))
    per_genre = mark_known(per_genre, "genre_id", genre_registry, "genre_id", "genre_id_since", "_genre_known",
                           broadcast=True)
    reason = first_failure([("unknown genre_id", ~F.col("_genre_known"))])
    return per_genre.withColumn("rejection_reason", reason).drop("_genre_known")


def film_measures(per_genre: DataFrame, *extra: str) -> DataFrame:
    """The metrics fact's columns, and ``extra`` ones, from film rows with one genre each."""
    return per_genre.select(
        "movie_id", date_key(F.col("release_date")).alias("date_id"), "genre_id",
        half_away(F.col("vote_average"), 2, 4).alias("rating"), "vote_count", "revenue", "budget",
        half_away(F.col("popularity"), 4, 10).alias("popularity"), "ingestion_date", *extra)


def merge_films(checked: DataFrame, genre_registry: DataFrame) -> LoadResult:
    """Film measures at film-genre grain from checked films."""
    film_rejects = checked.where(F.col("rejection_reason").isNotNull())
    passing = checked.where(F.col("rejection_reason").isNull()).drop("rejection_reason")
    per_genre = judge_genres(passing, genre_registry)
    genre_rejects = per_genre.where(F.col("rejection_reason").isNotNull())
    accepted = film_measures(per_genre.where(F.col("rejection_reason").isNull()))
    rows = keep_greatest(accepted, ["movie_id", "date_id", "genre_id"], ["ingestion_date"])
    rows = rows.select("movie_id", "date_id", "genre_id", "rating", "vote_count", "revenue", "budget",
                       "popularity", "ingestion_date")
    return LoadResult(rows, film_rejects.unionByName(genre_rejects, allowMissingColumns=True), accepted)


def fact_movie_metrics(movies: DataFrame, genres: DataFrame | None, movie_registry: DataFrame | None = None,
                       genre_registry: DataFrame | None = None) -> LoadResult:
    """Film measures at film-genre grain; failing films and unknown genres quarantined.

    Registries (key, ``<key>_since``) default to the first eligible dates of the given
    silver rows; an incremental load passes those of its stored dimensions.
    """
    if genre_registry is None:
        genre_registry = key_registry(eligible_genres(genres), "genre_id")
    return merge_films(check_films(movies, _movie_registry(movies, movie_registry)), genre_registry)


CREDIT_FACT_KEY = ["movie_id", "person_id", "department", "job"]


def check_credits(credits: DataFrame, movie_registry: DataFrame, person_registry: DataFrame) -> DataFrame:
    """Each credit row, shaped for the fact, with its ``rejection_reason``, null if it loads."""
    rows = credits.select("movie_id", "person_id", "credit_type", "department", "role", "ordering", "ingestion_date")
    is_cast = F.col("credit_type") == "cast"
    shaped = rows.select(
        "movie_id", "person_id", "department",
        F.when(is_cast, F.lit("Actor")).otherwise(F.col("role")).alias("job"),
        F.when(is_cast, F.col("role")).alias("character_name"),
        F.when(is_cast, F.col("ordering")).alias("ordering"),
        "credit_type", "role", "ingestion_date")
    return judge_credits(shaped, movie_registry, person_registry)


def judge_credits(shaped: DataFrame, movie_registry: DataFrame, person_registry: DataFrame) -> DataFrame:
    """Add the ``rejection_reason`` of credits that have the fact's shape.

    Films are looked up last: the rows then lie by film, as the merge by the fact's key needs them.
    """
    shaped = mark_known(shaped, "person_id", person_registry, "person_id", "person_id_since", "_person_known",
                        spread="movie_id")
    shaped = mark_known(shaped, "movie_id", movie_registry, "movie_id", "movie_id_since", "_movie_known")
    blank = (F.coalesce(F.col("department"), F.lit("")) == "") | (F.coalesce(F.col("job"), F.lit("")) == "")
    reason = first_failure([
        ("unknown movie_id", ~F.col("_movie_known")),
        ("unknown person_id", ~F.col("_person_known")),
        ("missing department or job", blank),
    ])
    return shaped.withColumn("rejection_reason", reason).drop("_movie_known", "_person_known")


def merge_credits(checked: DataFrame) -> LoadResult:
    """One credit per (film, person, department, job) from checked credits."""
    # exact repeats are one credit: rejects are counted once per distinct row
    rejects = checked.where(F.col("rejection_reason").isNotNull()).distinct()
    accepted = checked.where(F.col("rejection_reason").isNull()).drop("rejection_reason")
    # one pass: the latest date wins, and within it the smallest ordering, then the
    # smallest character (nulls last); a min over a struct combines map-side
    epoch = F.lit("1970-01-01").cast("date")
    merged = keep_least(accepted, CREDIT_FACT_KEY,
                        [-F.datediff(F.col("ingestion_date"), epoch), F.col("ordering").isNull(), "ordering",
                         F.col("character_name").isNull(), "character_name"],
                        ["character_name", "ordering", "ingestion_date"])
    return LoadResult(merged.select(*CREDIT_FACT_KEY, "character_name", "ordering", "ingestion_date"), rejects, accepted)


def fact_credit(credits: DataFrame, movies: DataFrame | None, people: DataFrame | None,
                movie_registry: DataFrame | None = None, person_registry: DataFrame | None = None) -> LoadResult:
    """One credit per (film, person, department, job); unresolved credits quarantined."""
    if person_registry is None:
        person_registry = key_registry(eligible_people(people), "person_id")
    return merge_credits(check_credits(credits, _movie_registry(movies, movie_registry), person_registry))


def judge_links(rows: DataFrame, movie_registry: DataFrame, other_key: str, other_registry: DataFrame) -> DataFrame:
    """Add the ``rejection_reason`` of links from films to ``other_key``; films last, as in ``judge_credits``."""
    rows = mark_known(rows, other_key, other_registry, other_key, f"{other_key}_since", "_other_known", spread="movie_id")
    rows = mark_known(rows, "movie_id", movie_registry, "movie_id", "movie_id_since", "_movie_known")
    reason = first_failure([("unknown movie_id", ~F.col("_movie_known")),
                            (f"unknown {other_key}", ~F.col("_other_known"))])
    return rows.withColumn("rejection_reason", reason).drop("_movie_known", "_other_known")


def _bridge(links: DataFrame, key: list[str], movie_registry: DataFrame, other_key: str,
            other_registry: DataFrame) -> LoadResult:
    checked = judge_links(links.select(*key, "ingestion_date").distinct(), movie_registry, other_key, other_registry)
    accepted = checked.where(F.col("rejection_reason").isNull()).drop("rejection_reason")
    merged = accepted.groupBy(*key).agg(F.max("ingestion_date").alias("ingestion_date"))
    return LoadResult(merged, checked.where(F.col("rejection_reason").isNotNull()), accepted)


def _movie_registry(movies, registry):
    return registry if registry is not None else key_registry(eligible_movies(movies), "movie_id")


def bridge_movie_company(companies: DataFrame, movies: DataFrame | None, movie_registry: DataFrame | None = None,
                         company_registry: DataFrame | None = None) -> LoadResult:
    if company_registry is None:
        company_registry = key_registry(eligible_companies(companies), "company_id")
    return _bridge(companies, ["movie_id", "company_id"], _movie_registry(movies, movie_registry), "company_id",
                   company_registry)


def bridge_movie_country(countries: DataFrame, movies: DataFrame | None, movie_registry: DataFrame | None = None,
                         country_registry: DataFrame | None = None) -> LoadResult:
    if country_registry is None:
        country_registry = key_registry(eligible_countries(countries), "country_code")
    return _bridge(countries, ["movie_id", "country_code", "relation"], _movie_registry(movies, movie_registry),
                   "country_code", country_registry)


def bridge_movie_language(languages: DataFrame, movies: DataFrame | None, movie_registry: DataFrame | None = None,
                          language_registry: DataFrame | None = None) -> LoadResult:
    if language_registry is None:
        language_registry = key_registry(eligible_languages(languages), "language_code")
    return _bridge(languages, ["movie_id", "language_code"], _movie_registry(movies, movie_registry),
                   "language_code", language_registry)


def fact_collaboration(edges: DataFrame, persons: DataFrame, known_edges: DataFrame | None = None) -> LoadResult:
    """Gold edges whose two ends are both in the person dimension.

    ``known_edges`` are those edges, if the caller has built them from known people alone; that
    saves two joins of the whole graph.
    """
    kept = known_edges
    if kept is None:
        ids = persons.select("person_id")
        kept = (edges.join(ids.withColumnRenamed("person_id", "person_a_id"), "person_a_id", "left_semi")
                .join(ids.withColumnRenamed("person_id", "person_b_id"), "person_b_id", "left_semi"))
    kept = kept.select("person_a_id", "person_b_id", "films_together", "first_year", "last_year")
    dropped = edges.join(kept.select("person_a_id", "person_b_id"), ["person_a_id", "person_b_id"], "left_anti")
    return LoadResult(kept, dropped.withColumn("rejection_reason", F.lit("person missing from dim_person")))


# ---------------------------------------------------------------- the warehouse

class Warehouse:
    """All warehouse tables of one set of silver tables, each a lazy DataFrame.

    ``stored`` maps table names to already materialised tables (a snapshot read back
    from storage); those are used instead of being derived from silver.
    """

    def __init__(self, silver: SilverTables, stored: dict[str, DataFrame] | None = None):
        self.silver = silver
        self.stored = stored or {}

    @classmethod
    def from_folder(cls, spark, root: str) -> "Warehouse":
        return cls(SilverTables(CatalogTables(spark, root)))

    @property
    def spark(self):
        return self.silver.spark

    def _get(self, name: str, build):
        if name in self.stored:
            return self.stored[name]
        return build()

    @cached_property
    def dim_movie(self) -> DataFrame:
        return self._get("dim_movie", lambda: dim_movie(self.silver.movies)).select(*DIM_MOVIE_COLUMNS)

    @cached_property
    def dim_person(self) -> DataFrame:
        return self._get("dim_person", lambda: dim_person(self.silver.people)).select(*DIM_PERSON_COLUMNS)

    @cached_property
    def dim_collection(self) -> DataFrame:
        return self._get("dim_collection", lambda: dim_collection(self.silver.movies)).select(
            "collection_id", "name", "poster_path")

    @cached_property
    def dim_genre(self) -> DataFrame:
        return self._get("dim_genre", lambda: dim_genre(self.silver.genres)).select("genre_id", "genre_name")

    @cached_property
    def dim_company(self) -> DataFrame:
        return self._get("dim_company", lambda: dim_company(self.silver.companies)).select(
            "company_id", "name", "logo_path", "origin_country")

    @cached_property
    def dim_country(self) -> DataFrame:
        return self._get("dim_country", lambda: dim_country(self.silver.countries)).select("country_code", "name")

    @cached_property
    def dim_language(self) -> DataFrame:
        return self._get("dim_language", lambda: dim_language(self.silver.languages)).select(
            "language_code", "name", "english_name")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: dim_date(self.spark))

    @cached_property
    def slugs(self) -> DataFrame:
        """Slugs of the four slugged dimensions, materialised once in the shared folder.

        Several tables and queries join the same slugs; a checkpoint computes the
        ranking once and cuts its lineage.
        """
        if "slugs" in self.stored:
            return self.stored["slugs"]
        from reelhouse.session import ensure_checkpoint_dir
        ensure_checkpoint_dir(self.spark)
        return assign_slugs(slug_entities(self.dim_movie, self.dim_person, self.dim_collection,
                                          self.dim_company)).checkpoint(eager=True)

    def slugs_of(self, entity: str, id_col: str) -> DataFrame:
        return self.slugs.where(F.col("entity") == entity).select(F.col("id").alias(id_col), "slug")

    @cached_property
    def movie_metrics(self) -> LoadResult:
        return fact_movie_metrics(self.silver.movies, self.silver.genres)

    @cached_property
    def credit(self) -> LoadResult:
        return fact_credit(self.silver.credits, self.silver.movies, self.silver.people)

    @cached_property
    def movie_company(self) -> LoadResult:
        return bridge_movie_company(self.silver.companies, self.silver.movies)

    @cached_property
    def movie_country(self) -> LoadResult:
        return bridge_movie_country(self.silver.countries, self.silver.movies)

    @cached_property
    def movie_language(self) -> LoadResult:
        return bridge_movie_language(self.silver.languages, self.silver.movies)

    @cached_property
    def collaboration(self) -> LoadResult:
        from reelhouse.plans import gold
        g = gold.Gold(self.silver)
        # an edge joins two key credits of a film, so the people are looked up before the pairs are formed
        known = g.key_credits.join(self.dim_person.select("person_id"), "person_id", "left_semi")
        return fact_collaboration(g.collaboration_edges, self.dim_person, gold.collaboration_edges(known, g.films))

    @property
    def fact_movie_metrics(self) -> DataFrame:
        return self._get("fact_movie_metrics", lambda: self.movie_metrics.rows)

    @property
    def fact_credit(self) -> DataFrame:
        return self._get("fact_credit", lambda: self.credit.rows)

    @property
    def bridge_movie_company(self) -> DataFrame:
        return self._get("bridge_movie_company", lambda: self.movie_company.rows)

    @property
    def bridge_movie_country(self) -> DataFrame:
        return self._get("bridge_movie_country", lambda: self.movie_country.rows)

    @property
    def bridge_movie_language(self) -> DataFrame:
        return self._get("bridge_movie_language", lambda: self.movie_language.rows)

    @property
    def fact_collaboration(self) -> DataFrame:
        return self._get("fact_collaboration", lambda: self.collaboration.rows)

    @cached_property
    def ratings(self) -> DataFrame:
        """Distinct (movie_id, rating) pairs of the metrics fact."""
        return self.fact_movie_metrics.select("movie_id", "rating").distinct()

    def tables(self, with_slugs: bool = True) -> dict[str, DataFrame]:
        """Every warehouse table by name, slugs stored on the four slugged dimensions.

        ``with_slugs=False`` leaves the slug columns out, for readers that never use
        them (the slug job is a join they would otherwise carry along).
        """
        if not with_slugs:
            return {
                "dim_movie": self.dim_movie, "dim_person": self.dim_person, "dim_collection": self.dim_collection,
                "dim_company": self.dim_company, "dim_genre": self.dim_genre, "dim_country": self.dim_country,
                "dim_language": self.dim_language, "dim_date": self.dim_date,
                "fact_movie_metrics": self.fact_movie_metrics, "fact_credit": self.fact_credit,
                "fact_collaboration": self.fact_collaboration, "bridge_movie_company": self.bridge_movie_company,
                "bridge_movie_country": self.bridge_movie_country, "bridge_movie_language": self.bridge_movie_language,
            }
        return {
            "dim_movie": self.dim_movie.join(self.slugs_of("movie", "movie_id"), "movie_id", "left"),
            "dim_person": self.dim_person.join(self.slugs_of("person", "person_id"), "person_id", "left"),
            "dim_collection": self.dim_collection.join(self.slugs_of("collection", "collection_id"),
                                                       "collection_id", "left"),
            "dim_company": self.dim_company.join(self.slugs_of("company", "company_id"), "company_id", "left"),
            "dim_genre": self.dim_genre,
            "dim_country": self.dim_country,
            "dim_language": self.dim_language,
            "dim_date": self.dim_date,
            "fact_movie_metrics": self.fact_movie_metrics,
            "fact_credit": self.fact_credit,
            "fact_collaboration": self.fact_collaboration,
            "bridge_movie_company": self.bridge_movie_company,
            "bridge_movie_country": self.bridge_movie_country,
            "bridge_movie_language": self.bridge_movie_language,
        }
