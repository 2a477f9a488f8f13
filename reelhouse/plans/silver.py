"""Silver layer: typed, deduplicated tables per ingestion date from landed documents.

Within one ingestion date "last" means the greatest landed path in binary order, then
the later array position, cast entries before crew entries.  The position is carried
as data from the scan, so the result does not depend on file or partition order.
Each builder returns the silver rows plus the rows it set aside and a per-date step
report (input rows, null ids dropped, repeats collapsed, rows kept).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.casting import empty_to_null, nan_to_null, to_bigint, to_double, to_iso_date
from reelhouse.operators.dedup import keep_greatest
from reelhouse.sources import schemas as S


@dataclass
class SilverResult:
    rows: DataFrame
    rejects: DataFrame | None = None
    report: DataFrame | None = None


def _empty(dtype: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(dtype))


def _step_report(entries: DataFrame, key: list[str], id_col: str) -> DataFrame:
    """Per date: input rows, rows dropped for a null id, repeats collapsed, rows kept."""
    valid = entries.where(F.col(id_col).isNotNull())
    kept = valid.select("ingestion_date", *key).distinct().groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("rows_kept"))
    totals = entries.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col(id_col).isNull()).alias("null_id_dropped"))
    return (totals.join(kept, "ingestion_date", "left")
            .withColumn("rows_kept", F.coalesce("rows_kept", F.lit(0)).cast("long"))
            .withColumn("collapsed", F.col("rows_in") - F.col("null_id_dropped") - F.col("rows_kept"))
            .select("ingestion_date", "rows_in", "null_id_dropped", "collapsed", "rows_kept"))


def latest_detail_documents(docs: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The last detail document per (ingestion_date, id); documents without id are dropped.

    ``fields`` limits the document fields carried through the dedup shuffle.
    """
    rows = docs.where(F.col("id").isNotNull())
    if fields is not None:
        rows = rows.select("landed_path", "ingestion_date", "id", *fields)
    return keep_greatest(rows, ["ingestion_date", "id"], ["landed_path"])


MOVIE_COLUMNS = [f.name for f in S.SILVER_MOVIES.fields]


def _typed_movie(doc: DataFrame) -> DataFrame:
    coll = F.col("belongs_to_collection")
    return doc.select(
        F.col("id").alias("movie_id"),
        F.col("title"),
        to_iso_date(F.col("release_date")).alias("release_date"),
        to_bigint(F.col("runtime")).alias("runtime"),
        to_bigint(F.col("budget")).alias("budget"),
        to_bigint(F.col("revenue")).alias("revenue"),
        F.col("original_language"),
        F.col("status"),
        to_double(F.col("vote_average")).alias("vote_average"),
        to_bigint(F.col("vote_count")).alias("vote_count"),
        to_double(F.col("popularity")).alias("popularity"),
        F.col("overview"),
        empty_to_null(F.col("tagline")).alias("tagline"),
        empty_to_null(F.col("poster_path")).alias("poster_path"),
        empty_to_null(F.col("backdrop_path")).alias("backdrop_path"),
        empty_to_null(F.col("imdb_id")).alias("imdb_id"),
        F.col("original_title"),
        empty_to_null(F.col("homepage")).alias("homepage"),
        coll.getField("id").alias("collection_id"),
        coll.getField("name").alias("collection_name"),
        coll.getField("poster_path").alias("collection_poster_path"),
        F.coalesce(F.transform("genres", lambda g: g.getField("id")), _empty(T.LongType())).alias("genre_ids"),
        F.col("ingestion_date"),
    )


def silver_movies(docs: DataFrame) -> SilverResult:
    """One typed film row per (ingestion_date, id) from film-details documents."""
    rows = _typed_movie(latest_detail_documents(docs))
    rejects = (docs.where(F.col("id").isNull())
               .select("landed_path", "ingestion_date", "id", "title")
               .withColumn("rejection_reason", F.lit("null id")))
    return SilverResult(rows, rejects, _step_report(docs, ["id"], "id"))


def _people_entries(docs: DataFrame) -> DataFrame:
    """Every cast then crew element as (landed_path, section, position, person fields).

    Cast and crew are two scans of one table, each reading only its own column.
    """
    def part(column: str, section: int) -> DataFrame:
        return docs.select("landed_path", "ingestion_date", F.posexplode(column).alias("pos", "e")).select(
            "landed_path", "ingestion_date", F.lit(section).alias("section"), "pos",
            F.col("e.id").alias("person_id"), F.col("e.name").alias("name"),
            F.col("e.gender").alias("gender"), F.col("e.popularity").alias("popularity"),
            F.col("e.profile_path").alias("profile_path"),
            F.col("e.known_for_department").alias("known_for_department"))
    return part("cast", 0).unionByName(part("crew", 1))


def silver_people(docs: DataFrame) -> SilverResult:
    """One person row per (ingestion_date, person_id); the last sighting wins all columns."""
    entries = _people_entries(docs)
    last = keep_greatest(entries.where(F.col("person_id").isNotNull()), ["ingestion_date", "person_id"],
                         ["landed_path", "section", "pos"],
                         ["name", "gender", "popularity", "profile_path", "known_for_department"])
    rows = last.select(
        "person_id", "name", "gender", nan_to_null(F.col("popularity")).alias("popularity"),
        empty_to_null(F.col("profile_path")).alias("profile_path"),
        empty_to_null(F.col("known_for_department")).alias("known_for_department"),
        "ingestion_date")
    return SilverResult(rows, None, _step_report(entries, ["person_id"], "person_id"))


CREDIT_KEY = ["ingestion_date", "movie_id", "person_id", "credit_type", "role"]


def _credit_entries(docs: DataFrame) -> DataFrame:
    films = docs.where(F.col("id").isNotNull())
    cast = films.select("landed_path", "ingestion_date", F.col("id").alias("movie_id"),
                        F.posexplode("cast").alias("pos", "e")).select(
        "landed_path", "ingestion_date", F.lit(0).alias("section"), "pos", "movie_id",
        F.col("e.id").alias("person_id"), F.lit("cast").alias("credit_type"),
        F.lit("Acting").alias("department"), F.col("e.character").alias("role"),
        F.col("e.order").alias("ordering"))
    crew = films.select("landed_path", "ingestion_date", F.col("id").alias("movie_id"),
                        F.posexplode("crew").alias("pos", "e")).select(
        "landed_path", "ingestion_date", F.lit(1).alias("section"), "pos", "movie_id",
        F.col("e.id").alias("person_id"), F.lit("crew").alias("credit_type"),
        F.col("e.department").alias("department"), F.col("e.job").alias("role"),
        F.lit(None).cast("long").alias("ordering"))
    return cast.unionByName(crew)


def silver_credits(docs: DataFrame) -> SilverResult:
    """One credit row per (date, film, person, credit type, role); the last element wins."""
    entries = _credit_entries(docs)
    last = keep_greatest(entries.where(F.col("person_id").isNotNull()), CREDIT_KEY,
                         ["landed_path", "section", "pos"], ["department", "ordering"])
    rows = last.select("movie_id", "person_id", "credit_type", "department", "role", "ordering", "ingestion_date")
    dropped_docs = docs.where(F.col("id").isNull()).groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("null_id_documents"))
    report = (_step_report(entries, ["movie_id", "person_id", "credit_type", "role"], "person_id")
              .join(dropped_docs, "ingestion_date", "left")
              .withColumn("null_id_documents", F.coalesce("null_id_documents", F.lit(0)).cast("long")))
    return SilverResult(rows, None, report)


def silver_genres(genre_docs: DataFrame) -> SilverResult:
    """One genre row per (ingestion_date, genre_id); the later entry wins, names as given."""
    entries = genre_docs.select("landed_path", "ingestion_date", F.posexplode("genres").alias("pos", "g")).select(
        "landed_path", "ingestion_date", "pos", F.col("g.id").alias("genre_id"), F.col("g.name").alias("genre_name"))
    last = keep_greatest(entries.where(F.col("genre_id").isNotNull()), ["ingestion_date", "genre_id"],
                         ["landed_path", "pos"], ["genre_name"])
    rows = last.select("ingestion_date", "genre_id", "genre_name")
    report = _step_report(entries, ["genre_id"], "genre_id")
    return SilverResult(rows, None, report)


def empty_genre_dates(genre_docs: DataFrame) -> DataFrame:
    """Dates whose landed genre lists hold no usable entry: an error for that date."""
    usable = genre_docs.select("ingestion_date", F.explode("genres").alias("g")).where(
        F.col("g.id").isNotNull()).select("ingestion_date").distinct()
    return genre_docs.select("ingestion_date").distinct().join(usable, "ingestion_date", "left_anti")


def silver_movie_companies(docs: DataFrame) -> SilverResult:
    """One film-company link per (date, film, company) from the last document."""
    latest = latest_detail_documents(docs, ["production_companies"])
    entries = latest.select("ingestion_date", F.col("id").alias("movie_id"),
                            F.posexplode("production_companies").alias("pos", "c")).where(
        F.col("c.id").isNotNull())
    last = keep_greatest(entries.select("ingestion_date", "movie_id", F.col("c.id").alias("company_id"), "pos",
                                        F.col("c.name").alias("company_name"),
                                        F.col("c.logo_path").alias("logo_path"),
                                        F.col("c.origin_country").alias("origin_country")),
                         ["ingestion_date", "movie_id", "company_id"], ["pos"],
                         ["company_name", "logo_path", "origin_country"])
    rows = last.select("movie_id", "company_id", "company_name",
                       empty_to_null(F.col("logo_path")).alias("logo_path"),
                       empty_to_null(F.col("origin_country")).alias("origin_country"), "ingestion_date")
    return SilverResult(rows)


_COUNTRY_ROW = T.StructType([
    T.StructField("country_code", T.StringType()), T.StructField("country_name", T.StringType()),
    T.StructField("relation", T.StringType())])


def silver_movie_countries(docs: DataFrame) -> SilverResult:
    """Production rows, then origin rows named from the same document's production list."""
    latest = latest_detail_documents(docs, ["production_countries", "origin_country"])
    production = F.coalesce(F.col("production_countries"), _empty(S.COUNTRY_ENTRY))
    prod_rows = F.transform(production, lambda p: F.struct(
        p.getField("iso_3166_1").alias("country_code"), p.getField("name").alias("country_name"),
        F.lit("production").alias("relation")))
    origin_rows = F.transform(F.coalesce(F.col("origin_country"), _empty(T.StringType())), lambda code: F.struct(
        code.alias("country_code"),
        F.try_element_at(F.filter(production, lambda p: p.getField("iso_3166_1") == code), F.lit(-1))
        .getField("name").alias("country_name"),
        F.lit("origin").alias("relation")))
    entries = latest.select("ingestion_date", F.col("id").alias("movie_id"),
                            F.posexplode(F.concat(prod_rows, origin_rows)).alias("pos", "r")).select(
        "ingestion_date", "movie_id", "pos", "r.*").where(F.col("country_code").isNotNull())
    last = keep_greatest(entries, ["ingestion_date", "movie_id", "country_code", "relation"], ["pos"],
                         ["country_name"])
    rows = last.select("movie_id", "country_code", "country_name", "relation", "ingestion_date")
    return SilverResult(rows)


def silver_movie_languages(docs: DataFrame) -> SilverResult:
    """One film-language link per (date, film, language code); the later element wins."""
    latest = latest_detail_documents(docs, ["spoken_languages"])
    entries = latest.select("ingestion_date", F.col("id").alias("movie_id"),
                            F.posexplode("spoken_languages").alias("pos", "l")).select(
        "ingestion_date", "movie_id", "pos", F.col("l.iso_639_1").alias("language_code"),
        F.col("l.name").alias("language_name"), F.col("l.english_name").alias("english_name")).where(
        F.col("language_code").isNotNull())
    last = keep_greatest(entries, ["ingestion_date", "movie_id", "language_code"], ["pos"],
                         ["language_name", "english_name"])
    rows = last.select("movie_id", "language_code", "language_name", "english_name", "ingestion_date")
    return SilverResult(rows)


def credit_orphan_report(credits: DataFrame, movies: DataFrame, people: DataFrame, sample: int = 20) -> DataFrame:
    """Per date and side, silver credit rows whose film or person is unknown that date.

    Known ids are the silver films and people of the same ingestion date.  The sample
    lists the smallest distinct unknown ids; each date's candidates are cut to
    ``sample`` with a window limit, so no date's unknown ids are gathered whole.
    """
    known_movies = movies.select("ingestion_date", F.col("movie_id").alias("_id")).distinct()
    known_people = people.select("ingestion_date", F.col("person_id").alias("_id")).distinct()

    def side(name: str, id_col: str, known: DataFrame) -> DataFrame:
        ids = credits.select("ingestion_date", F.col(id_col).alias("_id"))
        orphans = ids.join(known, ["ingestion_date", "_id"], "left_anti")
        counts = orphans.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("orphan_rows"))
        distinct_ids = orphans.where(F.col("_id").isNotNull()).distinct()
        first = distinct_ids.withColumn("_r", F.row_number().over(
            Window.partitionBy("ingestion_date").orderBy("_id"))).where(F.col("_r") <= sample)
        samples = first.groupBy("ingestion_date").agg(F.sort_array(F.collect_list("_id")).alias("sample_ids"))
        dates = credits.select("ingestion_date").distinct()
        return (dates.join(counts, "ingestion_date", "left").join(samples, "ingestion_date", "left")
                .select("ingestion_date", F.lit(name).alias("side"),
                        F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"),
                        F.coalesce("sample_ids", _empty(T.LongType())).alias("sample_ids")))

    return side("movie", "movie_id", known_movies).unionByName(side("person", "person_id", known_people))


def write_silver(result: SilverResult, path: str, quarantine_path: str | None = None) -> None:
    """Write a silver build: its rows replace their dates under ``path``; set-aside rows
    go to ``quarantine_path`` with their reason."""
    from reelhouse.sources.partitions import replace_dates, write_quarantine
    replace_dates(result.rows, path)
    if quarantine_path is not None and result.rejects is not None:
        write_quarantine(result.rejects, quarantine_path)
