"""Data-quality checks of the silver layer and the warehouse, with quarantine.

Checks report by default; ``strict=True`` raises when any fails.  Each entity's
checks are one aggregate per date (counts of null, repeated and out-of-range rows),
unpivoted into one result row per check, so a suite costs one pass per table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.plans import gold as gold_plans
from reelhouse.plans import silver as silver_plans
from reelhouse.plans.warehouse import SilverTables, Warehouse
from reelhouse.sources import partitions
from reelhouse.sources.schemas import SILVER_COLUMNS

# Required columns, keys and value ranges of the silver entities.
SILVER_RULES = {
    "movies": dict(required=["movie_id", "title", "original_title"], key=["movie_id"],
                   ranges={"vote_average": (0, 10), "vote_count": (0, None), "popularity": (0, None)}),
    "people": dict(required=["person_id", "name"], key=["person_id"], ranges={"popularity": (0, None)}),
    "genres": dict(required=["genre_id", "genre_name"], key=["genre_id"], ranges={}),
    "credits_bridge": dict(required=["movie_id", "person_id", "credit_type"],
                           key=["movie_id", "person_id", "credit_type", "role"], ranges={"ordering": (0, None)}),
    "movie_companies": dict(required=["movie_id", "company_id", "company_name"], key=["movie_id", "company_id"],
                            ranges={}),
    "movie_countries": dict(required=["movie_id", "country_code", "relation"],
                            key=["movie_id", "country_code", "relation"], ranges={}),
    "movie_languages": dict(required=["movie_id", "language_code"], key=["movie_id", "language_code"], ranges={}),
}

CHECKS = ["schema", "null_required_field", "duplicate_primary_key", "out_of_range"]


class QualityError(RuntimeError):
    """Raised in strict mode when a check fails."""


@dataclass
class SuiteResult:
    results: DataFrame
    quarantine: DataFrame


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | c
    return out


def null_mask(df: DataFrame, required: list[str]) -> Column:
    """Any present required column is null (absent columns are ignored)."""
    return _any([F.col(c).isNull() for c in required if c in df.columns])


def range_mask(df: DataFrame, ranges: dict) -> Column:
    """A non-null numeric value outside its inclusive bounds."""
    checks = []
    for column, (low, high) in ranges.items():
        if column not in df.columns:
            continue
        value = F.col(column).try_cast("double")
        if low is not None:
            checks.append(F.coalesce(value < low, F.lit(False)))
        if high is not None:
            checks.append(F.coalesce(value > high, F.lit(False)))
    return _any(checks)


def check_entity(entity: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-date results (4 checks) and quarantined rows of one silver entity."""
    rules = SILVER_RULES[entity]
    missing = len([c for c in SILVER_COLUMNS[entity] if c not in df.columns])
    key = ["ingestion_date", *[k for k in rules["key"] if k in df.columns]]
    nulls = null_mask(df, rules["required"])
    ranges = range_mask(df, rules["ranges"])
    per_date = df.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(nulls).alias("null_required_field"),
        F.count_if(ranges).alias("out_of_range"))
    keys = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).groupBy("ingestion_date").agg(
        F.sum(F.col("_n") - 1).alias("duplicate_primary_key"))
    counts = per_date.join(keys, "ingestion_date", "left").withColumn("schema", F.lit(missing).cast("long"))
    results = counts.select(
        "ingestion_date", F.lit(entity).alias("entity"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("bad_count"))
                            for c in CHECKS])).alias("_c")).select(
        "ingestion_date", "entity", F.col("_c.check").alias("check"),
        (F.col("_c.bad_count") == 0).alias("passed"), F.col("_c.bad_count").alias("bad_count"))
    order = [F.col(c).asc_nulls_first() for c in df.columns if c not in key and
             not str(df.schema[c].dataType).startswith("Map")]
    repeat = F.row_number().over(Window.partitionBy(*key).orderBy(*order)) > 1
    reasons = F.filter(F.array(
        F.when(nulls, F.lit("null_required_field")),
        F.when(repeat, F.lit("duplicate_primary_key")),
        F.when(ranges, F.lit("out_of_range"))), lambda r: r.isNotNull())
    flagged = df.withColumn("_reasons", reasons).where(F.size("_reasons") > 0)
    quarantine = (flagged.withColumn("rejection_reason", F.explode("_reasons")).drop("_reasons")
                  .withColumn("entity", F.lit(entity)))
    return results, quarantine


def silver_entities(silver: SilverTables) -> dict[str, DataFrame]:
    return {
        "movies": silver.movies, "people": silver.people, "genres": silver.genres,
        "credits_bridge": silver.credits, "movie_companies": silver.companies,
        "movie_countries": silver.countries, "movie_languages": silver.languages,
    }


def silver_suite(entities: dict[str, DataFrame], strict: bool = False) -> SuiteResult:
    """7 entities x 4 checks per date, and every failing row once per failed rule."""
    results = None
    quarantine = None
    for entity, df in entities.items():
        r, q = check_entity(entity, df)
        results = r if results is None else results.unionByName(r)
        q = q.select("entity", "ingestion_date", "rejection_reason",
                     F.to_json(F.struct(*[c for c in q.columns if c not in ("entity", "ingestion_date",
                                                                            "rejection_reason")])).alias("row"))
        quarantine = q if quarantine is None else quarantine.unionByName(q)
    if strict:
        failed = results.where(~F.col("passed")).limit(1).collect()
        if failed:
            raise QualityError(f"silver check failed: {failed[0].asDict()}")
    return SuiteResult(results, quarantine)


def write_quarantine(quarantine: DataFrame, path: str) -> None:
    """Quarantined rows as Parquet by entity and date (nothing written when empty)."""
    partitions.write_quarantine(quarantine, path, "entity", "ingestion_date")


# ---------------------------------------------------------------- warehouse checks

FOREIGN_KEYS = [
    ("fact_movie_metrics", "movie_id", "dim_movie", "movie_id"),
    ("fact_movie_metrics", "date_id", "dim_date", "date_id"),
    ("fact_movie_metrics", "genre_id", "dim_genre", "genre_id"),
    ("fact_credit", "movie_id", "dim_movie", "movie_id"),
    ("fact_credit", "person_id", "dim_person", "person_id"),
    ("fact_collaboration", "person_a_id", "dim_person", "person_id"),
    ("fact_collaboration", "person_b_id", "dim_person", "person_id"),
    ("bridge_movie_company", "movie_id", "dim_movie", "movie_id"),
    ("bridge_movie_company", "company_id", "dim_company", "company_id"),
    ("bridge_movie_country", "movie_id", "dim_movie", "movie_id"),
    ("bridge_movie_country", "country_code", "dim_country", "country_code"),
    ("bridge_movie_language", "movie_id", "dim_movie", "movie_id"),
    ("bridge_movie_language", "language_code", "dim_language", "language_code"),
]


def fk_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan counts of the 13 foreign keys; a null reference is an orphan.

    Each child table is read once: its references are marked by left joins to the
    parent keys (dimension keys are unique, so no row multiplies) and counted in one
    aggregate.
    """
    by_child: dict[str, list[tuple[int, str, str, str]]] = {}
    for i, (child, column, parent, parent_key) in enumerate(FOREIGN_KEYS):
        by_child.setdefault(child, []).append((i, column, parent, parent_key))
    rows = None
    for child, keys in by_child.items():
        marked = tables[child].select(*sorted({column for _, column, _, _ in keys}))
        for i, column, parent, parent_key in keys:
            parents = tables[parent].select(F.col(parent_key).alias(f"_ref{i}"), F.lit(True).alias(f"_found{i}"))
            if parent == "dim_date":
                parents = F.broadcast(parents)  # the calendar has a fixed size
            marked = marked.join(parents, F.col(column) == F.col(f"_ref{i}"), "left")
        counts = marked.agg(*[F.count_if(F.col(f"_found{i}").isNull()).alias(f"_orphans{i}") for i, *_ in keys])
        checks = F.explode(F.array(*[
            F.struct(F.lit(f"{child}.{column} -> {parent}").alias("relationship"),
                     F.col(f"_orphans{i}").cast("long").alias("orphans"))
            for i, column, parent, _ in keys]))
        part = counts.select(checks.alias("c")).select("c.relationship", "c.orphans")
        rows = part if rows is None else rows.unionByName(part)
    return rows.withColumn("passed", F.col("orphans") == 0).select("relationship", "orphans", "passed")


TABLE_KEYS = {
    "dim_movie": ["movie_id"], "dim_person": ["person_id"], "dim_collection": ["collection_id"],
    "dim_genre": ["genre_id"], "dim_company": ["company_id"], "dim_country": ["country_code"],
    "dim_language": ["language_code"], "dim_date": ["date_id"],
    "fact_movie_metrics": ["movie_id", "date_id", "genre_id"],
    "fact_credit": ["movie_id", "person_id", "department", "job"],
    "fact_collaboration": ["person_a_id", "person_b_id"],
    "bridge_movie_company": ["movie_id", "company_id"],
    "bridge_movie_country": ["movie_id", "country_code", "relation"],
    "bridge_movie_language": ["movie_id", "language_code"],
}
NAME_COLUMNS = {"dim_movie": "title", "dim_person": "name", "dim_collection": "name", "dim_genre": "genre_name",
                "dim_company": "name", "dim_country": "name", "dim_language": "name"}
SLUGGED = ["dim_movie", "dim_person", "dim_collection", "dim_company"]


def _incomplete(table: str) -> Column:
    """Whether a row lacks a required column."""
    required = list(TABLE_KEYS[table])
    if table in NAME_COLUMNS:
        required.append(NAME_COLUMNS[table])
    if table.startswith(("fact_movie", "fact_credit", "bridge_")):
        required.append("ingestion_date")
    if table == "fact_collaboration":
        required.append("films_together")
    return _any([F.col(c).isNull() for c in required])


def _key_counts(table: str, rows: DataFrame, **conditions: Column) -> DataFrame:
    """One row: repeated keys, rows that lack a required column, and rows that meet each of ``conditions``.

    Rows are grouped by the key columns themselves, so a table that was just aggregated by its key
    is not exchanged again.
    """
    conditions = {"not_null": _incomplete(table), **conditions}
    keys = rows.groupBy(*TABLE_KEYS[table]).agg(
        (F.count(F.lit(1)) - 1).alias("primary_key"), *[F.count_if(c).alias(name) for name, c in conditions.items()])
    return keys.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("primary_key", *conditions)])


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the warehouse constraints, one row per (table, constraint).

    Each table is read once for its repeated keys, null required columns and repeated
    slugs together.
    """
    parts = []
    for table in TABLE_KEYS:
        df = tables[table]
        if table in SLUGGED:
            repeats = {"primary_key": TABLE_KEYS[table], "unique_slug": ["slug"]}
            counts = df.agg(F.count_if(_incomplete(table)).alias("not_null"), *[
                (F.count(F.lit(1)) - F.count_distinct(F.struct(*columns))).alias(name) for name, columns in repeats.items()])
        elif table == "fact_collaboration":
            counts = _key_counts(table, df, pair_order=F.col("person_a_id") >= F.col("person_b_id"))
        else:
            counts = _key_counts(table, df)
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"),
                     F.col(name).cast("long").alias("violations")) for name in counts.columns])).alias("c")).select("c.*"))
    collections = tables["dim_collection"].select("collection_id")
    parts.append(tables["dim_movie"].where(F.col("collection_id").isNotNull())
                 .join(collections, "collection_id", "left_anti")
                 .agg(F.count(F.lit(1)).cast("long").alias("violations"))
                 .select(F.lit("dim_movie").alias("table_name"), F.lit("collection_fk").alias("constraint_name"),
                         "violations"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("passed", F.col("violations") == 0)


def assert_keys(table: str, rows: DataFrame) -> None:
    """Raise when rows about to be published repeat a key or lack a required column."""
    found = _key_counts(table, rows).first().asDict()
    if any(found.values()):
        raise QualityError(f"{table} keeps its old rows: " + ", ".join(f"{k}={v}" for k, v in found.items() if v))


def assert_constraints(tables: dict[str, DataFrame]) -> None:
    """Block a warehouse write: raise when any constraint is violated."""
    failed = constraint_report(tables).where(~F.col("passed")).collect()
    if failed:
        raise QualityError("constraint violations: " + ", ".join(
            f"{r['table_name']}.{r['constraint_name']}={r['violations']}" for r in failed))


def warehouse_suite(spark: SparkSession, wh: Warehouse, bronze_details: DataFrame, bronze_credits: DataFrame,
                    genre_docs: DataFrame, date=None, silver_films: DataFrame | None = None,
                    gold: dict[str, DataFrame] | None = None) -> DataFrame:
    """35 warehouse checks: 13 orphan counts, 12 layer reconciliations, 5 gold and 5 fact loads.

    Columns: check_group, check, passed, detail.  ``date`` is the load date whose
    fact rows must exist (default: the latest silver film date).  ``silver_films`` and ``gold``
    are the stored films of ``bronze_details`` and the stored gold datasets; without them both are
    built here, which checks the rules but not what was written.  Every count is an aggregate;
    one row of counts is joined to build the checks.
    """
    tables = wh.tables(with_slugs=False)
    fk = fk_integrity(tables).select(F.lit("foreign_keys").alias("check_group"),
                                     F.col("relationship").alias("check"), "passed",
                                     F.concat(F.lit("orphans="), F.col("orphans").cast("string")).alias("detail"))
    silver = wh.silver
    bronze_movies = silver_plans.silver_movies(bronze_details).rows if silver_films is None else silver_films
    counts = {
        "bronze_detail_files": bronze_details.agg(F.countDistinct("landed_path").alias("v")),
        "bronze_credit_files": bronze_credits.agg(F.countDistinct("landed_path").alias("v")),
        "bronze_genre_entries": genre_docs.select(F.explode("genres")).agg(F.count(F.lit(1)).alias("v")),
        "silver_from_bronze_movies": bronze_movies.agg(F.count(F.lit(1)).alias("v")),
        "silver_genres": silver.genres.agg(F.count(F.lit(1)).alias("v")),
        "silver_people": silver.people.agg(F.count(F.lit(1)).alias("v")),
        "silver_companies": silver.companies.agg(F.count(F.lit(1)).alias("v")),
        "silver_countries": silver.countries.agg(F.count(F.lit(1)).alias("v")),
        "silver_languages": silver.languages.agg(F.count(F.lit(1)).alias("v")),
        "silver_movie_ids": silver.movies.where(F.col("title").isNotNull()).agg(F.countDistinct("movie_id").alias("v")),
        "silver_person_ids": silver.people.where(F.col("name").isNotNull()).agg(
            F.countDistinct("person_id").alias("v")),
        "silver_genre_ids": silver.genres.agg(F.countDistinct("genre_id").alias("v")),
        "silver_company_ids": silver.companies.where(F.col("company_name").isNotNull()).agg(
            F.countDistinct("company_id").alias("v")),
        "silver_country_codes": silver.countries.where(F.col("country_name").isNotNull()).agg(
            F.countDistinct("country_code").alias("v")),
        "silver_language_codes": silver.languages.where(F.col("language_name").isNotNull()).agg(
            F.countDistinct("language_code").alias("v")),
        "dim_movie": wh.dim_movie.agg(F.count(F.lit(1)).alias("v")),
        "dim_person": wh.dim_person.agg(F.count(F.lit(1)).alias("v")),
        "dim_genre": wh.dim_genre.agg(F.count(F.lit(1)).alias("v")),
        "dim_company": wh.dim_company.agg(F.count(F.lit(1)).alias("v")),
        "dim_country": wh.dim_country.agg(F.count(F.lit(1)).alias("v")),
        "dim_language": wh.dim_language.agg(F.count(F.lit(1)).alias("v")),
        "silver_movies": silver.movies.agg(F.count(F.lit(1)).alias("v")),
    }
    gold = gold_plans.Gold(silver).datasets() if gold is None else gold
    for name, df in gold.items():
        counts[f"gold_{name}"] = df.agg(F.count(F.lit(1)).alias("v"))
    if date is None:
        load_date = silver.movies.agg(F.max("ingestion_date").alias("v"))
    else:
        load_date = spark.range(1).select(F.lit(date).cast("date").alias("v"))
    fact_inputs = {"fact_movie_metrics": silver.movies, "fact_credit": silver.credits,
                   "bridge_movie_company": silver.companies, "bridge_movie_country": silver.countries,
                   "bridge_movie_language": silver.languages}
    row = load_date.select(F.col("v").alias("load_date"))
    for name, df in counts.items():
        row = row.crossJoin(df.select(F.col("v").alias(name)))
    for name, source in fact_inputs.items():
        stamped = tables[name].groupBy("ingestion_date").agg(F.count(F.lit(1)).alias(f"{name}_rows"))
        inputs = source.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias(f"{name}_inputs"))
        row = (row.join(stamped, F.col("ingestion_date") == F.col("load_date"), "left").drop("ingestion_date")
               .join(inputs, F.col("ingestion_date") == F.col("load_date"), "left").drop("ingestion_date"))

    def check(group: str, name: str, passed: Column, detail: Column) -> Column:
        return F.struct(F.lit(group).alias("check_group"), F.lit(name).alias("check"),
                        F.coalesce(passed, F.lit(False)).alias("passed"), detail.cast("string").alias("detail"))

    def at_most(a: str, b: str) -> tuple[Column, Column]:
        return F.col(a) <= F.col(b), F.concat_ws(" <= ", F.col(a).cast("string"), F.col(b).cast("string"))

    def needs_files(a: str, files: str) -> tuple[Column, Column]:
        return (F.col(a) == 0) | (F.col(files) > 0), F.concat_ws(" rows from files: ", F.col(a).cast("string"),
                                                                 F.col(files).cast("string"))

    recon = [
        ("silver_movies<=bronze_files", *at_most("silver_from_bronze_movies", "bronze_detail_files")),
        ("silver_genres<=bronze_entries", *at_most("silver_genres", "bronze_genre_entries")),
        ("silver_people_have_credit_files", *needs_files("silver_people", "bronze_credit_files")),
        ("silver_companies_have_detail_files", *needs_files("silver_companies", "bronze_detail_files")),
        ("silver_countries_have_detail_files", *needs_files("silver_countries", "bronze_detail_files")),
        ("silver_languages_have_detail_files", *needs_files("silver_languages", "bronze_detail_files")),
        ("dim_movie>=silver_ids", *at_most("silver_movie_ids", "dim_movie")),
        ("dim_person>=silver_ids", *at_most("silver_person_ids", "dim_person")),
        ("dim_genre>=silver_ids", *at_most("silver_genre_ids", "dim_genre")),
        ("dim_company>=silver_ids", *at_most("silver_company_ids", "dim_company")),
        ("dim_country>=silver_codes", *at_most("silver_country_codes", "dim_country")),
        ("dim_language>=silver_codes", *at_most("silver_language_codes", "dim_language")),
    ]
    structs = [check("reconciliation", n, p, d) for n, p, d in recon]
    for name in gold:
        col = f"gold_{name}"
        structs.append(check("gold", f"{name}_present", (F.col("silver_movies") == 0) | (F.col(col) > 0),
                             F.concat(F.lit("rows="), F.col(col).cast("string"))))
    for name in fact_inputs:
        rows_col, in_col = f"{name}_rows", f"{name}_inputs"
        structs.append(check("fact_load", f"{name}_loaded",
                             (F.coalesce(F.col(in_col), F.lit(0)) == 0) | (F.coalesce(F.col(rows_col), F.lit(0)) > 0),
                             F.concat(F.lit("rows stamped "), F.col("load_date").cast("string"), F.lit(": "),
                                      F.coalesce(F.col(rows_col), F.lit(0)).cast("string"))))
    others = row.select(F.explode(F.array(*structs)).alias("c")).select("c.*")
    return fk.unionByName(others)
