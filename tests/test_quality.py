"""Quality checks pass clean data and catch planted faults."""

from __future__ import annotations

from casebuilders import D1, movie, movies_df

from reelhouse.plans import quality
from reelhouse.plans.gold import Gold
from reelhouse.plans.silver import silver_movies
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.tables import read_table


def _results(df):
    return {(r["entity"], r["check"]): r["bad_count"] for r in df.collect()}


def test_silver_checks_catch_planted_faults(spark):
    movies = movies_df(spark, [
        movie(1), movie(1), movie(2, rating=11.5), movie(3, votes=-1), movie(4, rating=None), movie(5, title=None)])
    suite = quality.silver_suite({"movies": movies.drop("written_at")})
    got = _results(suite.results)
    assert got[("movies", "schema")] == 0
    assert got[("movies", "duplicate_primary_key")] == 1
    assert got[("movies", "out_of_range")] == 2
    assert got[("movies", "null_required_field")] == 1
    reasons = sorted((r["rejection_reason"]) for r in suite.quarantine.collect())
    assert reasons == ["duplicate_primary_key", "null_required_field", "out_of_range", "out_of_range"]


def test_silver_schema_check_counts_missing_columns(spark):
    movies = movies_df(spark, [movie(1)]).drop("written_at", "homepage", "tagline")
    got = _results(quality.silver_suite({"movies": movies}).results)
    assert got[("movies", "schema")] == 2


def test_strict_mode_raises(spark):
    movies = movies_df(spark, [movie(1), movie(1)]).drop("written_at")
    try:
        quality.silver_suite({"movies": movies}, strict=True)
    except quality.QualityError:
        return
    raise AssertionError("strict mode did not raise")


def test_clean_warehouse_passes_keys_and_fk(spark, sf001):
    wh = Warehouse.from_folder(spark, sf001)
    fk = {r["relationship"]: r["orphans"] for r in quality.fk_integrity(wh.tables(with_slugs=False)).collect()}
    assert len(fk) == 13 and set(fk.values()) == {0}
    constraints = {(r["table_name"], r["constraint_name"]): r["violations"]
                   for r in quality.constraint_report(wh.tables()).collect()}
    assert all(v == 0 for (t, c), v in constraints.items() if c in ("primary_key", "unique_slug", "pair_order"))
    assert constraints[("dim_movie", "not_null")] == 0


def test_constraints_catch_planted_faults(spark, sf0001):
    wh = Warehouse.from_folder(spark, sf0001)
    tables = wh.tables()
    tables["dim_person"] = tables["dim_person"].unionByName(tables["dim_person"].limit(1))
    flipped = tables["fact_collaboration"].limit(1).selectExpr(
        "person_b_id AS person_a_id", "person_a_id AS person_b_id", "films_together", "first_year", "last_year")
    tables["fact_collaboration"] = tables["fact_collaboration"].unionByName(flipped)
    report = {(r["table_name"], r["constraint_name"]): r["violations"]
              for r in quality.constraint_report(tables).collect()}
    assert report[("dim_person", "primary_key")] == 1 and report[("dim_person", "unique_slug")] == 1
    assert report[("fact_collaboration", "pair_order")] == 1
    try:
        quality.assert_constraints(tables)
    except quality.QualityError:
        return
    raise AssertionError("constraint gate did not block")


def test_warehouse_suite_has_35_checks(spark, sf0001):
    from reelhouse import jobs
    rows = jobs.dq_warehouse_suite(spark, sf0001).collect()
    assert len(rows) == 35
    assert {r["check_group"] for r in rows} == {"foreign_keys", "reconciliation", "gold", "fact_load"}


def test_warehouse_suite_judges_stored_films_and_gold(spark, sf0001):
    wh = Warehouse.from_folder(spark, sf0001)
    details, credits, genres = (read_table(spark, sf0001, t) for t in ("detail_docs", "credit_docs", "genre_docs"))
    films = silver_movies(details).rows.select("movie_id")
    gold = Gold(wh.silver).datasets()
    gold["decade_stats"] = gold["decade_stats"].limit(0)
    # every film stored twice, and one gold dataset written empty
    results = quality.warehouse_suite(spark, wh, details, credits, genres, silver_films=films.union(films), gold=gold)
    failed = {r["check"] for r in results.where("not passed and check_group in ('reconciliation', 'gold')").collect()}
    assert failed == {"silver_movies<=bronze_files", "decade_stats_present"}


def test_key_check_of_a_table_aggregated_by_its_key_exchanges_it_once(spark):
    pairs = spark.createDataFrame([(1, 2, 1), (1, 2, 4), (3, 2, 5), (None, 2, 6), (None, 2, 7)],
                                  "person_a_id long, person_b_id long, films_together long")
    summed = pairs.groupBy("person_a_id", "person_b_id").sum("films_together").toDF(*pairs.columns)
    counts = quality._key_counts("fact_collaboration", summed)
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert tuple(counts.first()) == (0, 1)
    assert tuple(quality._key_counts("fact_collaboration", pairs).first()) == (2, 2)
    assert tuple(quality._key_counts("fact_collaboration", pairs.limit(0)).first()) == (0, 0)
