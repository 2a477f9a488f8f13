"""Warehouse rules: dimension merges, slugs, fact resolution and quarantine."""

from __future__ import annotations

import datetime

from casebuilders import D1, D2, as_sorted, credits_bridge_df, genre_docs_df, movie, movies_df, people_df
from pyspark.sql import functions as F
from reelhouse.plans import warehouse as W
from reelhouse.plans.gold import Gold
from reelhouse.plans.silver import silver_genres

GENRES = [("g/1.json", D1, [(28, "Action"), (12, "Adventure")])]


def test_dim_movie_latest_eligible_version(spark):
    movies = movies_df(spark, [movie(1, D1, title="Old"), movie(1, D2, title=None), movie(2, D2, title="New"),
                               movie(2, D1, title="Before")])
    got = {r["movie_id"]: r["title"] for r in W.dim_movie(movies).collect()}
    assert got == {1: "Old", 2: "New"}


def test_dim_collection_ties_take_greatest(spark):
    movies = movies_df(spark, [movie(1, D1, collection=(9, "Alpha")), movie(2, D1, collection=(9, "Beta")),
                               movie(3, D1, collection=(8, None))])
    got = [tuple(r) for r in W.dim_collection(movies).collect()]
    assert got == [(9, "Beta", None)]


def test_dim_country_skips_never_named(spark):
    countries = spark.createDataFrame(
        [(1, "US", "United States", "production", D1), (2, "US", "USA", "production", D1),
         (1, "JP", None, "origin", D1)],
        "movie_id long, country_code string, country_name string, relation string, ingestion_date date")
    got = [tuple(r) for r in W.dim_country(countries).collect()]
    assert got == [("US", "United States")]
    result = W.bridge_movie_country(countries, movies_df(spark, [movie(1), movie(2)]))
    assert {r["rejection_reason"] for r in result.rejects.collect()} == {"unknown country_code"}
    assert result.rows.count() == 2


def test_dim_date_calendar(spark):
    days = W.dim_date(spark, "1999-12-30", "2000-01-01").orderBy("date_id").collect()
    assert [(r["date_id"], r["decade"]) for r in days] == [(19991230, 1990), (19991231, 1990), (20000101, 2000)]


def test_slugs_number_repeats_and_resolve_clashes(spark):
    entities = spark.createDataFrame(
        [("person", 3, "Rocky"), ("person", 1, "Rocky"), ("person", 2, "Rocky 2"), ("person", 4, "Zoë Kravitz"),
         ("person", 5, ""), ("person", 6, "John Smith"), ("person", 7, "John Smith"), ("movie", 1, "Rocky")],
        "entity string, id long, name string")
    got = {(r["entity"], r["id"]): r["slug"] for r in W.assign_slugs(entities).collect()}
    # "rocky-2" is both the second Rocky's number and the base of "Rocky 2": the smaller id keeps it
    assert got[("person", 1)] == "rocky" and got[("person", 2)] == "rocky-2"
    assert got[("person", 3)] == "rocky-2--3"
    assert got[("person", 4)] == "zoe-kravitz" and got[("person", 5)] == "untitled"
    assert got[("person", 6)] == "john-smith" and got[("person", 7)] == "john-smith-2"
    assert got[("movie", 1)] == "rocky"
    persons = [v for (e, _), v in got.items() if e == "person"]
    assert len(persons) == len(set(persons))


def test_fact_movie_metrics_rejects(spark):
    movies = movies_df(spark, [
        movie(1, genres=(28, 12)), movie(2, release=None), movie(3, genres=(99, 28)), movie(4, genres=()),
        movie(5, genres=None), movie(6, release=datetime.date(1850, 1, 1)), movie(7, title=None)])
    genres = silver_genres(genre_docs_df(spark, GENRES)).rows
    result = W.fact_movie_metrics(movies, genres)
    rows = sorted((r["movie_id"], r["genre_id"], r["date_id"], str(r["rating"])) for r in result.rows.collect())
    assert rows == [(1, 12, 19940101, "8.00"), (1, 28, 19940101, "8.00"), (3, 28, 19940101, "8.00")]
    reasons = sorted((r["movie_id"], r["rejection_reason"]) for r in result.rejects.collect())
    assert reasons == [(2, "missing release_date"), (3, "unknown genre_id"), (4, "no genres"), (5, "no genres"),
                       (6, "unknown date_id"), (7, "unknown movie_id")]


def test_fact_keys_resolve_against_dimensions_as_of_the_date(spark):
    # film 1 is first titled on D2, so its D1 metrics are rejected but its D2 metrics load
    movies = movies_df(spark, [movie(1, D1, title=None, rating=5.0), movie(1, D2, title="Late", rating=6.0)])
    genres = silver_genres(genre_docs_df(spark, GENRES)).rows
    result = W.fact_movie_metrics(movies, genres)
    assert [(r["ingestion_date"], str(r["rating"])) for r in result.rows.collect()] == [(D2, "6.00")]
    assert [(r["ingestion_date"], r["rejection_reason"]) for r in result.rejects.collect()] == [
        (D1, "unknown movie_id")]


def test_stale_fact_rows_stay(spark):
    movies = movies_df(spark, [movie(1, D1, genres=(28,), rating=7.0), movie(1, D2, genres=(12,), rating=8.0)])
    genres = silver_genres(genre_docs_df(spark, GENRES)).rows
    rows = sorted((r["genre_id"], str(r["rating"]), r["ingestion_date"])
                  for r in W.fact_movie_metrics(movies, genres).rows.collect())
    assert rows == [(12, "8.00", D2), (28, "7.00", D1)]


def test_fact_credit_rules(spark):
    movies = movies_df(spark, [movie(1)])
    people = people_df(spark, [(10, "Actor", 1.0, D1), (20, "Director", 2.0, D1)])
    credits = credits_bridge_df(spark, [
        (1, 10, "cast", "Acting", "Second", 4, D1), (1, 10, "cast", "Acting", "First", 1, D1),
        (1, 20, "crew", "Directing", "Director", None, D1), (1, 20, "crew", "Writing", "Screenplay", None, D1),
        (1, 99, "crew", "Crew", "Stunts", None, D1), (2, 10, "cast", "Acting", "X", 0, D1),
        (1, 20, "crew", "", "Editor", None, D1), (1, 20, "crew", "Editing", None, None, D1),
        (1, None, "crew", "Sound", "Mixer", None, D1)])
    result = W.fact_credit(credits, movies, people)
    rows = sorted((r["person_id"], r["department"], r["job"], r["character_name"], r["ordering"])
                  for r in result.rows.collect())
    assert rows == [(10, "Acting", "Actor", "First", 1), (20, "Directing", "Director", None, None),
                    (20, "Writing", "Screenplay", None, None)]
    reasons = sorted(r["rejection_reason"] for r in result.rejects.collect())
    assert reasons == ["missing department or job", "missing department or job", "unknown movie_id",
                       "unknown person_id", "unknown person_id"]


def test_fact_collaboration_keeps_known_ends(spark):
    edges = spark.createDataFrame([(10, 20, 1, 1994, 1994), (10, 99, 1, None, None), (11, 20, 2, 1990, 2000)],
                                  "person_a_id long, person_b_id long, films_together long, first_year int, "
                                  "last_year int")
    persons = spark.createDataFrame([(10,), (11,), (20,)], "person_id long")
    result = W.fact_collaboration(edges, persons)
    assert result.rows.count() == 2 and result.rejects.count() == 1


def test_collaboration_fact_built_from_known_people_equals_the_looked_up_edges(spark, sf0001):
    wh = W.Warehouse.from_folder(spark, sf0001)
    people = wh.dim_person.where("person_id % 3 != 0")
    wh = W.Warehouse(wh.silver, {"dim_person": people})
    edges = Gold(wh.silver).collaboration_edges
    expected = as_sorted(W.fact_collaboration(edges, people).rows.collect())
    assert as_sorted(wh.fact_collaboration.collect()) == expected
    assert 0 < len(expected) < edges.count()


def test_person_popularity_scale(spark):
    people = people_df(spark, [(1, "A", 1.23456, D1), (2, "B", -0.00005, D1), (3, None, 1.0, D1)])
    got = {r["person_id"]: str(r["popularity"]) for r in W.dim_person(people).collect()}
    assert got == {1: "1.2346", 2: "-0.0001"}


def test_warehouse_tables_from_folder(spark, sf0001):
    wh = W.Warehouse.from_folder(spark, sf0001)
    tables = wh.tables()
    assert tables["dim_movie"].where(F.col("slug").isNull()).count() == 0
    assert tables["fact_movie_metrics"].count() > 0


def test_join_of_a_person_with_most_credits_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        ids = spark.range(1, 9_001).withColumnRenamed("id", "movie_id")
        movies = movies_df(spark, [movie(1)]).drop("movie_id").crossJoin(ids)
        people = people_df(spark, [(p, "P", 1.0, D1) for p in range(10, 30)])
        credits = movies.select("movie_id", F.when(F.col("movie_id") % 9 > 0, 10).otherwise(11 + F.col("movie_id") % 19)
                                .alias("person_id"), F.lit("crew").alias("credit_type"), F.lit("Crew").alias("department"),
                                F.sha2(F.col("movie_id").cast("string"), 256).alias("role"),
                                F.lit(None).cast("int").alias("ordering"), "ingestion_date")
        rows = W.fact_credit(credits, movies, people).rows
        assert len(rows.collect()) == 9_000
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
