"""Physical plans: columns pruned at the scan, filters pushed down, no pair explosion."""

from __future__ import annotations

import datetime

import pytest

from reelhouse import jobs
from reelhouse.plans import warehouse as W
from reelhouse.sources.tables import CatalogTables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return CatalogTables(spark, sf001)


def test_dimension_scan_reads_only_its_columns(spark, sf001):
    text = plan(jobs.dim_movie(spark, sf001))
    scan = next(line for line in text.splitlines() if "movies.parquet" in line)
    assert "genre_ids" not in scan and "vote_average" not in scan and "popularity" not in scan


def test_date_slice_reaches_the_scan(tables):
    silver = W.SilverTables(tables, [datetime.date(2025, 6, 6)])
    text = plan(W.dim_movie(silver.movies))
    assert "PushedFilters" in text and "EqualTo(ingestion_date,2025-06-06)" in text


def test_no_cartesian_products_in_pair_jobs(spark, sf001):
    for name in ("gold_collaboration_edges", "signature_partnerships", "actor_collaboration_frequency",
                 "movies_by_decade", "fact_credit", "person_filmography"):
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_calendar_is_a_predicate_not_a_join(spark, sf001):
    text = plan(jobs.movies_by_decade(spark, sf001))
    # the only generator is the explode of each film's genre list, never a generated calendar
    assert "sequence(" not in text and "1900-01-01" in text


def test_gold_films_carry_only_measures(spark, sf001):
    text = plan(jobs.gold_decade_stats(spark, sf001))
    scan = next(line for line in text.splitlines() if "movies.parquet" in line)
    assert "overview" not in scan and "tagline" not in scan


def test_people_are_looked_up_before_collaboration_pairs_are_formed(spark, sf001):
    text = W.Warehouse.from_folder(spark, sf001).fact_collaboration._jdf.queryExecution().optimizedPlan().toString()
    lines = text.splitlines()
    pairs = next(i for i, line in enumerate(lines) if "Join Inner" in line and "person_a_id" in line)
    assert any("Join LeftSemi" in line for line in lines[pairs:])
    assert not any("Join" in line for line in lines[:pairs])


@pytest.fixture()
def large_tables(spark):
    """Joins as they are planned for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_credits_lie_by_film_when_they_merge(spark, sf001, large_tables):
    fact = plan(jobs.fact_credit(spark, sf001))
    assert "Exchange hashpartitioning(movie_id" in fact and ", department#" not in "".join(
        line for line in fact.splitlines() if "Exchange hashpartitioning(" in line)
    pairs = plan(jobs.key_credits(spark, sf001))
    assert not any("role#" in line for line in pairs.splitlines() if "Exchange hashpartitioning(" in line)
