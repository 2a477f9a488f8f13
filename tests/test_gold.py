"""Gold aggregates and the collaboration graph on the three-film case."""

from __future__ import annotations

import datetime

from casebuilders import D1, credits_bridge_df, genre_docs_df, movie, movies_df, people_df
from pyspark.sql import functions as F

from reelhouse.plans import gold
from reelhouse.plans.warehouse import SilverTables

M = 1_000_000


def three_films(spark):
    movies = movies_df(spark, [
        movie(1, release=datetime.date(1994, 6, 1), rating=8.0, revenue=100 * M, genres=(28, 12)),
        movie(2, release=datetime.date(1999, 6, 1), rating=7.0, revenue=50 * M, genres=(28,)),
        movie(3, release=datetime.date(2005, 6, 1), rating=6.5, revenue=200 * M, genres=(12,))])
    credits = credits_bridge_df(spark, [
        (1, 10, "cast", "Acting", "Hero", 0, D1), (2, 10, "cast", "Acting", "Hero", 0, D1),
        (3, 11, "cast", "Acting", "Villain", 0, D1),
        (1, 20, "crew", "Directing", "Director", None, D1), (2, 20, "crew", "Directing", "Director", None, D1),
        (3, 20, "crew", "Production", "Producer", None, D1)])
    people = people_df(spark, [(10, "Ten", 1.0, D1), (11, "Eleven", 1.0, D1), (20, "Twenty", 1.0, D1)])
    return movies, credits, people


def gold_of(spark, movies, credits, people):
    genre_docs = genre_docs_df(spark, [("g/1.json", D1, [(28, "Action"), (12, "Adventure")])])
    silver = SilverTables(None, overrides={"movies": movies, "credits_bridge": credits, "people": people,
                                           "genre_docs": genre_docs})
    g = gold.Gold(silver)
    g.__dict__["genre_metrics"] = gold.genre_metrics(g.films, gold.genre_names(genre_docs))
    return g


def test_genre_and_decade_metrics(spark):
    g = gold_of(spark, *three_films(spark))
    genres = {r["genre_id"]: r for r in g.genre_metrics.collect()}
    assert (genres[28]["movie_count"], genres[28]["avg_rating"], genres[28]["total_revenue"]) == (2, 7.5, 150 * M)
    assert genres[12]["movie_count"] == 2 and genres[12]["genre_name"] == "Adventure"
    decades = [(r["decade"], r["movie_count"]) for r in g.decade_stats.orderBy("decade").collect()]
    assert decades == [(1990, 2), (2000, 1)]


def test_actor_and_director_aggregates(spark):
    g = gold_of(spark, *three_films(spark))
    actors = {r["person_id"]: (r["film_count"], r["avg_rating"]) for r in g.actor_filmography.collect()}
    assert actors == {10: (2, 7.5), 11: (1, 6.5)}
    directors = {r["person_id"]: (r["film_count"], r["avg_rating"], r["total_revenue"])
                 for r in g.director_ratings.collect()}
    assert directors == {20: (2, 7.5, 150 * M)}


def test_key_credits_and_edges(spark):
    movies = movies_df(spark, [movie(1, release=datetime.date(1994, 1, 1))])
    credits = credits_bridge_df(spark, [
        (1, 10, "cast", "Acting", "A", 0, D1), (1, 11, "cast", "Acting", "B", 1, D1),
        (1, 12, "cast", "Acting", "C", 40, D1), (1, 20, "crew", "Directing", "Director", None, D1),
        (1, 30, "crew", "Crew", "Craft Service", None, D1)])
    g = gold_of(spark, movies, credits, people_df(spark, []))
    assert sorted(r["person_id"] for r in g.key_credits.collect()) == [10, 11, 20]
    pairs = sorted((r["person_a_id"], r["person_b_id"]) for r in g.collaboration_edges.collect())
    assert pairs == [(10, 11), (10, 20), (11, 20)]


def test_edge_years_and_undated_films(spark):
    movies = movies_df(spark, [movie(1, release=datetime.date(1994, 1, 1)), movie(2, release=datetime.date(2001, 1, 1)),
                               movie(3, release=None)])
    credits = credits_bridge_df(spark, [
        (m, p, "crew", "Directing", "Director", None, D1) for m in (1, 2) for p in (10, 20)] + [
        (3, 30, "cast", "Acting", "A", 0, D1), (3, 31, "cast", "Acting", "B", 1, D1)])
    edges = {(r["person_a_id"], r["person_b_id"]): (r["films_together"], r["first_year"], r["last_year"])
             for r in gold_of(spark, movies, credits, people_df(spark, [])).collaboration_edges.collect()}
    assert edges == {(10, 20): (2, 1994, 2001), (30, 31): (1, None, None)}


def test_only_current_film_versions_count(spark):
    later = datetime.date(2025, 6, 12)
    movies = movies_df(spark, [movie(1, D1, rating=5.0), movie(1, later, rating=9.0)])
    credits = credits_bridge_df(spark, [(1, 10, "cast", "Acting", "A", 0, D1), (1, 11, "cast", "Acting", "B", 0, later)])
    g = gold_of(spark, movies, credits, people_df(spark, []))
    assert [r["person_id"] for r in g.actor_filmography.collect()] == [11]
    assert g.decade_stats.select(F.first("avg_rating")).collect()[0][0] == 9.0


def test_cast_size_quantiles_within_rank_tolerance(spark):
    import random
    rnd = random.Random(7)
    films = [movie(i, release=datetime.date(1990 + i % 20, 1, 1)) for i in range(1, 301)]
    sizes = {i: rnd.randint(0, 40) for i in range(1, 301)}
    credits = [(i, p, "cast", "Acting", f"r{p}", p, D1) for i, n in sizes.items() for p in range(n)]
    movies = movies_df(spark, films)
    cb = credits_bridge_df(spark, credits)
    g = gold_of(spark, movies, cb, people_df(spark, []))
    got = {r["decade"]: r for r in gold.cast_size_quantiles(g.films, g.credits).collect()}
    for decade in (1990, 2000):
        values = sorted(sizes[i] for i in sizes if (1990 + i % 20) // 10 * 10 == decade)
        n = len(values)
        assert got[decade]["films"] == n and got[decade]["max_cast"] == max(values)
        for q, col in ((0.5, "median_cast"), (0.9, "p90_cast")):
            ranks = [k + 1 for k, v in enumerate(values) if v == got[decade][col]]
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n) + 1
