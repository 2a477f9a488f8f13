"""Builders of small landed documents and silver rows for the tests (all made up)."""

from __future__ import annotations

import datetime

from reelhouse.sources import schemas as S

D1 = datetime.date(2025, 6, 11)
D2 = datetime.date(2025, 6, 12)
LANDED_AT = datetime.datetime(2025, 6, 11, 3, 0, 0)

DETAIL_FIELDS = [f.name for f in S.DETAIL_DOC.fields]
CREDIT_FIELDS = [f.name for f in S.CREDIT_DOC.fields]


def detail(path, day=D1, **values):
    row = {name: None for name in DETAIL_FIELDS}
    row.update(landed_path=path, ingestion_date=day, landed_at=LANDED_AT)
    row.update(values)
    return tuple(row[name] for name in DETAIL_FIELDS)


def credit(path, day=D1, **values):
    row = {name: None for name in CREDIT_FIELDS}
    row.update(landed_path=path, ingestion_date=day, landed_at=LANDED_AT)
    row.update(values)
    return tuple(row[name] for name in CREDIT_FIELDS)


def cast_member(pid, name="A", character="C", order=0, popularity=1.0, profile="", known="Acting", gender=1):
    return (pid, name, gender, popularity, profile, known, character, order)


def crew_member(pid, name="B", department="Directing", job="Director", popularity=1.0, profile="", known="Directing",
                gender=2):
    return (pid, name, gender, popularity, profile, known, department, job)


def details_df(spark, rows):
    return spark.createDataFrame(rows, S.DETAIL_DOC)


def credits_df(spark, rows):
    return spark.createDataFrame(rows, S.CREDIT_DOC)


MOVIE_COLUMNS = ("movie_id bigint, title string, release_date date, runtime bigint, budget bigint, revenue bigint, "
                 "original_language string, status string, vote_average double, vote_count bigint, "
                 "popularity double, overview string, tagline string, poster_path string, backdrop_path string, "
                 "imdb_id string, original_title string, homepage string, collection_id bigint, "
                 "collection_name string, collection_poster_path string, genre_ids array<bigint>, "
                 "ingestion_date date, written_at timestamp")


def movie(movie_id, day=D1, title="T", release=datetime.date(1994, 1, 1), rating=8.0, revenue=100, genres=(28,),
          collection=None, votes=10, popularity=1.0, poster=None, imdb=None, original=None, runtime=90, budget=5):
    coll_id, coll_name = (collection or (None, None))
    return (movie_id, title, release, runtime, budget, revenue, "en", "Released", rating, votes, popularity, "",
            None, poster, None, imdb, original if original is not None else title, None, coll_id, coll_name, None,
            list(genres) if genres is not None else None, day, datetime.datetime(2025, 6, 11, 4, 0, 0))


def movies_df(spark, rows):
    return spark.createDataFrame(rows, MOVIE_COLUMNS)


def credits_bridge_df(spark, rows):
    """rows: (movie_id, person_id, credit_type, department, role, ordering, ingestion_date)."""
    full = [(*r, datetime.datetime(2025, 6, 11, 4, 0, 0)) for r in rows]
    return spark.createDataFrame(full, "movie_id bigint, person_id bigint, credit_type string, department string, "
                                       "role string, ordering bigint, ingestion_date date, written_at timestamp")


def people_df(spark, rows):
    """rows: (person_id, name, popularity, ingestion_date)."""
    full = [(pid, name, 1, pop, None, "Acting", day, datetime.datetime(2025, 6, 11, 4, 0, 0))
            for pid, name, pop, day in rows]
    return spark.createDataFrame(full, "person_id bigint, name string, gender bigint, popularity double, "
                                       "profile_path string, known_for_department string, ingestion_date date, "
                                       "written_at timestamp")


def genre_docs_df(spark, lists):
    """lists: [(landed_path, ingestion_date, [(id, name), ...])]."""
    rows = [(p, d, [{"id": i, "name": n} for i, n in entries] if entries is not None else None)
            for p, d, entries in lists]
    return spark.createDataFrame(rows, S.GENRE_DOC)


def as_sorted(rows):
    """Rows as tuples in a total order that tolerates nulls."""
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))
