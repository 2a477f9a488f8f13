"""Silver builders on small landed documents."""

from __future__ import annotations

from casebuilders import D1, D2, cast_member, credit, credits_df, crew_member, detail, details_df, genre_docs_df

from reelhouse.plans import silver


def test_last_document_wins_by_landed_path_not_number(spark):
    # "99.json" sorts after "100.json" in binary order, so it is the last document
    docs = details_df(spark, [
        detail("bronze/movie_details/ingestion_date=2025-06-11/100.json", id=7, title="From 100", runtime="100"),
        detail("bronze/movie_details/ingestion_date=2025-06-11/99.json", id=7, title="From 99", runtime="99"),
        detail("bronze/movie_details/ingestion_date=2025-06-12/1.json", day=D2, id=7, title="Next day"),
        detail("bronze/movie_details/ingestion_date=2025-06-11/x.json", id=None, title="No id"),
    ])
    result = silver.silver_movies(docs)
    got = {(r["ingestion_date"], r["movie_id"]): r["title"] for r in result.rows.collect()}
    assert got == {(D1, 7): "From 99", (D2, 7): "Next day"}
    assert result.rejects.count() == 1
    report = {r["ingestion_date"]: r for r in result.report.collect()}
    assert report[D1]["null_id_dropped"] == 1 and report[D1]["collapsed"] == 1 and report[D1]["rows_kept"] == 1


def test_movie_typing_and_genres(spark):
    docs = details_df(spark, [
        detail("a.json", id=1, title="A", release_date="2019-02-30", budget="n/a", revenue="97.5",
               vote_average="7.25", tagline="", homepage="", overview="", genres=None,
               belongs_to_collection={"id": 5, "name": "Saga", "poster_path": "/p.jpg"}),
        detail("b.json", id=2, title="B", release_date="2001-05-04", budget="120.0", revenue="",
               genres=[{"id": 28, "name": "Action"}, {"id": None, "name": "?"}, {"id": 12, "name": "Adv"}]),
    ])
    rows = {r["movie_id"]: r for r in silver.silver_movies(docs).rows.collect()}
    a, b = rows[1], rows[2]
    assert a["release_date"] is None and a["budget"] is None and a["revenue"] is None
    assert a["vote_average"] == 7.25 and a["tagline"] is None and a["homepage"] is None and a["overview"] == ""
    assert a["genre_ids"] == [] and (a["collection_id"], a["collection_name"]) == (5, "Saga")
    assert b["budget"] == 120 and b["revenue"] is None and b["genre_ids"] == [28, None, 12]
    assert b["collection_id"] is None


def test_people_last_sighting_cast_before_crew(spark):
    docs = credits_df(spark, [
        credit("c/1.json", id=1, cast=[cast_member(10, name="Cast name", profile="")],
               crew=[crew_member(10, name="Crew name", profile="/x.jpg")]),
        credit("c/2.json", id=None, cast=None, crew=[crew_member(11, name=" Padded ", popularity=float("nan"))]),
        credit("c/3.json", id=3, cast=[cast_member(None)], crew=None),
    ])
    rows = {r["person_id"]: r for r in silver.silver_people(docs).rows.collect()}
    assert set(rows) == {10, 11}
    assert rows[10]["name"] == "Crew name" and rows[10]["profile_path"] == "/x.jpg"
    assert rows[11]["name"] == " Padded " and rows[11]["popularity"] is None


def test_credits_key_and_last_element(spark):
    docs = credits_df(spark, [
        credit("c/1.json", id=1,
               cast=[cast_member(10, character="Hero", order=4), cast_member(10, character="Hero", order=1),
                     cast_member(11, character=None, order=2), cast_member(11, character=None, order=3)],
               crew=[crew_member(10, department="Directing", job="Director"),
                     crew_member(10, department="Writing", job="Director"),
                     crew_member(12, department="", job="Screenplay")]),
        credit("c/2.json", id=None, cast=[cast_member(13)]),
    ])
    got = sorted(tuple(r) for r in silver.silver_credits(docs).rows.select(
        "movie_id", "person_id", "credit_type", "department", "role", "ordering").collect())
    assert got == [(1, 10, "cast", "Acting", "Hero", 1), (1, 10, "crew", "Writing", "Director", None),
                   (1, 11, "cast", "Acting", None, 3), (1, 12, "crew", "", "Screenplay", None)]


def test_genres_last_entry_and_empty_list(spark):
    genre_docs = genre_docs_df(spark, [
        ("g/1.json", D1, [(28, "Action"), (None, "Broken"), (28, "Action "), (12, "Adventure")]),
        ("g/2.json", D2, []),
    ])
    result = silver.silver_genres(genre_docs)
    assert sorted(tuple(r) for r in result.rows.collect()) == [(D1, 12, "Adventure"), (D1, 28, "Action ")]
    assert [r[0] for r in silver.empty_genre_dates(genre_docs).collect()] == [D2]


def test_link_tables(spark):
    docs = details_df(spark, [
        detail("d/1.json", id=1, title="A",
               production_companies=[{"id": 5, "name": "Old", "logo_path": "", "origin_country": "US"},
                                     {"id": 5, "name": "New", "logo_path": "/l.png", "origin_country": ""},
                                     {"id": None, "name": "x", "logo_path": None, "origin_country": None}],
               production_countries=[{"iso_3166_1": "GB", "name": "UK"}, {"iso_3166_1": "GB", "name": "Britain"}],
               origin_country=["US", "GB"],
               spoken_languages=[{"iso_639_1": "en", "name": "", "english_name": "English"},
                                 {"iso_639_1": None, "name": "?", "english_name": "?"}]),
        detail("d/2.json", id=2, title="B", production_companies=None, production_countries=None,
               origin_country=None, spoken_languages=None),
    ])
    companies = [tuple(r) for r in silver.silver_movie_companies(docs).rows.select(
        "movie_id", "company_id", "company_name", "logo_path", "origin_country").collect()]
    assert companies == [(1, 5, "New", "/l.png", None)]
    countries = sorted(tuple(r) for r in silver.silver_movie_countries(docs).rows.select(
        "movie_id", "country_code", "country_name", "relation").collect())
    assert countries == [(1, "GB", "Britain", "origin"), (1, "GB", "Britain", "production"),
                         (1, "US", None, "origin")]
    languages = [tuple(r) for r in silver.silver_movie_languages(docs).rows.select(
        "movie_id", "language_code", "language_name", "english_name").collect()]
    assert languages == [(1, "en", "", "English")]


def test_orphan_report(spark):
    details = details_df(spark, [detail("d/1.json", id=1, title="A")])
    credit_docs = credits_df(spark, [credit("c/1.json", id=1, cast=[cast_member(10)]),
                                     credit("c/2.json", id=2, cast=[cast_member(11)], crew=[crew_member(12)])])
    credits = silver.silver_credits(credit_docs).rows
    people = silver.silver_people(credit_docs).rows.where("person_id != 12")
    report = {r["side"]: r for r in silver.credit_orphan_report(
        credits, silver.silver_movies(details).rows, people).collect()}
    assert report["movie"]["orphan_rows"] == 2 and report["movie"]["sample_ids"] == [2]
    assert report["person"]["orphan_rows"] == 1 and report["person"]["sample_ids"] == [12]
