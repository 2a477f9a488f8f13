"""JSON landing round trip, corrupt-file isolation, streaming silver, keyed fetching."""

from __future__ import annotations

import os

import pandas as pd
from casebuilders import as_sorted
from pyspark.sql import functions as F

from reelhouse.plans import fetch, landing, silver
from reelhouse.sources import json_files, schemas
from reelhouse.sources.tables import read_table
from reelhouse.streaming.silver_stream import stream_silver


def test_landing_round_trip(spark, sf0001, tmp_dir):
    docs = read_table(spark, sf0001, "detail_docs")
    landed = json_files.land_documents(docs, tmp_dir, schemas.DETAIL_JSON).collect()
    assert len(landed) == docs.count() and {r["entity"] for r in landed} == {"movie_details"}
    back = (spark.read.schema(schemas.DETAIL_JSON).option("multiLine", True)
            .json(os.path.join(tmp_dir, "bronze/movie_details/*/*.json")))
    body = [f.name for f in schemas.DETAIL_JSON.fields]
    assert as_sorted(back.collect()) == as_sorted(docs.select(*body).collect())


def test_corrupt_files_are_set_aside(spark, sf0001, tmp_dir):
    docs = read_table(spark, sf0001, "detail_docs")
    json_files.land_documents(docs, tmp_dir, schemas.DETAIL_JSON).count()
    folder = os.path.join(tmp_dir, "bronze/movie_details")
    dates = sorted(os.listdir(folder))
    # made-up damaged files for the test: truncated, empty, plain text, a JSON array, more after the object
    damaged = {"cut.json": '{"id": 5, "title": "Trunc', "empty.json": "", "text.json": "hello", "arr.json": "[1]",
               "tail.json": '{"id": 6} xyz', "two.json": '{"id": 7}{"id": 8}'}
    for name, text in damaged.items():
        with open(os.path.join(folder, dates[0], name), "w", encoding="utf-8") as handle:
            handle.write(text)
    only_bad = os.path.join(folder, "ingestion_date=2031-01-01")
    os.makedirs(only_bad)
    with open(os.path.join(only_bad, "bad.json"), "w", encoding="utf-8") as handle:
        handle.write("{oops")
    result = landing.isolate_detail_files(spark, folder)
    statuses = {r["path"]: r["status"] for r in result.files.collect()}
    assert sum(1 for s in statuses.values() if s == "corrupt") == len(damaged) + 1
    assert sum(1 for s in statuses.values() if s == "ok") == docs.count()
    expected = silver.silver_movies(docs).rows.drop("ingestion_date")
    assert as_sorted(result.silver.drop("ingestion_date").collect()) == as_sorted(expected.collect())
    failed = [r["ingestion_date"] for r in result.date_report.where("failed").collect()]
    assert [str(d) for d in failed] == ["2031-01-01"]


def test_streamed_silver_equals_batch(spark, sf0001, tmp_dir):
    sources = {}
    for kind, table in (("detail", "detail_docs"), ("credit", "credit_docs")):
        path = os.path.join(tmp_dir, kind)
        read_table(spark, sf0001, table).repartitionByRange(4, "landed_at", "landed_path").write.parquet(path)
        for i, part in enumerate(sorted(p for p in os.listdir(path) if p.startswith("part-"))):
            os.utime(os.path.join(path, part), (1_700_000_000 + 10 * i,) * 2)
        sources[kind] = path
    out = os.path.join(tmp_dir, "out")
    counts = stream_silver(spark, sources["detail"], sources["credit"], out, max_files_per_trigger=1)
    details = read_table(spark, sf0001, "detail_docs")
    credits = read_table(spark, sf0001, "credit_docs")
    expected = {"movies": silver.silver_movies(details).rows, "people": silver.silver_people(credits).rows,
                "credits": silver.silver_credits(credits).rows}
    for name, df in expected.items():
        got = spark.read.parquet(os.path.join(out, "silver", name)).select(*df.columns)
        assert as_sorted(got.collect()) == as_sorted(df.collect()), name
    assert counts.agg(F.sum("rows")).collect()[0][0] == sum(df.count() for df in expected.values())
    again = stream_silver(spark, sources["detail"], sources["credit"], out)
    assert as_sorted(again.collect()) == as_sorted(counts.collect())


def test_fetch_retries_and_isolates(spark):
    attempts = {}

    class Flaky:
        """Made-up service: key 1 fails twice with 503, key 2 is missing, key 3 breaks the connection."""

        def __call__(self, kind, key, path):
            n = attempts.get(key, 0) + 1
            attempts[key] = n
            if key == "1":
                return fetch.Response(503, retry_after=0) if n <= 2 else fetch.Response(200, '{"id": 1}')
            if key == "2":
                return fetch.Response(404)
            if key == "3":
                raise fetch.FetchError("connection reset")
            return fetch.Response(200, '{"id": %s}' % key)

    requests = spark.createDataFrame([("movie_details", str(k), None) for k in range(1, 6)],
                                     "kind string, key string, path string")
    got = {r["key"]: r for r in fetch.fetch(requests, Flaky(), partitions=2, sleep=lambda s: None).collect()}
    assert got["1"]["ok"] and got["1"]["attempts"] == 3
    assert not got["2"]["ok"] and got["2"]["attempts"] == 1 and got["2"]["error"] == "HTTP 404"
    assert not got["3"]["ok"] and got["3"]["attempts"] == 4 and got["3"]["error"].startswith("network")
    assert got["4"]["ok"] and got["5"]["payload"] == '{"id": 5}'


def test_long_payloads_are_handed_on_in_small_frames():
    def long_answer(kind, key, path):
        return fetch.Response(200, '"' + "x" * (json_files.GATHERED_BYTES // 2) + '"')

    requests = pd.DataFrame({"kind": "credits", "key": [str(i) for i in range(7)], "path": "p"})
    frames = list(fetch._fetch_partition(long_answer, 0, 0)(iter([requests])))
    assert [len(f) for f in frames] == [2, 2, 2, 1]
    assert [key for f in frames for key in f["key"]] == list(requests["key"])


def test_keyed_fetch_from_landed_copy(spark, sf0001):
    from reelhouse import jobs
    outcome = {(r["kind"], r["ok"]): r["n"] for r in jobs.keyed_fetch(spark, sf0001).groupBy("kind", "ok").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert outcome.get(("movie_details", True), 0) > 0 and outcome.get(("credits", True), 0) > 0
    bad = jobs.keyed_fetch(spark, sf0001).where("NOT ok AND error NOT LIKE 'HTTP 404%'").count()
    assert bad == 0
