"""Incremental loading: pending dates, late partitions, resume, stream equals batch."""

from __future__ import annotations

import datetime
import os

from casebuilders import as_sorted
from pyspark.sql import functions as F

from reelhouse.plans import incremental
from reelhouse.plans.catch_up import build_missing_silver, catalog_catch_up
from reelhouse.sources.tables import CatalogTables
from reelhouse.streaming.warehouse_stream import SILVER, WarehouseStream


def test_pending_after_watermark(spark):
    movies = spark.createDataFrame(
        [(1, datetime.date(2025, 6, d), datetime.datetime(2025, 6, d, 3)) for d in (19, 20, 21)],
        "movie_id long, ingestion_date date, written_at timestamp")
    marks = spark.createDataFrame([("load_facts", datetime.date(2025, 6, 20), datetime.datetime(2025, 6, 20, 5))],
                                  "loader_name string, last_ingestion_date date, updated_at timestamp")
    got = sorted(tuple(r) for r in incremental.pending_partitions(movies, marks).collect())
    assert got == [("load_dimensions", datetime.date(2025, 6, d), i + 1) for i, d in enumerate((19, 20, 21))] + [
        ("load_facts", datetime.date(2025, 6, 21), 1)]


def test_late_partitions(spark, sf001):
    tables = CatalogTables(spark, sf001)
    late = incremental.late_partitions(tables["movies"], tables["etl_watermarks"]).collect()
    assert {(r["loader_name"], r["ingestion_date"]) for r in late} == {
        (name, datetime.date(2025, 5, 20)) for name in incremental.LOADERS} | {
        (name, datetime.date(2025, 6, 2)) for name in incremental.LOADERS}


def _non_late_dates(tables):
    late = {r[0] for r in incremental.late_partitions(tables["movies"], tables["etl_watermarks"])
            .select("ingestion_date").collect()}
    every = [r[0] for r in tables["movies"].select("ingestion_date").distinct().collect()]
    return sorted(d for d in every if d not in late)


def _assert_same(left: dict, right: dict):
    for name, df in right.items():
        a = as_sorted(left[name].select(*df.columns).collect())
        b = as_sorted(df.collect())
        assert a == b, name


def test_incremental_load_equals_full_load(spark, sf0001, tmp_dir):
    tables = CatalogTables(spark, sf0001)
    loader = incremental.IncrementalLoader(spark, tables, os.path.join(tmp_dir, "wh"))
    run = loader.run()
    dates = _non_late_dates(tables)
    assert run.dates_loaded["load_dimensions"] and run.dates_loaded["load_facts"]
    control = {r["loader_name"]: r["last_ingestion_date"] for r in loader.control().collect()}
    assert set(control.values()) == {max(dates)}
    _assert_same(loader.warehouse(), incremental.full_load_tables(spark, tables, dates))
    again = loader.run()
    assert again.dates_loaded == {"load_dimensions": [], "load_facts": []}


def test_resume_after_partial_date(spark, sf0001, tmp_dir):
    tables = CatalogTables(spark, sf0001)
    loader = incremental.IncrementalLoader(spark, tables, os.path.join(tmp_dir, "wh"))
    first = loader.run(stop_after=1, fail_partway=True)
    assert first.stopped and all(len(v) == 1 for v in first.dates_loaded.values())
    assert loader.watermark("load_dimensions") == first.dates_loaded["load_dimensions"][0]
    loader.run()
    _assert_same(loader.warehouse(), incremental.full_load_tables(spark, tables, _non_late_dates(tables)))


def test_stream_drained_twice_equals_batch(spark, sf0001, tmp_dir):
    tables = CatalogTables(spark, sf0001)
    # the first run finds no credits, links or people of the last date, and only a part of its films
    last = tables["movies"].agg(F.max("ingestion_date")).first()[0]
    arriving = {name: os.path.join(tmp_dir, "arriving", name) for name in SILVER}
    is_last = F.col("ingestion_date") == F.lit(last)
    for name, folder in arriving.items():
        early = ~is_last | (F.col("movie_id") % 2 == 0) if name == "movies" else ~is_last
        tables[name].where(early).repartitionByRange(3, "written_at").write.parquet(folder)
    root, checkpoint = os.path.join(tmp_dir, "wh"), os.path.join(tmp_dir, "checkpoint")
    first = WarehouseStream(spark, tables, root)
    first.run(arriving, checkpoint, max_files_per_trigger=2)
    assert first.loader.watermark("load_facts") == last
    for name, folder in arriving.items():
        late = is_last & (F.col("movie_id") % 2 != 0) if name == "movies" else is_last
        tables[name].where(late).coalesce(1).write.mode("append").parquet(folder)
    second = WarehouseStream(spark, tables, root)
    second.run(arriving, checkpoint)
    assert second.loaded == {"load_dimensions": 0, "load_facts": 0}

    batch = incremental.IncrementalLoader(spark, tables, os.path.join(tmp_dir, "batch"))
    batch.run_together()
    _assert_same(second.loader.warehouse(), batch.warehouse())
    _assert_same(batch.warehouse(), incremental.full_load_tables(spark, tables, _non_late_dates(tables)))
    assert as_sorted(second.loader.stored_slugs().collect()) == as_sorted(batch.stored_slugs().collect())
    marks = [loader.control().select("loader_name", "last_ingestion_date") for loader in (second.loader, batch)]
    assert as_sorted(marks[0].collect()) == as_sorted(marks[1].collect())


def test_catch_up_builds_and_loads_landed_dates(spark, sf0001, tmp_dir):
    tables = CatalogTables(spark, sf0001)
    last = tables["movies"].agg(F.max("ingestion_date")).first()[0]
    films = {r["movie_id"]: r for r in catalog_catch_up(tables, tmp_dir).collect()}
    landed = tables["detail_docs"].where((F.col("ingestion_date") > F.lit(last)) & F.col("id").isNotNull()
                                         & F.col("title").isNotNull()).select("id").distinct().collect()
    known = {r[0] for r in tables["movies"].select("movie_id").distinct().collect()}
    assert landed and all(films[r["id"]]["status"] == "new" for r in landed if r["id"] not in known)

    grown = build_missing_silver(tables, tmp_dir)
    new_dates = [r[0] for r in grown["movies"].where(F.col("ingestion_date") > F.lit(last)).select("ingestion_date")
                 .distinct().collect()]
    loader = incremental.IncrementalLoader(spark, grown, os.path.join(tmp_dir, "warehouse"))
    _assert_same(loader.warehouse(), incremental.full_load_tables(spark, grown, _non_late_dates(tables) + new_dates))
    again = catalog_catch_up(tables, tmp_dir).collect()
    assert {r["status"] for r in again} == {"same"}
    assert all(r["credit_count"] == films[r["movie_id"]]["credit_count"] for r in again) and len(again) == len(films)
