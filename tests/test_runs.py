"""The daily run and the dashboard refresh, each repeated into one folder."""

from __future__ import annotations

import datetime

from casebuilders import D1, as_sorted, genre_docs_df, movie, movies_df
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import analytics
from reelhouse.plans.gold import Gold
from reelhouse.plans.warehouse import SilverTables, Warehouse
from reelhouse.sources.tables import read_table


def test_gold_of_a_date_ignores_later_genre_lists(spark):
    later = D1 + datetime.timedelta(30)
    tables = {"genre_docs": genre_docs_df(spark, [("a", D1, [(28, "Action")]), ("b", later, [(28, "Renamed")])])}
    silver = SilverTables(tables, genre_until=D1, overrides={"movies": movies_df(spark, [movie(1)])})
    assert [r["genre_name"] for r in Gold(silver).genre_metrics.collect()] == ["Action"]


def test_a_large_mean_revenue_is_not_lost(spark):
    tables = {"genre_docs": genre_docs_df(spark, [("a", D1, [(28, "Action")])])}
    silver = SilverTables(tables, overrides={"movies": movies_df(spark, [movie(1, revenue=2_900_000_000)])})
    assert float(analytics.revenue_by_genre(Warehouse(silver)).first()["avg_revenue_per_movie"]) == 2.9e9


def test_daily_run_and_dashboard_refresh_can_be_repeated(spark, sf0001, tmp_dir):
    day = read_table(spark, sf0001, "detail_docs").agg(F.min("ingestion_date")).first()[0]
    first, again = (as_sorted(jobs.end_to_end_run(spark, sf0001, day, f"{tmp_dir}/run").collect()) for _ in range(2))
    assert first == again
    first, again = (as_sorted(jobs.dashboard_refresh(spark, sf0001, f"{tmp_dir}/board").collect()) for _ in range(2))
    assert first == again
