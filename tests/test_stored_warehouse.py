"""Stored tables: merges in parts, the key check before publishing, the site refresh and the rebuild."""

from __future__ import annotations

import datetime

import pytest
from casebuilders import credits_bridge_df, genre_docs_df, movie, movies_df, people_df
from pyspark.sql import functions as F
from reelhouse.plans import quality
from reelhouse.plans.incremental import IncrementalLoader, full_load_tables
from reelhouse.sources.tables import CatalogTables

DAYS = [datetime.date(2025, 6, d) for d in (1, 2, 3)]
COUNTRY = "country_code string, name string"


def _catalog(spark, folder):
    """Three silver dates: the first was loaded, the second arrived late, the third is pending."""
    one, late, new = DAYS
    movies = movies_df(spark, [movie(2, one, "Twin"), movie(3, one, "Solo"), movie(5, late, "Late"), movie(3, late, "Solo", revenue=7),
                               movie(1, new, "Twin"), movie(2, new, "Twin", genres=(28, 99))])
    late_write = F.when(F.col("ingestion_date") == F.lit(late), F.lit("2025-06-20 00:00:00")).otherwise("2025-06-01 04:00:00")
    tables = {
        "movies": movies.withColumn("written_at", late_write.cast("timestamp")),
        "people": people_df(spark, [(10, "Ann", 1.0, one), (11, "Ann", 1.0, late), (9, "Ann", 1.0, new)]),
        "credits_bridge": credits_bridge_df(spark, [(2, 10, "cast", "Acting", "A", 0, one), (3, 11, "cast", "Acting", "B", 0, new),
                                                    (5, 10, "crew", "Art", "Painter", None, late), (5, 10, "crew", "Art", "Painter", None, new)]),
        "genre_docs": genre_docs_df(spark, [("g/1", one, [(28, "Action")])]),
        "movie_companies": spark.sql("select 2L movie_id, 7L company_id, 'Big' company_name, '' logo_path, 'US' origin_country, "
                                     "date'2025-06-01' ingestion_date, timestamp'2025-06-01 04:00:00' written_at"),
        "movie_countries": spark.sql("select 2L movie_id, 'US' country_code, 'States' country_name, 'production' relation, "
                                     "date'2025-06-01' ingestion_date, timestamp'2025-06-01 04:00:00' written_at"),
        "movie_languages": spark.sql("select 2L movie_id, 'en' language_code, 'English' language_name, 'English' english_name, "
                                     "date'2025-06-01' ingestion_date, timestamp'2025-06-01 04:00:00' written_at"),
        "etl_watermarks": spark.sql("select explode(array('load_dimensions', 'load_facts')) loader_name, date'2025-06-02' "
                                    "last_ingestion_date, timestamp'2025-06-02 06:00:00' updated_at"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return CatalogTables(spark, folder)


def test_a_clean_rerun_clears_the_quarantine_of_its_date(spark, tmp_dir):
    loader = IncrementalLoader(spark, None, tmp_dir)
    rejects = spark.createDataFrame([("XX", DAYS[0], "unknown")], "country_code string, ingestion_date date, rejection_reason string")
    loader.quarantine("a", rejects.limit(0), DAYS[0])
    assert not loader.store.has(f"{tmp_dir}/quarantine/a/ingestion_date={DAYS[0]}")
    loader.quarantine("a", rejects, DAYS[0])
    assert spark.read.parquet(f"{tmp_dir}/quarantine/a").count() == 1
    loader.quarantine("a", rejects.limit(0), DAYS[0])
    assert spark.read.parquet(f"{tmp_dir}/quarantine/a").count() == 0
