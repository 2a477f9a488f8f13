"""Silver films from a folder of landed JSON files, with unreadable files set aside."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import silver as silver_plans
from reelhouse.sources import json_files
from reelhouse.sources import schemas as S


@dataclass
class IsolationResult:
    files: DataFrame          # path, ingestion_date, status
    silver: DataFrame         # silver films built from the readable files only
    date_report: DataFrame    # per date: ok and corrupt file counts, failed flag


def isolate_detail_files(spark: SparkSession, folder: str) -> IsolationResult:
    """Classify every ``*.json`` file under the dated folders of ``folder``; build silver from the good ones.

    ``folder`` holds ``ingestion_date=YYYY-MM-DD`` sub-folders of film-details files.
    A date whose files are all corrupt (or that has none) fails on its own: its row
    in ``date_report`` says so and it contributes no silver rows; other dates load.
    """
    base = folder.rstrip("/")
    files = json_files.read_document_files(spark, base)
    classified = files.select("path", "ingestion_date", "status", "text")
    docs = json_files.parse_documents(classified, S.DETAIL_JSON)
    silver = silver_plans.silver_movies(docs).rows
    report = classified.groupBy("ingestion_date").agg(
        F.count_if(F.col("status") == "ok").alias("ok_files"),
        F.count_if(F.col("status") == "corrupt").alias("corrupt_files"))
    report = report.withColumn("failed", F.col("ok_files") == 0)
    return IsolationResult(classified.select("path", "ingestion_date", "status"), silver, report)
