"""Streaming silver build: landed documents arrive as a stream and keep silver current.

Each micro-batch first appends its documents to a bronze store partitioned by
(ingestion_date, batch_id) — rewriting a batch's own folder, so a replayed batch
never duplicates — then rebuilds the silver partitions of the dates it touched from
every stored document of those dates, replacing those partitions only.  A late
document for a date that was already written therefore replaces that date's rows,
and any split into micro-batches, or a restart from the checkpoint, ends in the
same tables as one batch build over all documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.plans import silver as silver_plans
from reelhouse.sources import schemas as S
from reelhouse.sources.partitions import replace_dates

# Silver tables built from each document kind.
BUILDERS: dict[str, dict[str, Callable[[DataFrame], DataFrame]]] = {
    "detail": {"movies": lambda docs: silver_plans.silver_movies(docs).rows},
    "credit": {"people": lambda docs: silver_plans.silver_people(docs).rows,
               "credits": lambda docs: silver_plans.silver_credits(docs).rows},
}
SCHEMAS: dict[str, T.StructType] = {"detail": S.DETAIL_DOC, "credit": S.CREDIT_DOC}


class SilverStream:
    """Maintains the silver tables of one document kind under ``root``."""

    def __init__(self, spark: SparkSession, kind: str, root: str):
        self.spark = spark
        self.kind = kind
        self.root = root.rstrip("/")
        self.store = f"{self.root}/bronze_store/{kind}"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        stored = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        replace_dates(stored, self.store, "ingestion_date", "batch_id")
        # a batch touches a handful of dates: only that list reaches the driver
        dates = [r[0] for r in batch.select("ingestion_date").distinct().collect()]
        if not dates:
            return
        stored_schema = T.StructType([*SCHEMAS[self.kind].fields, T.StructField("batch_id", T.LongType())])
        docs = (self.spark.read.schema(stored_schema).parquet(self.store)
                .where(F.col("ingestion_date").isin(dates)).drop("batch_id"))
        for table, build in BUILDERS[self.kind].items():
            replace_dates(build(docs), f"{self.root}/silver/{table}")

    def run(self, source_dir: str, checkpoint: str, max_files_per_trigger: int = 1) -> None:
        """Drain every file now in ``source_dir`` (oldest first) and stop."""
        stream = (self.spark.readStream.schema(SCHEMAS[self.kind])
                  .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
        query = (stream.writeStream.foreachBatch(self.process_batch)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def table(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/silver/{name}")
        except Exception:
            return None


def silver_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """(ingestion_date, entity, rows) of the streamed silver movies, people and credits."""
    out = None
    for table in ("movies", "people", "credits"):
        df = spark.read.parquet(f"{root.rstrip('/')}/silver/{table}")
        counts = df.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("rows")).select(
            "ingestion_date", F.lit(f"silver_{table}").alias("entity"), "rows")
        out = counts if out is None else out.unionByName(counts)
    return out


def stream_silver(spark: SparkSession, detail_source: str, credit_source: str, root: str,
                  max_files_per_trigger: int = 1) -> DataFrame:
    """Run both document streams to the end and report the silver row counts."""
    SilverStream(spark, "detail", root).run(detail_source, f"{root}/checkpoints/detail", max_files_per_trigger)
    SilverStream(spark, "credit", root).run(credit_source, f"{root}/checkpoints/credit", max_files_per_trigger)
    return silver_row_counts(spark, root)
