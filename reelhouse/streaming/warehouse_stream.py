"""Incremental warehouse load driven by silver partitions arriving as a stream.

The six silver tables are one stream with one checkpoint: each row carries its table's name
and its columns in a struct of that name, so a micro-batch is stored with a single write.
A batch rewrites only its own folders, so a replay adds nothing.  It may hold several dates,
or part of one.

A date is complete once every table has delivered rows written after it, or when the stream
is drained.  Complete dates after a loader's watermark are loaded from the stored rows, with
one merge per table.  If rows of a loaded date arrive later, it is loaded again together with
the loaded dates after it.  So the final tables depend neither on how the stream was cut nor
on how many runs drained it.
"""

from __future__ import annotations

import datetime
from functools import partial, reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.merge import upsert
from reelhouse.plans.incremental import LOADERS, IncrementalLoader
from reelhouse.sources.partitions import replace_dates
from reelhouse.sources.tables import CatalogTables, OverlaidTables

SILVER = ("movies", "people", "credits_bridge", "movie_companies", "movie_countries", "movie_languages")


class WarehouseStream:
    """Streams silver rows into ``root`` and loads the warehouse stored there.

    ``tables`` holds the silver history that the warehouse was loaded from before the stream.
    """

    def __init__(self, spark: SparkSession, tables: CatalogTables, root: str):
        self.spark = spark
        self.tables = tables
        self.root = root.rstrip("/")
        self.loader = IncrementalLoader(spark, tables, self.root)
        self.rows = f"{self.root}/stream/rows"
        self.seen = f"{self.root}/stream/partitions"
        self.schemas = {name: T.StructType([f for f in tables[name].schema if f.name != "ingestion_date"]) for name in SILVER}
        self.loaded: dict[str, int] = {name: 0 for name in LOADERS}
        self.changed = False

    # ---- arriving rows

    def _arriving(self, name: str, folder: str, max_files: int) -> DataFrame:
        stream = (self.spark.readStream.schema(self.tables[name].schema).option("maxFilesPerTrigger", max_files)
                  .parquet(folder))
        return stream.select(F.lit(name).alias("source"), "ingestion_date", "written_at",
                             F.struct(*self.schemas[name].names).alias(name))

    def _stored(self, name: str) -> DataFrame:
        schema = T.StructType([T.StructField(name, self.schemas[name]), T.StructField("source", T.StringType()),
                               T.StructField("ingestion_date", T.DateType()), T.StructField("batch_id", T.LongType())])
        return (self.spark.read.schema(schema).parquet(self.rows).where(F.col("source") == name)
                .select(f"{name}.*", "ingestion_date"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        replace_dates(batch.groupBy("batch_id", "source", "ingestion_date").agg(
            F.max("written_at").alias("written_at"), F.count(F.lit(1)).alias("rows")), self.seen, "batch_id")
        new = batch.where(F.col("ingestion_date") > F.lit(self.history_end)) if self.history_end else batch
        replace_dates(new.drop("written_at").hint("rebalance", "source", "ingestion_date"),
                      self.rows, "source", "ingestion_date", "batch_id")
        batch.unpersist()
        self.load_complete(final=False)

    @property
    def history_end(self) -> datetime.date | None:
        """The last date that both loaders had passed before the stream; rows up to it are not stored again."""
        marks = {r["loader_name"]: r["last_ingestion_date"] for r in self.tables["etl_watermarks"].collect()}
        passed = [marks.get(name) for name in LOADERS]
        return None if None in passed else min(passed)

    def arrived(self, final: bool) -> dict[datetime.date, int]:
        """Rows that have arrived of each complete date."""
        seen = self.spark.read.parquet(self.seen)
        latest = {r[0]: r[1] for r in seen.groupBy("source").agg(F.max("written_at")).collect()}
        dates = seen.groupBy("ingestion_date").agg(F.max("written_at").alias("written_at"), F.sum("rows").alias("rows"))
        if not final:
            if len(latest) < len(SILVER):
                return {}
            dates = dates.where(F.col("written_at") < F.lit(min(latest.values())))
        return {r["ingestion_date"]: r["rows"] for r in dates.collect()}

    # ---- loading

    def _rows_loaded(self, name: str) -> dict[datetime.date, int]:
        stored = self.loader.states.read("streamed_dates")
        return {} if stored is None else {r["ingestion_date"]: r["rows"] for r in
                                          stored.where(F.col("loader_name") == name).collect()}

    def _remember(self, name: str, rows: dict[datetime.date, int]) -> None:
        update = self.spark.createDataFrame([(name, day, n) for day, n in rows.items()],
                                            "loader_name string, ingestion_date date, rows long")
        stored = self.loader.states.read("streamed_dates")
        self.loader.states.write("streamed_dates", update if stored is None else
                                 upsert(stored, update, ["loader_name", "ingestion_date"]))

    def load_complete(self, final: bool) -> None:
        arrived = self.arrived(final)
        for name, load in self.loader.steps().items():
            before = self._rows_loaded(name)
            grown = [day for day, rows in before.items() if arrived.get(day, 0) > rows]
            again = [day for day in before if grown and min(grown) <= day]
            new = list(takewhile(arrived.__contains__, self.loader.due(name)))  # dates load in ascending order only
            days = sorted({*again, *new})
            if not days:
                continue
            load(days, again=bool(again))
            self.changed = True
            self._remember(name, {day: arrived.get(day, before.get(day)) for day in days})
            if new:
                self.loader.set_watermark(name, new[-1])
                self.loaded[name] += len(new)

    def run(self, folders: dict[str, str], checkpoint: str, max_files_per_trigger: int = 1) -> DataFrame:
        """Drain the silver files now in ``folders`` (one per table, oldest file first) into the warehouse."""
        self.loader.tables = self.tables
        stored_anew = self.loader.bootstrap()
        stream = reduce(partial(DataFrame.unionByName, allowMissingColumns=True),
                        [self._arriving(name, folders[name], max_files_per_trigger) for name in SILVER])
        columns = T.StructType([T.StructField(name, self.schemas[name]) for name in SILVER])
        parts = "source string, ingestion_date date, batch_id long"
        self.spark.createDataFrame([], T.StructType([*columns, *T.StructType.fromDDL(parts)])).write.mode(
            "append").partitionBy("source", "ingestion_date", "batch_id").parquet(self.rows)
        self.loader.tables = OverlaidTables(self.tables, {name: partial(self._stored, name) for name in SILVER})
        query = (stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        self.load_complete(final=True)
        if stored_anew or self.changed:
            self.loader.renew_slugs()
        self.loader.prune()
        self.loader.states.prune("streamed_dates")
        return self.loader.control().select("loader_name", "last_ingestion_date")
