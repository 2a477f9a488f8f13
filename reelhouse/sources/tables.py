"""Readers for the landed and silver tables of one catalog folder.

A catalog folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Landed document tables are read with their explicit nested schema; silver tables with
their own columns.  Every reader is lazy, so Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources import schemas as S

DOCUMENT_SCHEMAS = {
    "detail_docs": S.DETAIL_DOC,
    "credit_docs": S.CREDIT_DOC,
    "genre_docs": S.GENRE_DOC,
    "listing_pages": S.LISTING_PAGE,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a catalog folder; landed documents get their declared schema."""
    reader = spark.read
    schema = DOCUMENT_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class CatalogTables:
    """Lazy access to the tables of one catalog folder, each read at most once per plan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


class OverlaidTables(CatalogTables):
    """A catalog folder of which some tables come from ``readers``, called anew at every use."""

    def __init__(self, base: CatalogTables, readers: dict[str, Callable[[], DataFrame]]):
        super().__init__(base.spark, base.root)
        self.base = base
        self.readers = readers

    def __getitem__(self, name: str) -> DataFrame:
        return self.readers[name]() if name in self.readers else self.base[name]
