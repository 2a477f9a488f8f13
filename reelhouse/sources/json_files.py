"""Landed JSON documents: one JSON object per file under dated partition folders.

Landing writes each document to the path it was landed under, so readers can pick a
date with the ``ingestion_date=`` folder and a rerun of a date rewrites the same
names.  Files are written inside tasks through Arrow's file-system layer (local disk,
HDFS or object stores, whatever the root URI names); Spark builds the JSON text.

Reading takes every ``*.json`` file whole, decides per file whether it is one JSON
object, and parses the good ones with the explicit document schema; a bad file is
set aside, it never fails the read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED_SCHEMA = "landed_path string, entity string, ingestion_date date, bytes long"

# Text that a task gathers before it hands rows on, so that its memory does not grow with the files.
GATHERED_BYTES = 8 << 20


def arrow_filesystem(root: str):
    """Arrow file system and path for a folder given as a URI (``file:/…``, ``hdfs://…``) or a local path."""
    import re

    from pyarrow import fs as pafs
    if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", root):
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), root


def qualified(spark: SparkSession, path: str) -> str:
    """The path as a full URI of the file system Spark resolves it to (``file:``, ``hdfs:``, ...),
    so tasks writing through Arrow reach the same place Spark's own readers do."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString()


def _file_writer(root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = arrow_filesystem(root)
        base = base.rstrip("/")
        made: set[str] = set()
        for batch in batches:
            sizes = []
            for path, text in zip(batch["landed_path"], batch["json"]):
                target = f"{base}/{path}"
                folder = target.rsplit("/", 1)[0]
                if folder not in made:
                    filesystem.create_dir(folder, recursive=True)
                    made.add(folder)
                data = text.encode("utf-8")
                with filesystem.open_output_stream(target) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({
                "landed_path": batch["landed_path"],
                "entity": batch["landed_path"].str.split("/").str[1],
                "ingestion_date": batch["ingestion_date"],
                "bytes": pd.Series(sizes, dtype="int64"),
            })
    return write


def land_documents(docs: DataFrame, root: str, body: T.StructType) -> DataFrame:
    """Write every document (its body fields only) to ``root/<landed_path>``.

    Returns one row per written file.  Nulls are written as JSON nulls, so a read
    with the document schema gives back exactly the landed document.  Writes are
    idempotent: a retried task rewrites the same files with the same bytes.
    """
    payload = docs.select(
        "landed_path", "ingestion_date",
        F.to_json(F.struct(*[F.col(f.name) for f in body.fields]), {"ignoreNullFields": "false"}).alias("json"))
    return payload.mapInPandas(_file_writer(qualified(docs.sparkSession, root)), LANDED_SCHEMA)


def _list_folder(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs
        filesystem, base = arrow_filesystem(root)
        for batch in batches:
            paths, sizes = [], []
            for folder in batch["folder"]:
                for info in filesystem.get_file_info(pafs.FileSelector(f"{base}/{folder}")):
                    if info.type == pafs.FileType.File and info.base_name.endswith(".json"):
                        paths.append(f"{folder}/{info.base_name}")
                        sizes.append(info.size)
            yield pd.DataFrame({"path": pd.Series(paths, dtype="object"), "size": pd.Series(sizes, dtype="int64")})
    return run


def _is_object(text: str) -> bool:
    """Whether the whole text is one JSON object, with nothing after it."""
    try:
        return isinstance(json.loads(text), dict)
    except (ValueError, RecursionError):
        return False


def _read_files(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = arrow_filesystem(root)

        def rows(paths) -> Iterator[tuple]:
            for path in paths:
                with filesystem.open_input_stream(f"{base}/{path}") as handle:
                    text = handle.read().decode("utf-8", errors="replace")
                yield path, text, "ok" if _is_object(text) else "corrupt"

        for batch in batches:
            yield from gathered(rows(batch["path"]), ["path", "text", "status"], text_at=1)
    return run


def gathered(rows: Iterator[tuple], columns: list[str], text_at: int) -> Iterator[pd.DataFrame]:
    """The rows as data frames of about ``GATHERED_BYTES`` of text, counted in column ``text_at``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text_at] or "")
        if size >= GATHERED_BYTES:
            yield pd.DataFrame(held, columns=columns, dtype="object")
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns, dtype="object")


def read_document_files(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Every ``*.json`` file of the ``ingestion_date=*`` folders of ``folder``: path, date, text, status.

    ``path`` is ``ingestion_date=<date>/<file>``, relative to ``folder``.  Only the
    date folder names are listed on the driver; files are listed and read inside
    tasks (Spark's own file sources skip empty files, which must count here).
    ``status`` is ``ok`` when the whole file parses as one JSON object, else
    ``corrupt`` (empty, truncated, plain text, text after the object, or another JSON value).
    """
    base = folder.rstrip("/")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{base}/ingestion_date=*")) or []
    folders = sorted(s.getPath().getName() for s in statuses if s.isDirectory())
    listing = spark.createDataFrame([(f,) for f in folders], "folder string")
    if folders:
        listing = listing.repartition(len(folders))
    uri = qualified(spark, base)
    files = listing.mapInPandas(_list_folder(uri), "path string, size long")
    files = files.repartition(partitions or spark.sparkContext.defaultParallelism, "path")
    texts = files.mapInPandas(_read_files(uri), "path string, text string, status string")
    date = F.regexp_extract("path", r"^ingestion_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return texts.select("path", F.when(date != "", date).cast("date").alias("ingestion_date"), "text",
                        "status")


def parse_documents(files: DataFrame, body: T.StructType) -> DataFrame:
    """Documents of the ``ok`` files, with their relative path as landing path and their date."""
    good = files.where(F.col("status") == "ok")
    doc = F.from_json(F.col("text"), body)
    return good.select(F.col("path").alias("landed_path"), "ingestion_date", doc.alias("d")).select(
        "landed_path", "ingestion_date", F.lit(None).cast("timestamp").alias("landed_at"), "d.*")
