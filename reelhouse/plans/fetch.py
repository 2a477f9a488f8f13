"""Keyed fetching from the catalog service, as a distributed, failure-isolating job.

A request table (one row per key: film details, credits, a listing page, the genre
list) is spread over tasks; each task calls an injected fetcher per key with retries
on transient errors (HTTP 429/500/502/503/504 or a network error), waiting for the
server's ``Retry-After`` or ``base_delay * 2**attempt``.  A failed key becomes a row
with its error; it never fails the task or the other keys.  Results should be
landed once (``sources.json_files``) before anything reads them, because a retried
task repeats its requests.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.json_files import arrow_filesystem, gathered

RESULT_SCHEMA = "kind string, key string, ok boolean, status int, attempts int, payload string, error string"
TRANSIENT = {429, 500, 502, 503, 504}


@dataclass
class Response:
    status: int
    body: str | None = None
    retry_after: float | None = None


class FetchError(Exception):
    """A network-level failure (no HTTP status)."""


class LandedFetcher:
    """Offline fetcher: serves documents from a folder of landed JSON files.

    Each request names a file path under ``root``; a missing path or file is a 404.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, kind: str, key: str, path: str | None) -> Response:
        if not path:
            return Response(404)
        filesystem, base = arrow_filesystem(self.root)
        base = base.rstrip("/")
        try:
            with filesystem.open_input_stream(f"{base}/{path}") as handle:
                return Response(200, handle.read().decode("utf-8"))
        except FileNotFoundError:
            return Response(404)


def _fetch_partition(fetcher, max_retries: int, base_delay: float, sleep=time.sleep):
    def results(batch: pd.DataFrame) -> Iterator[tuple]:
        for kind, key, path in zip(batch["kind"], batch["key"], batch["path"]):
            attempt = 0
            while True:
                attempt += 1
                try:
                    response = fetcher(kind, key, path)
                    error = None if response.status == 200 else f"HTTP {response.status}"
                    transient = response.status in TRANSIENT
                    wait = response.retry_after
                except FetchError as exc:
                    response, error, transient, wait = Response(0), f"network: {exc}", True, None
                except Exception as exc:
                    response, error, transient, wait = Response(0), f"{type(exc).__name__}: {exc}", False, None
                if error is None or not transient or attempt > max_retries:
                    break
                sleep(wait if wait is not None else base_delay * 2 ** (attempt - 1))
            ok = error is None and response.body is not None and _is_json(response.body)
            if error is None and not ok:
                error = "payload is not JSON"
            yield kind, key, ok, int(response.status), attempt, response.body if ok else None, error

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["kind", "key", "ok", "status", "attempts", "payload", "error"]
        for batch in batches:
            yield from gathered(results(batch), columns, text_at=5)
    return run


def _is_json(text: str) -> bool:
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def fetch(requests: DataFrame, fetcher, partitions: int | None = None, max_retries: int = 3,
          base_delay: float = 0.5, sleep=time.sleep) -> DataFrame:
    """Fetch every (kind, key, path) request; one result row per request."""
    spread = requests.select("kind", F.col("key").cast("string").alias("key"), "path")
    if partitions:
        spread = spread.repartition(partitions, "kind", "key")
    return spread.mapInPandas(_fetch_partition(fetcher, max_retries, base_delay, sleep), RESULT_SCHEMA)


def listing_requests(fetch_list: DataFrame, landed: DataFrame) -> DataFrame:
    """Detail and credit requests for every distinct film id of a fetch list.

    ``landed`` (landed_path, entity, ingestion_date) locates each film's newest landed
    document; ids with no landed document get a null path, which the fetcher answers
    with a 404 like an unknown id.
    """
    ids = fetch_list.select(F.col("movie_id").cast("string").alias("key")).distinct()
    files = landed.select("entity", "landed_path", "ingestion_date",
                          F.regexp_extract("landed_path", r"/([0-9]+)\.json$", 1).alias("key"))
    newest = files.groupBy("entity", "key").agg(
        F.max(F.struct("ingestion_date", "landed_path")).getField("landed_path").alias("path"))
    kinds = fetch_list.sparkSession.createDataFrame([("movie_details",), ("credits",)], "kind string")
    wanted = ids.crossJoin(kinds)
    return wanted.join(newest.withColumnRenamed("entity", "kind"), ["kind", "key"], "left").select(
        "kind", "key", "path")
