"""Removal of repeated word passages by the first document of every word window.

A window of ``window`` words can only repeat if its minimiser, the smallest hash of the shorter
runs inside it, repeats.  Each text first tells its minimisers, and only windows whose minimiser
occurs in several documents go on.  Neighbouring windows mostly share a minimiser, so they travel
to it together, as one row; there each window learns whether a smaller document id has it too.

Texts are looked up twice by their id, before and after.  Both joins read all columns of the same
rows, so that Spark exchanges the texts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.words import Words, gram_hashes, row_lists, split_words, text_buffer, text_slices

# Windows that travel in one row; each has a bit in a signed 64-bit mask.
_TOGETHER = 62


def _minimisers(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(word index, minimiser) of every window that lies inside one text."""
    short = max(1, window // 3)
    lowest = gram_hashes(words.hash, short)
    span, width = window - short + 1, 1
    while width < span:
        step = min(width, span - width)
        lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        width += step
    at = np.flatnonzero(words.row[:len(lowest)] == words.row[window - 1:]) if len(lowest) else np.zeros(0, np.int64)
    return at, lowest[at]


def _minimiser_rows(docs: DataFrame, window: int) -> DataFrame:
    """(id, minimiser) of ``docs`` (id, text), once for neighbouring windows that share it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = split_words(*text_buffer(batch.column(1)))
            at, lowest = _minimisers(words, window)
            row = words.row[at]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (lowest[1:] != lowest[:-1]) | (row[1:] != row[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row[new])), pa.array(lowest[new].view(np.int64))],
                names=["id", "minimiser"])

    return docs.mapInArrow(run, "id long, minimiser long")


def _window_runs(marked: DataFrame, text_col: str, window: int) -> DataFrame:
    """Hashes of neighbouring windows that share one of the ``_minimisers``, from word ``start`` on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            found = whole.select(["_id", "_key", text_col, "_minimisers"])
            found = found.filter(found.column(3).is_valid())
            for batch in text_slices(iter([found]), text_col):
                words = split_words(*text_buffer(batch.column(2)))
                at, lowest = _minimisers(words, window)
                repeated = np.isin(lowest, batch.column(3).flatten().to_numpy(zero_copy_only=False).view(np.uint64))
                at, lowest = at[repeated], lowest[repeated]
                row = words.row[at]
                new = np.ones(len(at), dtype=bool)
                new[1:] = (lowest[1:] != lowest[:-1]) | (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)
                heads = np.flatnonzero(new)
                since = np.arange(len(at)) - np.repeat(heads, np.diff(np.append(heads, len(at))))
                heads = np.flatnonzero(since % _TOGETHER == 0)
                rows = pa.array(row[heads])
                begin = np.searchsorted(words.row, row[heads])
                hashes = pa.ListArray.from_arrays(pa.array(np.append(heads, len(at)), pa.int32()),
                                                  pa.array(gram_hashes(words.hash, window)[at].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lowest[heads].view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array(at[heads] - begin, pa.int32()), hashes],
                    names=["minimiser", "id", "key", "start", "windows"])

    return marked.mapInArrow(run, "minimiser long, id long, key long, start int, windows array<long>")


def _keep(window: int):
    bits = np.arange(_TOGETHER)

    def one(text: str | None, key: int, found: list[int] | None) -> tuple[int, int, str]:
        words = (text or "").encode().split()
        removed = 0
        if found is not None:
            runs = np.array(found, dtype=np.int64).reshape(-1, 3)
            runs = runs[runs[:, 0] == key]
            starts = (runs[:, 1:2] + bits)[(runs[:, 2:] >> bits) & 1 == 1]
            size = len(words) + 1
            gone = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(starts + window, minlength=size)) > 0
            removed = int(gone.sum())
            words = [w for w, g in zip(words, gone[:-1], strict=True) if not g]
        return len(words) + removed, removed, b" ".join(words).decode()

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def keep(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for rows in row_lists(batches):
            n_words, n_removed, kept = zip(*map(one, *rows), strict=True)
            yield pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])

    return keep


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13,
                   out: str = "repeats") -> DataFrame:
    """``docs`` with a column ``out``: struct(n_words, n_removed, kept).

    A word goes if a window of ``window`` words around it also starts in a document with a
    smaller id; ``kept`` joins the other words with single spaces.  Windows are judged on the
    given texts.  A null text has no words; a row with a null id loses and removes nothing.
    Rows that repeat an id never remove words from each other.
    """
    keyed = docs.withColumn("_id", F.col(id_col).cast("long")).withColumn("_key", F.xxhash64(text_col))
    seen = _minimiser_rows(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                           .where("id is not null"), window)
    holders = Window.partitionBy("minimiser")
    marks = (seen.withColumn("_first", F.min("id").over(holders)).withColumn("_last", F.max("id").over(holders))
             .where("_first < _last").groupBy(F.col("id").alias("_marked"))
             .agg(F.collect_set("minimiser").alias("_minimisers")))
    # rows without marks are left out by the reader: a filter here would make this another exchange of the texts
    runs = _window_runs(keyed.join(marks, F.col("_id") == F.col("_marked"), "left"), text_col, window)
    windows = runs.repartition("minimiser").select("minimiser", "id", "key", "start",
                                                   F.posexplode("windows").alias("i", "hash"))
    first = F.min("id").over(Window.partitionBy("minimiser", "hash"))
    repeats = (windows.withColumn("_first", first).where("id > _first").groupBy("minimiser", "id", "key", "start")
               .agg(F.bit_or(F.expr("shiftleft(1L, i)")).alias("mask"))
               .groupBy(F.col("id").alias("_repeating"))
               .agg(F.flatten(F.collect_list(F.expr("array(key, cast(start as long), mask)"))).alias("_repeats")))
    joined = keyed.join(repeats, F.col("_id") == F.col("_repeating"), "left")
    return joined.select(*docs.columns, _keep(window)(F.col(text_col), F.col("_key"), F.col("_repeats")).alias(out))
