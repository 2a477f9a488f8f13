"""Finds benchmark items inside documents, allowing a few edits.

Texts are reduced to their lower-case letters and digits.  By the q-gram lemma an item of m
letters with at most e edits shares m + 1 - q - q * e q-grams with the document, all within
e + 1 neighbouring diagonals.  Overlapping diagonal bands are counted; those that reach the
bound are verified by an alignment that stays inside the band.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.words import mix, text_lists

GRAM = 12
EDIT_RATE = 0.06
BLOCK_CHARS = 16 << 20
_DROPPED = bytes(i for i in range(128) if not chr(i).isalnum())
_FILTER_BITS = 22


def letters(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "replace").translate(None, _DROPPED)


def gram_values(data: bytes) -> np.ndarray:
    """One hash for each run of GRAM bytes."""
    raw = np.frombuffer(data, dtype=np.uint8).astype(np.uint64)
    n = len(raw) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    first = np.zeros(n + GRAM - 4, dtype=np.uint64)  # runs of 4, then of 12
    for k in range(4):
        first = (first << np.uint64(8)) | raw[k:k + n + GRAM - 4]
    return mix((first[:n] << np.uint64(32) | first[4:n + 4]) * np.uint64(0x9E3779B97F4A7C15) + first[8:n + 8])


def edit_budget(size: int) -> int:
    """Edits allowed for an item of ``size`` letters, such that the lemma still asks for a shared q-gram."""
    return max(0, min(int(EDIT_RATE * size), (size - GRAM) // GRAM))


def banded_distance(item: bytes, text: bytes, low: int, width: int) -> int:
    """Fewest edits that turn ``item`` into a part of ``text`` on diagonals low to low + width - 1."""
    pattern, cells = np.frombuffer(item, np.uint8), np.arange(width)
    padded = np.zeros(len(item) + width, dtype=np.int16) - 1
    a = min(max(0, low), len(text))
    b = max(a, min(len(text), low + len(padded)))
    padded[a - low:b - low] = np.frombuffer(text[a:b], np.uint8)
    costs = np.zeros(width, dtype=np.int64)
    for i, letter in enumerate(pattern):
        across = costs + (padded[i:i + width] != letter)
        across[:-1] = np.minimum(across[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(across - cells) + cells
    return int(costs.min())


class Benchmark:
    """Q-gram index of a block of items."""

    def __init__(self, ids: list[int], texts: list[bytes]):
        self.ids, self.texts = ids, texts
        self.short = [i for i, t in enumerate(texts) if 0 < len(t) < GRAM]
        grams = [gram_values(t) for t in texts]
        values = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(values, kind="stable")
        self.values = values[order]
        self.item = np.repeat(np.arange(len(texts)), [len(g) for g in grams])[order]
        self.offset = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]])[order]
        self.edits = np.array([edit_budget(len(t)) for t in texts], dtype=np.int64)
        self.least = np.array([len(t) + 1 - GRAM for t in texts], dtype=np.int64) - GRAM * self.edits
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[values >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, text: str | None) -> dict[int, int]:
        """{item id: edits} of the items that the whole text contains."""
        data = letters(text)
        found = {self.ids[i]: 0 for i in self.short if self.texts[i] in data}
        values = gram_values(data)
        at = np.flatnonzero(self.filter[values >> np.uint64(64 - _FILTER_BITS)])
        first = np.searchsorted(self.values, values[at], side="left")
        times = np.searchsorted(self.values, values[at], side="right") - first
        if not times.any():
            return found
        entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, diagonal = self.item[entry], np.repeat(at, times) - self.offset[entry]
        step = self.edits[item] + 1
        band = diagonal // step  # bands of two steps, one step apart: each q-gram counts in two of them
        pairs, hits = np.unique(np.column_stack([np.tile(item, 2), np.concatenate([band, band - 1])]), axis=0,
                                return_counts=True)
        for i, low in pairs[hits >= self.least[pairs[:, 0]]]:
            width = int(self.edits[i]) + 1
            edits = banded_distance(self.texts[i], data, int(low) * width, 2 * width)
            if edits <= self.edits[i]:
                found[self.ids[i]] = min(edits, found.get(self.ids[i], edits))
        return found


def contained_items(text: Column, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                    block_chars: int = BLOCK_CHARS) -> Column:
    """array<struct<item, edits>> of the benchmark items in each whole text, in order of item.

    The benchmark is sent to the tasks in blocks of about ``block_chars`` characters, so
    its size has no limit.  Null or letterless items match nothing, null texts hold nothing.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(
        "id is not null and text is not null")
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        index = spark.sparkContext.broadcast(Benchmark([r["id"] for r in rows], [letters(r["text"]) for r in rows]))
        found.append(_search(index)(text))
    both = reduce(lambda a, b: F.struct(F.concat(a["item"], b["item"]).alias("item"),
                                        F.concat(a["edits"], b["edits"]).alias("edits")), found)
    return F.array_sort(F.arrays_zip(both["item"].alias("item"), both["edits"].alias("edits")))


def _search(index):
    @F.arrow_udf("item array<long>, edits array<int>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        benchmark = index.value
        for texts in text_lists(batches):
            found = [benchmark.find(t) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([list(f) for f in found], pa.list_(pa.int64())),
                                              pa.array([list(f.values()) for f in found], pa.list_(pa.int32()))],
                                             ["item", "edits"])

    return search
