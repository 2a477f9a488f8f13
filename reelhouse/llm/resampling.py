"""Importance resampling: the documents that look most like a target corpus, with some chance.

Every word run of a text falls into a hashed bucket.  A bucket's gain says how much more common
it is in the target than in the documents, and a document's weight is the sum of its gains.
Seeded noise turns the highest scores into a weighted draw without replacement.  No sort of
all documents finds the draw: jobs that count the stored scores close in on the lowest score
drawn, and only the drawn rows are sorted, by ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import written

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
               for c in range(256))
CUTS = 16


@dataclass(frozen=True)
class Resampling:
    """Features are runs of 1 to ``longest_run`` words; ``percent`` of the documents with ``least_words`` are drawn."""

    longest_run: int = 1
    buckets: int = 10_000
    least_words: int = 20
    percent: int = 10
    seed: str = "2024"


def feature_buckets(text: bytes | None, rule: Resampling) -> tuple[int, np.ndarray]:
    """(number of words, bucket of every feature) of a UTF-8 text.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z is
    folded.  A null text has none.
    """
    words = (text or b"").translate(_WORDS).split()
    features = list(map(crc32, words))
    for size in range(2, rule.longest_run + 1):
        features += [crc32(b" ".join(words[i:i + size])) for i in range(len(words) - size + 1)]
    return len(words), np.array(features, dtype=np.int64) % rule.buckets


def _bucket_counts(texts: DataFrame, rule: Resampling) -> np.ndarray:
    """How many features of all texts fall into each bucket; a task sends one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(rule.buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(feature_buckets(text.as_py(), rule)[1], minlength=rule.buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "features"])

    counts = np.zeros(rule.buckets, dtype=np.int64)
    for row in texts.mapInArrow(run, "bucket long, features long").groupBy("bucket").agg(F.sum("features")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the smoothed log ratio of each bucket's share in the target to that in the corpus, floored."""
    size = len(corpus)
    all_corpus, all_target = int(corpus.sum()) + size, int(target.sum()) + size
    return np.array([math.floor(1000 * math.log(((t + 1) * all_corpus) / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def _weighed(docs: DataFrame, gains: np.ndarray, rule: Resampling) -> DataFrame:
    """(id, n_words, n_features, weight) of every row of ``docs`` (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(n, len(at), int(gains[at].sum()))
                     for n, at in (feature_buckets(text.as_py(), rule) for text in batch.column(1))]
            columns = np.array(found, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             names=["id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(run, "id long, n_words long, n_features long, weight long")


def _noise(seed: str) -> Column:
    """1000 times a standard Gumbel value, floored, from a hash of seed and id."""
    digits = F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), F.lit(8))
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(uniform)))


def smallest_reaching(rows: DataFrame, column: str, wanted: int) -> int:
    """The smallest value v such that at least ``wanted`` rows have ``column`` <= v.

    A bisection by exact counts.  Each job counts at several cuts at once, which is worth four
    halvings of the interval, so any 64-bit column takes at most 16 jobs.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        cuts = sorted({low + (high - low) * i // CUTS for i in range(CUTS)})
        counts = rows.agg(*[F.count_if(F.col(column) <= cut) for cut in cuts]).first()
        reached = [cut for cut, count in zip(cuts, counts, strict=True) if count >= wanted]
        high = reached[0] if reached else high
        low = max((cut + 1 for cut in cuts if cut < high), default=low)
    return low


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their rank by (place, id), counted within sorted ranges and then across them."""
    placed = written(rows.orderBy("place", "id").withColumn("at", F.monotonically_increasing_id()), "drawn")
    part = F.shiftright("at", 33)
    before, offsets = 0, []
    for number, count in sorted(placed.groupBy(part).count().collect()):
        offsets.append((number, before))
        before += count
    starts = placed.sparkSession.createDataFrame(offsets, "part long, before long")
    in_part = F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("rank", F.col("before") + in_part + 1).drop("part", "before", "at"))


def resample(docs: DataFrame, target: DataFrame, rule: Resampling = Resampling(), id_col: str = "doc_id",
             text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """(id_col, n_features, weight, score, rank) for every row of ``docs``; ``rank`` is null for rows not drawn.

    The highest scores are drawn, ties by the smaller id.  A null or empty text has no features
    and weight 0; a row with a null id gets a score but takes no part in the draw.  Rows that
    repeat an id take part one by one.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    gains = bucket_gains(_bucket_counts(source.select("text"), rule),
                         _bucket_counts(target.select(F.col(target_text_col).cast("binary")), rule))
    scored = written(_weighed(source, gains, rule).withColumn("score", F.col("weight") + _noise(rule.seed))
                     .withColumn("place", -F.col("score")), "scores")
    able = (F.col("n_words") >= rule.least_words) & F.col("id").isNotNull()
    pool = scored.where(able)
    wanted = rule.percent * pool.count() // 100
    drawn = F.lit(False)
    if wanted:
        last = smallest_reaching(pool, "place", wanted)
        tied = pool.where(F.col("place") == last)
        last_id = smallest_reaching(tied, "id", wanted - pool.where(F.col("place") < last).count())
        drawn = able & ((F.col("place") < last) | ((F.col("place") == last) & (F.col("id") <= last_id)))
    ranked = _ranked(scored.where(drawn)).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return (scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")).unionByName(ranked)
            .select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank"))
