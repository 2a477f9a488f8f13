"""Near-duplicate documents by min-max hashing of word shingles.

A document is the set of its distinct runs of ``words`` words.  Each permutation of the
shingle hashes gives two signature slots, its minimum and its maximum, so a signature of
288 slots needs 144 hash evaluations per shingle.  Bands of slots propose pairs, and a
pair counts as linked only when its full sets reach the similarity.

Equal sets are merged before any pairing, and a bucket is compared through single hubs
first; only texts that a hub leaves in different groups are compared directly, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.collocations import bit_table, maybe_in
from reelhouse.llm.ngram_join import NgramJoin, linked_in_clusters
from reelhouse.llm.words import gram_hashes, mix, split_words, text_buffer, text_slices
from reelhouse.operators.graph import connected_components
from reelhouse.session import written


@dataclass(frozen=True)
class NearDuplicates:
    """Shingle length, similarity in percent and signature shape.

    With 48 bands of 6 slots a pair at similarity 0.8 is missed twice in a million pairs,
    while one at 0.5 shares a band only every other time.
    """

    words: int = 5
    percent: int = 80
    bands: int = 48
    band_slots: int = 6

    @property
    def permutations(self) -> int:
        return self.bands * self.band_slots // 2


def _distinct_shingles(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the sorted distinct shingle hashes of row i are hashes[bounds[i]:bounds[i+1]].

    A text with fewer words than a shingle has one shingle, its whole word sequence; a
    text without words has none.
    """
    data, offsets = text_buffer(batch.column(1))
    found = split_words(data, offsets, lower=True)
    grams = gram_hashes(found.hash, words)
    first = np.searchsorted(found.row, np.arange(batch.num_rows + 1))
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= words:
            sets.append(np.unique(grams[a:b - words + 1]))
        else:
            sets.append(gram_hashes(found.hash[a:b], b - a, seed=1) if b > a else grams[:0])
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    return np.concatenate(sets), bounds


def _band_keys(shingles: np.ndarray, bounds: np.ndarray, rule: NearDuplicates) -> np.ndarray:
    """One key per row and band; rows without shingles must be left out."""
    half = rule.permutations
    slots = np.empty((len(bounds) - 1, 2 * half), dtype=np.uint64)
    odd = mix(np.arange(1, half + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(half):
        permuted = (shingles ^ (odd[k] << np.uint64(1))) * odd[k]
        slots[:, k] = np.minimum.reduceat(permuted, bounds[:-1])
        slots[:, half + k] = np.maximum.reduceat(permuted, bounds[:-1])
    keys = np.tile(np.arange(rule.bands, dtype=np.uint64), (len(slots), 1))
    for j in range(rule.band_slots):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + slots[:, j::rule.band_slots])
    return keys


def _signatures(docs: DataFrame, rule: NearDuplicates) -> DataFrame:
    """(id, n, set_a, set_b, bands) per row; two 64-bit sums identify the shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            shingles, bounds = _distinct_shingles(batch, rule.words)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            sums = np.zeros((2, len(sizes)), dtype=np.uint64)
            ends = np.zeros(len(sizes) + 1, dtype=np.int32)
            ends[full + 1] = rule.bands
            keys = np.zeros(0, np.uint64)
            if len(full):
                starts = np.append(bounds[full], bounds[-1])
                keys = _band_keys(shingles, starts, rule).reshape(-1)
                for i, salt in enumerate((3, 5)):
                    sums[i, full] = np.add.reduceat(mix(shingles * np.uint64(salt)), starts[:-1])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), lists],
                names=["id", "n", "set_a", "set_b", "bands"])

    return docs.mapInArrow(run, "id long, n long, set_a long, set_b long, bands array<long>")


def _shingle_sets(docs: DataFrame, wanted: DataFrame, rule: NearDuplicates) -> DataFrame:
    """(id, shingles): the sorted distinct hashes of each wanted document as packed 64-bit values.

    A bit table of the wanted ids picks the texts where they lie, so they are not exchanged.  It lets
    a few other documents through; a join with the wanted ids must follow.
    """
    known = bit_table(wanted.select(F.xxhash64("id").alias("print")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        picked = (b.filter(pa.array(maybe_in(known, b.column(2).to_numpy().view(np.uint64)))) for b in batches)
        for batch in text_slices(picked, "text"):
            shingles, bounds = _distinct_shingles(batch, rule.words)
            packed = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["id", "shingles"])

    rows = docs.where("id is not null").select("id", "text", F.xxhash64("id").alias("print"))
    return rows.mapInArrow(run, "id long, shingles binary")


def _shared_size(left: pd.Series, right: pd.Series) -> pd.Series:
    """Size of the intersection of two packed sets."""
    return pd.Series([np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True).size
                      for a, b in zip(left, right, strict=True)])


def _linked(pairs: DataFrame, docs: DataFrame, rule: NearDuplicates) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = written(pairs, "pairs")
    sets = _shingle_sets(docs, pairs.select(F.col("a").alias("id")).union(pairs.select("b")), rule)
    sets = written(sets.dropDuplicates(["id"]), "sets")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b"))
    size = (F.length("sa") + F.length("sb")) / 8
    shared = both.select("a", "b", size.cast("long").alias("size"), F.pandas_udf(_shared_size, "long")("sa", "sb").alias("shared"))
    return written(shared.where(F.expr(f"100 * shared >= {rule.percent} * (size - shared)")).select("a", "b"), "linked")


def near_duplicate_groups(docs: DataFrame, rule: NearDuplicates = NearDuplicates(), id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """(id_col, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over linked documents and ``kept`` marks
    the row that carries it.  A text without words has an empty set and stands alone, as
    does a row with a null id (its component is null and it is kept).  Rows that repeat an
    id count as one document.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = written(_signatures(source, rule), "signatures")
    classes = written(signed.where("n > 0 and id is not null").groupBy("set_a", "set_b")
                      .agg(F.min("id").alias("rep"), F.first("n").alias("n"), F.first("bands").alias("bands")), "classes")
    members = classes.select("rep", "n", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("rep").alias("size")).where("size > 1")
    buckets = _with_hubs(written(members.join(sizes, "band"), "buckets"))
    links = _linked(buckets.where("rep != hub").select(F.col("hub").alias("a"), F.col("rep").alias("b")).distinct(),
                    source, rule)
    links = links.union(_across_groups(buckets, links, source, rule))
    # one set may stand for several ids, and one id may have several sets
    same = signed.where("n > 0 and id is not null").join(classes.select("set_a", "set_b", "rep"), ["set_a", "set_b"])
    links = links.union(same.where("id != rep").select("rep", "id").distinct())
    labels = connected_components(links, "a", "b").select(F.col("vertex").alias("id"), "label")
    component = F.coalesce("label", "id")
    return signed.select("id", "n").join(labels, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _with_hubs(buckets: DataFrame) -> DataFrame:
    """Add each bucket's hub: the set that meets most others over all buckets.

    Among edited copies of one text that is a copy close to the original, which links to
    more of them than an arbitrary copy would.
    """
    central = buckets.groupBy("rep").agg(F.sum("size").alias("met"))
    hubs = (buckets.join(central, "rep").groupBy("band")
            .agg(F.max(F.struct("met", (-F.col("rep")).alias("neg"))).alias("top")))
    return buckets.join(hubs.select("band", (-F.col("top.neg")).alias("hub"), F.col("top.met").alias("met")), "band")


def _across_groups(buckets: DataFrame, links: DataFrame, source: DataFrame, rule: NearDuplicates) -> DataFrame:
    """(a, b): links between sets that share a bucket, though the hub comparisons left them in different groups.

    Sets that meet in such buckets form a cluster.  All sets of a cluster are compared in blocks of bounded
    size, and each comes back with the smallest id it reaches in a block.  So a group of thousands of edited
    copies makes a row or a few for each copy, never one for each pair.
    """
    labels = connected_components(links, "a", "b").select(F.col("vertex").alias("rep"), "label")
    placed = buckets.join(labels, "rep", "left").withColumn("label", F.coalesce("label", "rep"))
    split = placed.groupBy("band").agg(F.min("label").alias("_lo"), F.max("label").alias("_hi"),
                                       F.min("rep").alias("first")).where("_lo < _hi")
    meet = buckets.join(split.select("band", "first"), "band").where("rep != first").select("rep", "first").distinct()
    clusters = written(connected_components(meet, "rep", "first").select(
        F.col("vertex").alias("id"), F.col("label").alias("cluster")), "clusters")
    sets = _shingle_sets(source, clusters, rule).where("length(shingles) > 0")
    sets = written(sets.join(clusters, "id").distinct().select(
        "id", "cluster", F.col("shingles").alias("grams"), (F.length("shingles") / 8).cast("long").alias("n"),
        F.lit(1).cast("long").alias("copies")), "open")
    found = linked_in_clusters(sets, NgramJoin(words=rule.words, percent=rule.percent))
    return written(found.where("id != root").select(F.col("root").alias("a"), F.col("id").alias("b")).distinct(), "across")
