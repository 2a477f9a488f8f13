"""Similarity join of documents on word n-grams, as a blocked sparse matrix product.

A document is a row of the document by n-gram incidence matrix D, and D times its transpose
holds the overlap of every two documents.  Only few cells of that product can reach the wanted
Jaccard similarity, and sizes say which: two such documents have similar sizes and differ in few
n-grams.  So each document's n-grams are dealt into slightly more parts than there may be
differences, and two linked documents agree in a whole part.  Documents connected by equal
parts form a cluster; the product is taken cluster by cluster, in blocks of bounded size, and
a cell counts only if its overlap reaches the bound that the two sizes set.

Inside a task the overlaps stay in a matrix.  It sends one row per document, never one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.words import gram_hashes, mix, split_words, text_buffer, text_slices
from reelhouse.operators.graph import connected_components
from reelhouse.session import written

SIZE_STEP = 1.3
SPARE_PARTS = 1
COLUMNS = 4096


@dataclass(frozen=True)
class NgramJoin:
    """N-gram length in words, least similarity in percent, and the most n-grams and documents of a block."""

    words: int = 5
    percent: int = 80
    block_grams: int = 1 << 19
    block_docs: int = 1024

    def sizes(self) -> np.ndarray:
        """Lower bounds of the size classes."""
        bounds = [1]
        while bounds[-1] < 1 << 40:
            bounds.append(max(bounds[-1] + 1, int(bounds[-1] * SIZE_STEP)))
        return np.array(bounds, dtype=np.int64)

    def differences(self, size: np.ndarray) -> np.ndarray:
        """Most n-grams in which two linked sets can differ, the larger of ``size``."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)


def incidence(batch: pa.RecordBatch, column: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, n-gram hash) of each distinct n-gram of each text, in order.

    A text with fewer words than an n-gram has one entry, its whole word sequence; a text
    without words has none.
    """
    data, offsets = text_buffer(batch.column(column))
    found = split_words(data, offsets, lower=True)
    first = np.searchsorted(found.row, np.arange(batch.num_rows + 1))
    count = np.diff(first)
    grams = gram_hashes(found.hash, words)
    whole = np.flatnonzero(found.row[:len(grams)] == found.row[words - 1:]) if len(grams) else np.zeros(0, np.int64)
    rows, hashes = [found.row[whole]], [grams[whole]]
    for size in range(1, words):
        short = np.flatnonzero(count == size)
        if len(short):
            rows.append(short)
            hashes.append(gram_hashes(found.hash, size, seed=size)[first[short]])
    row, gram = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((gram, row))
    row, gram = row[order], gram[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (gram[1:] != gram[:-1])
    return row[new], gram[new]


def _part_keys(row: np.ndarray, gram: np.ndarray, size: np.ndarray, rule: NgramJoin) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of each part of each set; linked different sets have a key in common.

    A set is dealt out for its own size class and for those above it that hold a set it could be
    linked with.  Empty parts give no key, because the spare part leaves a full one in common;
    only a set with more empty parts than spare ones needs them.
    """
    bounds = rule.sizes()
    own = np.searchsorted(bounds, size, side="right") - 1
    rows, keys = [], []
    for step in range(len(bounds)):
        kind = np.minimum(own + step, len(bounds) - 2)
        reaches = (size > 0) & (own + step < len(bounds) - 1) & ((step == 0) | (100 * size >= rule.percent * bounds[kind]))
        if not reaches.any():
            break
        most = rule.differences(bounds[kind + 1] - 1)
        reaches &= most > 0
        parts = np.where(reaches, most + 1 + SPARE_PARTS, 0)
        start = np.concatenate(([0], np.cumsum(parts)))
        inside = reaches[row]
        at = start[row[inside]] + (mix(gram[inside]) % parts[row[inside]].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(start[-1], dtype=np.uint64)
        np.add.at(sums, at, mix(gram[inside] ^ np.uint64(0x5851F42D4C957F2D)))
        full = np.zeros(start[-1], dtype=bool)
        full[at] = True
        owner = np.repeat(np.arange(len(size)), parts)
        empty = parts - np.bincount(owner[full], minlength=len(size))
        used = full | (empty > SPARE_PARTS)[owner]
        part = np.arange(start[-1]) - start[owner]
        salt = mix((kind[owner] * (1 << 32) + part).astype(np.uint64))
        rows.append(owner[used])
        keys.append(mix(sums + salt)[used])
    row, key = (np.concatenate(x) if x else np.zeros(0, kind) for x, kind in ((rows, np.int64), (keys, np.uint64)))
    order = np.argsort(row, kind="stable")
    return row[order], key[order]


def _described(docs: DataFrame, rule: NgramJoin) -> DataFrame:
    """(id, n, set_a, set_b, keys) per row; two 64-bit sums identify the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            row, gram = incidence(batch, 1, rule.words)
            size = np.bincount(row, minlength=batch.num_rows)
            sums = np.zeros((2, batch.num_rows), dtype=np.uint64)
            for i, salt in enumerate((3, 5)):
                np.add.at(sums[i], row, mix(gram * np.uint64(salt)))
            owner, keys = _part_keys(row, gram, size, rule)
            ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=batch.num_rows)))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size), *(pa.array(s.view(np.int64)) for s in sums), lists],
                names=["id", "n", "set_a", "set_b", "keys"])

    return docs.mapInArrow(run, "id long, n long, set_a long, set_b long, keys array<long>")


def _sets(docs: DataFrame, rule: NgramJoin) -> DataFrame:
    """(id, set_a, n, grams): the sorted distinct n-gram hashes of each document as packed 64-bit values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            row, gram = incidence(batch, 1, rule.words)
            first = np.searchsorted(row, np.arange(batch.num_rows + 1))
            sums = np.zeros(batch.num_rows, dtype=np.uint64)
            np.add.at(sums, row, mix(gram * np.uint64(3)))
            packed = [gram[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sums.view(np.int64)), pa.array(np.diff(first)), pa.array(packed, pa.binary())],
                names=["id", "set_a", "n", "grams"])

    return docs.mapInArrow(run, "id long, set_a long, n long, grams binary")


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every left set with every right one.

    The incidence matrices are multiplied in slices of the columns that both sides use.
    """
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    used = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sides = []
    for sets in (left, right):
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        gram = np.concatenate(sets)
        column = np.minimum(np.searchsorted(used, gram), max(len(used) - 1, 0))
        both = used[column] == gram if len(used) else np.zeros(len(gram), bool)
        order = np.argsort(column[both], kind="stable")
        sides.append((row[both][order], column[both][order]))
    for first in range(0, len(used), COLUMNS):
        slices = []
        for (row, column), height in zip(sides, out.shape, strict=True):
            a, b = np.searchsorted(column, (first, first + COLUMNS))
            dense = np.zeros((height, min(COLUMNS, len(used) - first)), dtype=np.float32)
            dense[row[a:b], column[a:b] - first] = 1
            slices.append(dense)
        out += slices[0] @ slices[1].T
    return out


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric link matrix can reach."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] < 0:
            reached = np.arange(len(linked)) == start
            edge = reached
            while edge.any():
                edge = linked[edge].any(axis=0) & ~reached
                reached = reached | edge
            root[reached] = start
    return root


def _cell(rule: NgramJoin):
    """One cell of the blocked product: (id, root, links) for each of its documents that has a link."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["grams"]]
        size = np.array([len(s) for s in sets])
        sides = [np.flatnonzero(block == key[i].as_py()) for i in (1, 2)]
        linked = np.zeros((len(ids), len(ids)), dtype=bool)
        if all(map(len, sides)):
            shared = overlaps(*[[sets[i] for i in side] for side in sides])
            total = size[sides[0]][:, None] + size[sides[1]][None, :]
            linked[np.ix_(*sides)] = (100 + rule.percent) * shared.astype(np.int64) >= rule.percent * total
        linked |= linked.T
        np.fill_diagonal(linked, False)
        found = linked @ copies
        some = np.flatnonzero(found)
        return pa.table({"id": ids[some], "root": ids[_roots(linked)[some]], "links": found[some]})

    return run


def linked_in_clusters(sets: DataFrame, rule: NgramJoin) -> DataFrame:
    """(id, root, links) of the sets linked with others of their cluster, from (id, n, grams, copies, cluster).

    A cluster's product is taken in blocks, whose cells go to different tasks.  A set has one row for
    each cell in which it is linked; ``root`` is the smallest id that it reaches there.
    """
    needed = F.greatest(F.sum("n") / rule.block_grams, F.count("n") / rule.block_docs)
    blocks = sets.groupBy("cluster").agg(F.ceil(needed).cast("int").alias("blocks"))
    dealt = (sets.join(blocks, "cluster").withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))))
    cells = dealt.select("id", "copies", "grams", "cluster", "block", F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high"))
    cells = cells.repartition("cluster", "low", "high").groupBy("cluster", "low", "high")
    return cells.applyInArrow(_cell(rule), "id long, root long, links long")


def _clusters(classes: DataFrame) -> DataFrame:
    """(id, cluster) of the sets that agree with another one in a whole part."""
    keys = classes.select("id", F.explode("keys").alias("key"))
    common = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    agree = keys.join(common.select("key", "first"), "key").where("id != first").select("id", "first").distinct()
    return connected_components(agree, "id", "first").select(F.col("vertex").alias("id"), F.col("label").alias("cluster"))


def ngram_join(docs: DataFrame, rule: NgramJoin = NgramJoin(), id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """(id_col, n_shingles, component_id, n_links) for every row of ``docs``.

    ``n_links`` is the number of other rows whose n-grams are similar enough, copies included, and
    ``component_id`` the smallest id reachable over links.  A text without words is linked with
    nothing, and neither is a row with a null id, whose component is null.  Rows that repeat an
    id stand for one document, linked with all that any of them is linked with.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = written(_described(source, rule), "described")
    full = described.where("n > 0 and id is not null")
    classes = written(full.groupBy("set_a", "set_b").agg(
        F.min("id").alias("id"), F.count("n").alias("copies"), F.first("keys").alias("keys")), "classes")
    clusters = written(_clusters(classes), "clusters")
    sets = _sets(source.join(clusters.select("id"), "id", "left_semi").select("id", "text"), rule)
    sets = written(sets.dropDuplicates(["id", "set_a"]).join(classes.select("id", "set_a", "copies"), ["id", "set_a"])
                   .join(clusters, "id"), "sets")
    found = written(linked_in_clusters(sets, rule), "links")
    # a copy is linked with its own class, and one id may have several sets
    same = full.join(classes.select("set_a", "set_b", F.col("id").alias("first"), "copies"), ["set_a", "set_b"])
    edges = found.select("id", "root").union(same.where("id != first").select("id", "first")).distinct()
    labels = connected_components(edges, "id", "root").select(F.col("vertex").alias("id"), "label")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    marked = described.join(classes.select("set_a", "set_b", F.col("id").alias("first"), "copies"),
                            ["set_a", "set_b"], "left").join(labels, "id", "left")
    outside = links.select(F.col("id").alias("first"), "links")
    has_links = F.col("id").isNotNull() & (F.col("n") > 0)
    return marked.join(outside, "first", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("label", "id").alias("component_id"),
        F.when(has_links, F.col("copies") - 1 + F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"))
