"""Approximate nearest neighbours on a robust-pruned directed graph in each shard.

New vectors greedily search the graph so far; the vectors each visits are pruned so that
each kept neighbour is much closer to the new vector than to the neighbours kept before,
which leaves long edges in diverse directions.  Equal vectors share one node, because edges
between copies would crowd out all others.  A query runs a beam search in every shard, and
the shards' best are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_000
QUERY_ROWS = 64_000
DEGREE = 32
BUILD_BEAM = 64
SEARCH_BEAM = 160
RELAX = 1.2
STEP = 4  # nodes whose edges one search follows at a time
BATCH = 512
PRUNE_ROWS = 128


def equal_rows(vectors: np.ndarray) -> np.ndarray:
    """A number for each row, from 0 in order of first use; equal rows have the same."""
    return pd.factorize(pd.Series([row.tobytes() for row in vectors + 0.0], dtype=object))[0]  # -0.0 becomes 0.0


class Graph:
    """Directed graph over distinct unit vectors; closeness is the squared distance 2 - 2 * cosine.

    Vectors join in batches of at most an eighth of the graph so far.  A batch searches together, one
    array operation for all its vectors.  Row i of ``edges`` holds the neighbours of i, filled up with -1.
    """

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM):
        n = len(vectors)
        self.vectors = np.ascontiguousarray(vectors, dtype=np.float32)
        self.edges = np.full((n, degree), -1, dtype=np.int32)
        self.entries = np.zeros(min(n, 1), dtype=np.int32)
        if n:
            self.entries[0] = np.argmax(self.vectors @ self.vectors.mean(axis=0))
        order = np.random.default_rng(n).permutation(n)
        order = order[order != self.entries[0]] if n else order
        done = 0
        while done < len(order):
            new = order[done:done + max(1, min((done + 1) // 8, BATCH))]
            self._insert(new, self._search(self.vectors[new], beam)[2])
            done += len(new)
        self.entries = np.concatenate((self.entries, self._unreached()))

    def _insert(self, new: np.ndarray, visited: np.ndarray) -> None:
        """Links each new node with the best of those it visited, in both directions."""
        degree = self.edges.shape[1]
        self.edges[new] = chosen = self._prune(new, visited)
        row, place = np.nonzero(chosen >= 0)
        target, source = chosen[row, place], new[row]
        order = np.argsort(target, kind="stable")
        nodes, first, count = np.unique(target[order], return_index=True, return_counts=True)
        row = np.repeat(np.arange(len(nodes)), count)
        back = np.full((len(nodes), count.max()), -1, dtype=np.int32)
        back[row, np.arange(len(row)) - first[row]] = source[order]
        merged = np.hstack((self.edges[nodes], back))
        over = (merged >= 0).sum(axis=1) > degree
        packed = np.take_along_axis(merged, np.argsort(merged < 0, axis=1, kind="stable"), 1)
        self.edges[nodes[~over]] = packed[~over, :degree]
        self.edges[nodes[over]] = self._prune(nodes[over], merged[over])

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        out = np.full((len(nodes), self.edges.shape[1]), -1, dtype=np.int32)
        for first in range(0, len(nodes), PRUNE_ROWS):
            part = slice(first, first + PRUNE_ROWS)
            some = candidates[part]
            near = 2 - 2 * np.matmul(self.vectors[some], self.vectors[nodes[part], :, None])[:, :, 0]
            near[some < 0] = np.inf
            order = np.argsort(near, axis=1, kind="stable")
            near, some = np.take_along_axis(near, order, 1), np.take_along_axis(some, order, 1)
            there = self.vectors[some]
            alike = np.matmul(there, there.transpose(0, 2, 1))
            most = 1 - near / (2 * RELAX)  # a candidate more alike than this to a kept one is left out
            alive, kept = near < np.inf, np.zeros(near.shape, dtype=bool)
            for i in range(near.shape[1]):
                kept[:, i] = alive[:, i]
                alive &= (alike[:, i] < most) | ~kept[:, i, None]
            place = np.cumsum(kept, axis=1) - 1
            row, at = np.nonzero(kept & (place < out.shape[1]))
            out[first + row, place[row, at]] = some[row, at]
        return out

    def _unreached(self) -> np.ndarray:
        """Nodes to start from as well, so that every node can be reached."""
        reached, more = np.zeros(len(self.edges), dtype=bool), []
        front = self.entries
        while len(front):
            reached[front] = True
            front = np.unique(self.edges[front])
            front = front[front >= 0]
            front = front[~reached[front]]
            if not len(front) and not reached.all():
                front = np.flatnonzero(~reached)[:1].astype(np.int32)
                more.append(front)
        return np.concatenate(more) if more else np.zeros(0, np.int32)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(nodes, distances) of the ``beam`` nearest found for each query, nearest first; -1 fills up."""
        parts = [self._search(queries[i:i + BATCH], beam)[:2] for i in range(0, len(queries), BATCH)]
        nodes, far = (np.vstack(x) for x in zip(*parts, strict=True))
        order = np.argsort(far, axis=1, kind="stable")
        return np.take_along_axis(nodes, order, 1), np.take_along_axis(far, order, 1)

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(nodes, distances, visited): best-first searches side by side, each with ``beam`` places."""
        beam = max(beam, STEP + 1)
        seen = np.zeros((len(queries), len(self.vectors)), dtype=bool)
        seen[:, self.entries] = True
        nodes = np.full((len(queries), beam), -1, dtype=np.int32)
        far = np.full((len(queries), beam), np.inf, dtype=np.float32)
        start = 2 - 2 * queries @ self.vectors[self.entries].T
        best = np.argsort(start, axis=1)[:, :beam]
        nodes[:, :best.shape[1]], far[:, :best.shape[1]] = self.entries[best], np.take_along_axis(start, best, 1)
        waiting = far.copy()  # the distance of nodes whose edges were not followed yet
        visited = []
        live = np.arange(len(queries))
        while True:
            pick = np.argpartition(waiting[live], STEP, axis=1)[:, :STEP]
            open_ = waiting[live[:, None], pick] < np.inf
            going = open_.any(axis=1)
            live, pick, open_ = live[going], pick[going], open_[going]
            if not len(live):
                return nodes, far, np.hstack(visited)
            waiting[live[:, None], pick] = np.inf
            step = np.full((len(queries), STEP), -1, dtype=np.int32)
            step[live] = np.where(open_, nodes[live[:, None], pick], -1)
            visited.append(step)
            ahead = np.where(open_[:, :, None], self.edges[step[live]], -1).reshape(len(live), -1)
            ahead.sort(axis=1)
            new = ahead >= 0
            new[:, 1:] &= ahead[:, 1:] != ahead[:, :-1]
            row, at = np.nonzero(new)
            node = ahead[row, at]
            fresh = ~seen[live[row], node]
            row, node = row[fresh], node[fresh]
            seen[live[row], node] = True
            distance = 2 - 2 * np.einsum("ij,ij->i", self.vectors[node], queries[live[row]])
            better = distance < far[live].max(axis=1)[row]
            row, node, distance = row[better], node[better], distance[better]
            if not len(row):
                continue
            count = np.bincount(row, minlength=len(live))
            place = beam + np.arange(len(row)) - (np.cumsum(count) - count)[row]
            wide = ((0, 0), (0, int(count.max())))
            all_nodes = np.pad(nodes[live], wide, constant_values=-1)
            all_far, all_waiting = (np.pad(x[live], wide, constant_values=np.inf) for x in (far, waiting))
            all_nodes[row, place], all_far[row, place], all_waiting[row, place] = node, distance, distance
            best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
            nodes[live], far[live], waiting[live] = (
                np.take_along_axis(x, best, 1) for x in (all_nodes, all_far, all_waiting))


def dealt(rows: DataFrame, asked: DataFrame, shard_rows: int, query_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``shard`` and ``block``, such that every shard meets every block of queries once.

    A pair of shard and block has about ``shard_rows`` vectors and ``query_rows`` queries, however
    large the tables are.
    """
    shards, blocks = (max(1, math.ceil(df.count() / size)) for df, size in ((rows, shard_rows), (asked, query_rows)))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    return (rows.withColumn("shard", part(shards)).withColumn("block", every(blocks)),
            asked.withColumn("block", part(blocks)).withColumn("shard", every(shards)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", shard_rows: int = SHARD_ROWS,
                       query_rows: int = QUERY_ROWS) -> DataFrame:
    """(query_id, rank, id_col, score): the ``k`` vectors found nearest to each query, best first.

    ``score`` is the cosine in double precision on the given vectors; ties go to the smaller
    id.  A query never finds its own id.  Null or zero vectors and vectors with null or
    non-finite components take no part on either side; equal ids count once.  All vectors
    must have one length.
    """
    usable = (F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & F.col(id_col).isNotNull()
              & F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
              & F.exists(vector_col, lambda x: x != 0))
    rows, asked = (df.where(usable).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                   for df in (vectors, queries))
    stored, sent = dealt(rows, asked, shard_rows, query_rows)

    def search(key: tuple, left: Iterator[pd.DataFrame] | pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "found", "score"]
        left = left.drop_duplicates("id").sort_values("id")
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "found": [], "score": []}).astype({"query_id": int, "found": int})
        ids = left["id"].to_numpy()
        exact = np.stack(left["vector"]).astype(np.float64)
        same = equal_rows(exact)
        wanted = pd.Series(same).groupby(same).cumcount().to_numpy() <= k  # k of each and the query's own
        ids, exact = ids[wanted], exact[wanted]
        lengths = np.linalg.norm(exact, axis=1)
        unit = (exact / lengths[:, None]).astype(np.float32)
        node_of = equal_rows(unit)
        graph = Graph(unit[np.unique(node_of, return_index=True)[1]])
        rows_of = np.split(np.argsort(node_of, kind="stable"), np.cumsum(np.bincount(node_of))[:-1])
        asked_ids = right["id"].to_numpy()
        out = []
        for first in range(0, len(right), BATCH):
            wanted_vectors = np.stack(right["vector"].iloc[first:first + BATCH]).astype(np.float64)
            norms = np.linalg.norm(wanted_vectors, axis=1)
            nodes, _ = graph.search((wanted_vectors / norms[:, None]).astype(np.float32), max(SEARCH_BEAM, 4 * k + 1))
            for query_id, vector, length, best in zip(asked_ids[first:first + BATCH], wanted_vectors, norms,
                                                      nodes[:, :4 * k + 1], strict=True):
                near = np.concatenate([rows_of[node] for node in best if node >= 0])
                near = near[ids[near] != query_id]
                score = (exact[near] * vector).sum(axis=1) / (lengths[near] * length)  # the same for copies in any shard
                for i in np.lexsort((ids[near], -score))[:k]:
                    out.append((query_id, ids[near[i]], score[i]))
        return pd.DataFrame(out, columns=columns)

    found = (stored.groupBy("shard", "block")
             .cogroup(sent.dropDuplicates(["id", "shard", "block"]).groupBy("shard", "block"))
             .applyInPandas(search, "query_id long, found long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found").alias(id_col), "score"))
