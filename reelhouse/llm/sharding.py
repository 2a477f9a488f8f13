"""Balanced shards on a consistent-hash ring with bounded loads.

Every shard owns several points (virtual nodes) on a ring of hash values, and a row belongs
to the next point clockwise.  A shard takes at most its share of the rows; the rest of its
rows continue clockwise to the next shard with room.  Shares differ by one row at most, so
balance is exact, and rows that no full shard pushes on stay where the ring puts them when
shards are added.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.words import mix


class Piece(NamedTuple):
    """Rows ``first`` to ``last`` (from 0) of an arc go to ``shard``, from slot ``slot`` on."""

    arc: int
    first: int
    last: int
    shard: int
    slot: int


def ring_points(shards: int, points: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions, owners) of all virtual nodes in ring order; a shard's points never depend on the others."""
    ids = np.arange(shards * points, dtype=np.uint64)
    position = mix(ids * np.uint64(0x9E3779B97F4A7C15) + np.uint64(11))
    order = np.argsort(position, kind="stable")
    return position[order], (ids[order] // np.uint64(points)).astype(np.int64)


def place(rows_per_arc: list[int], owners: list[int], shards: int) -> list[Piece]:
    """Where the rows of each arc go: first to the arc's own shard, the overflow clockwise."""
    total = sum(rows_per_arc)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    pieces, waiting = [], []

    def put(arc: int, first: int, rows: int, shard: int) -> int:
        taken = min(rows, room[shard] - used[shard])
        if taken:
            pieces.append(Piece(arc, first, first + taken - 1, shard, used[shard]))
            used[shard] += taken
        return taken

    for arc, rows in enumerate(rows_per_arc):
        taken = put(arc, 0, rows, owners[arc])
        if taken < rows:
            waiting.append((arc, taken, rows - taken))
    for arc, first, rows in waiting:
        step = arc
        while rows:
            step = (step + 1) % len(owners)
            taken = put(arc, first, rows, owners[step])
            first, rows = first + taken, rows - taken
    return pieces


def assign_shards(docs: DataFrame, key: Column, shards: int, points: int = 200) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 within the shard).

    ``key`` decides a row's place on the ring; rows of equal keys are told apart by a hash of
    the whole row, and equal rows are interchangeable.  Null keys have a place like any other.
    Only one count for each of the ``shards * points`` arcs reaches the driver.
    """
    positions, owners = ring_points(shards, points)

    @F.pandas_udf("int")
    def arc_of(value: pd.Series) -> pd.Series:
        at = np.searchsorted(positions, mix(value.to_numpy(np.int64).view(np.uint64)), side="left")
        return pd.Series((at % len(positions)).astype(np.int32))

    placed = docs.withColumn("_ring", F.xxhash64(key)).withColumn("_arc", arc_of("_ring"))
    counts = [0] * len(owners)
    for arc, rows in placed.groupBy("_arc").count().collect():
        counts[arc] = rows
    pieces = docs.sparkSession.createDataFrame(
        place(counts, owners.tolist(), shards) or [Piece(-1, 0, 0, 0, 0)],
        "_arc int, _first long, _last long, shard int, _slot long")
    order = Window.partitionBy("_arc").orderBy("_ring", F.xxhash64(*docs.columns))
    ranked = placed.withColumn("_rank", F.row_number().over(order) - 1)
    return (ranked.join(F.broadcast(pieces), "_arc").where("_rank between _first and _last")
            .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_first"))
            .select(*docs.columns, "shard", "slot"))
