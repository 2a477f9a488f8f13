"""Ordered deduplication: one row per key, chosen by an explicit order.

"Last" is always data (a landed path, an array position, a load date), never the
physical row order, so results do not depend on how Spark partitions the input.
The choice is a ``max`` over a struct that starts with the order columns: it is an
ordinary aggregate, so Spark combines map-side before the shuffle and a key that
holds many rows never lands in one task as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys`` (nulls equal): the row with the greatest ``order`` values.

    Ties on ``order`` resolve to the greatest remaining column values, so the result
    is deterministic.  Output columns: ``keys`` then ``columns`` (default: all others).
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    order_exprs = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[expr.alias(f"_o{i}") for i, expr in enumerate(order_exprs)],
        *[F.col(c) for c in columns],
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def latest_by_date(df: DataFrame, keys: Sequence[str], date_col: str = "ingestion_date",
                   tie_break: Sequence[Column | str] = ()) -> DataFrame:
    """Per key, the row of the latest ``date_col`` (a merge in ascending date order)."""
    return keep_greatest(df, keys, [date_col, *tie_break])


def keep_least(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
               columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` values (see ``keep_greatest``).

    Put ``col.isNull()`` before a column in ``order`` to sort its nulls last.
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    order_exprs = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[expr.alias(f"_o{i}") for i, expr in enumerate(order_exprs)],
        *[F.col(c) for c in columns],
    )
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])
