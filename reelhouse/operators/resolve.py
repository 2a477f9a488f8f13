"""Key resolution against cumulative dimensions, with a reason for every reject.

The warehouse loads silver dates in ascending order, dimensions before facts, and a
dimension never loses a key.  So "known to the dimension as loaded up to date d" is
"the key's first eligible date is at most d": one registry row per key (its first
date) replaces the per-date key sets, and every date resolves in a single join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPREAD = 8


def key_registry(rows: DataFrame, key: str, date_col: str = "ingestion_date", out: str | None = None) -> DataFrame:
    """One row per key with the first date it was loaded (``<key>_since``)."""
    out = out or f"{key}_since"
    return rows.groupBy(key).agg(F.min(date_col).alias(out))


def mark_known(df: DataFrame, df_key: str, registry: DataFrame, registry_key: str, since: str,
               flag: str, date_col: str = "ingestion_date", broadcast: bool = False,
               spread: str | None = None) -> DataFrame:
    """Add boolean ``flag``: the row's key was loaded on or before the row's date.

    A null key is never known.  ``broadcast`` is only for registries with a fixed
    bound on their size (the genre list); others are left to adaptive execution,
    which broadcasts at run time only when the measured side is small.

    ``spread`` names a column of ``df`` that deals the rows of one key over ``SPREAD`` parts,
    for keys that hold a large share of all rows (one person, one studio).  The registry
    is repeated for each part.  Adaptive execution can then split a part further.
    """
    reg = registry.select(F.col(registry_key).alias(f"_{flag}_key"), F.col(since).alias(f"_{flag}_since"))
    if broadcast:
        reg = F.broadcast(reg)
    match = F.col(df_key) == F.col(f"_{flag}_key")
    if spread is not None:
        reg = reg.withColumn(f"_{flag}_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        match &= F.pmod(F.hash(spread), F.lit(SPREAD)) == F.col(f"_{flag}_part")
    joined = df.join(reg, match, "left")
    known = F.coalesce(F.col(f"_{flag}_since") <= F.col(date_col), F.lit(False))
    return joined.withColumn(flag, known).drop(f"_{flag}_key", f"_{flag}_since", f"_{flag}_part")


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first rule whose failure condition holds, else null."""
    reason: Column = F.lit(None).cast("string")
    for name, failed in reversed(list(rules)):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason
