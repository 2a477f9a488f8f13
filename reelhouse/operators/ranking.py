"""Exact per-group row numbers that stay parallel inside very large groups.

A plain ``row_number().over(Window.partitionBy(g).orderBy(...))`` sorts each group in
one task.  When one group holds a large share of all rows (the ``untitled`` slug
base, the filmography of a person credited on half the catalog) that task becomes the
whole job.  ``split_row_number`` first counts rows per group (a map-side combined
aggregate), cuts every large group into sub-ranges of a numeric order column,
numbers rows inside each sub-range in parallel and adds the row count of the earlier
sub-ranges.  The result equals the plain window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GROUP_ROWS = 200_000


@dataclass(frozen=True)
class SortKey:
    """One sort column: ascending or not, and where nulls go."""

    column: str
    ascending: bool = True
    nulls_last: bool = True

    def expr(self, reverse: bool = False) -> Column:
        asc = self.ascending != reverse
        nulls_last = self.nulls_last != reverse
        col = F.col(self.column)
        if asc:
            return col.asc_nulls_last() if nulls_last else col.asc_nulls_first()
        return col.desc_nulls_last() if nulls_last else col.desc_nulls_first()


def split_row_number(df: DataFrame, group: Sequence[str], order: Sequence[SortKey], lead: Column,
                     exact: Sequence[SortKey] = (), out: str = "position",
                     group_rows: int = DEFAULT_GROUP_ROWS) -> DataFrame:
    """Add ``out``: the 1-based row number per ``group`` in ``order``.

    ``order`` must start with the ``exact`` keys.  Rows are first split on the exact
    values of ``exact`` (for low-cardinality leading keys such as a film count), then
    every sub-group larger than ``group_rows`` is cut into equal-width ranges of
    ``lead``, a numeric expression that never decreases along the rest of ``order``
    (typically the next sort key, negated for a descending sort; a null lead counts
    as past the end).  Splitting uses only exact statistics (counts, min, max), so every
    re-computation of a lost partition assigns the same sub-ranges.
    """
    group = list(group)
    exact_cols = [k.column for k in exact]
    parts = group + exact_cols
    staged = df.withColumn("_lead", lead.cast("double"))
    renamed = {g: f"_g{i}" for i, g in enumerate(parts)}
    stats = (staged.groupBy(*parts)
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_lead").alias("_lo"), F.max("_lead").alias("_hi"))
             .withColumn("_k", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(group_rows))).cast("long"))
             .select(*[F.col(g).alias(r) for g, r in renamed.items()], "_k", "_lo", "_hi"))
    same_part = [F.col(g).eqNullSafe(F.col(r)) for g, r in renamed.items()]
    width = (F.col("_hi") - F.col("_lo")) / F.col("_k")
    # a null lead sorts past every value (the last sub-range)
    bucket = (F.when(F.col("_lead").isNull(), F.col("_k") - 1)
              .when((F.col("_k") <= 1) | (width <= 0), F.lit(0))
              .otherwise(F.least(F.col("_k") - 1, F.floor((F.col("_lead") - F.col("_lo")) / width)))).cast("long")
    tagged = (staged.join(stats, same_part, "inner")
              .withColumn("_bucket", bucket)
              .drop("_k", "_lo", "_hi", *renamed.values()))
    sizes = tagged.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_m"))
    earlier = (Window.partitionBy(*group).orderBy(*[k.expr() for k in exact], F.col("_bucket").asc())
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (sizes.withColumn("_offset", F.coalesce(F.sum("_m").over(earlier), F.lit(0)))
               .select(*[F.col(g).alias(r) for g, r in renamed.items()], F.col("_bucket").alias("_b"), "_offset"))
    local = Window.partitionBy(*parts, "_bucket").orderBy(*[k.expr() for k in order])
    numbered = tagged.withColumn("_local", F.row_number().over(local))
    joined = numbered.join(offsets, same_part + [F.col("_bucket") == F.col("_b")], "inner")
    return (joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_lead", "_bucket", "_local", "_offset", "_b", *renamed.values()))


def row_number_in(df: DataFrame, group: Sequence[str], order: Sequence[SortKey], out: str = "position") -> DataFrame:
    """Plain window row number, for groups with a known small bound (one film's cast)."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*group).orderBy(*[k.expr() for k in order])))
