"""Numbered, paged results of a sorted search.

Page rules follow the catalog's web paging: 1-based pages, a page that is not an
integer means the first, a page below 1 or past the last means the last.

No task ranks more than a bounded number of rows.  A page near either end of the order is a
distributed top-k (each partition keeps its best rows, ``TakeOrderedAndProject``).  For a page
further in, the matches are sorted in ranges and written; the row count of each range tells
which of them hold the page, and only those are read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.ranking import SortKey
from reelhouse.session import written

TOP_ROWS = 10_000


def page_number(page) -> int | None:
    """Parse the requested page; ``None`` means "the last page"."""
    if page is None:
        return 1
    try:
        number = int(str(page).strip())
    except ValueError:
        return 1
    if number < 1:
        return None
    return number


def paged(df: DataFrame, order: Sequence[SortKey], page, per_page: int,
          position: str = "position", total: str = "total_matches", top_rows: int = TOP_ROWS) -> DataFrame:
    """Rows of one page, with their 1-based rank in the full order and the match count.

    ``order`` must be a total order (end it with the key).  Pages that end within ``top_rows``
    of either end are found by a top-k.
    """
    matches = df.count()
    last_page = max(1, -(-matches // per_page))
    requested = page_number(page)
    chosen = last_page if requested is None or requested > last_page else requested
    start = (chosen - 1) * per_page
    end = min(chosen * per_page, matches)
    forward = end <= matches - start
    keys = list(order)
    if min(end, matches - start) > top_rows:
        ranked = _ranked_ranges(df, keys, start, end, position)
    elif forward:
        top = df.orderBy(*[k.expr() for k in keys]).limit(end)
        ranked = top.withColumn(position, F.row_number().over(Window.orderBy(*[k.expr() for k in keys])))
    else:
        top = df.orderBy(*[k.expr(reverse=True) for k in keys]).limit(matches - start)
        ranked = top.withColumn(
            position,
            F.lit(matches + 1) - F.row_number().over(Window.orderBy(*[k.expr(reverse=True) for k in keys])))
    return (ranked.where((F.col(position) > start) & (F.col(position) <= end))
            .withColumn(position, F.col(position).cast("int"))
            .withColumn(total, F.lit(matches).cast("long"))
            .orderBy(position))


def _ranked_ranges(df: DataFrame, keys: Sequence[SortKey], start: int, end: int, position: str) -> DataFrame:
    """The ranges of the sorted rows that hold ranks ``start`` + 1 to ``end``, with every row's rank."""
    order = [k.expr() for k in keys]
    ranges = written(df.orderBy(*order).withColumn("_range", F.spark_partition_id()), "sorted-matches")
    before, first_ranks = 0, {}
    for number, rows in ranges.groupBy("_range").count().orderBy("_range").collect():
        if before < end and before + rows > start:
            first_ranks[number] = before
        before += rows
    offset = F.coalesce(*[F.when(F.col("_range") == number, F.lit(rank)) for number, rank in first_ranks.items()])
    rank = offset + F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.where(F.col("_range").isin(list(first_ranks))).withColumn(position, rank).drop("_range")
