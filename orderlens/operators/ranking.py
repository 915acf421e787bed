"""Shares of a group total and top-k rows per group.

Both operate on already-aggregated rows (one per group and member, such as a
segment and a category), so the window partitions are small; the fact tables
are never windowed by a low-cardinality key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import exact_percent


def with_shares(df: DataFrame, group_cols: list[str], shares: dict[str, str]) -> DataFrame:
    """Add ``out = 100 x measure / sum(measure) over the group`` for each ``out -> measure``.

    Percentages are exact and rounded half away from zero to two places. The
    window has no ordering, so the denominator is the whole group's total.
    """
    w = Window.partitionBy(*group_cols)
    return df.withColumns({out: exact_percent(F.col(m), F.sum(m).over(w)) for out, m in shares.items()})


def top_k_per_group(df: DataFrame, group_cols: list[str], order_by: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within each group by ``order_by`` and keep ranks up to ``k``.

    ``order_by`` must end in a unique tie-break so that ranks are deterministic.
    Spark plans the rank filter as a per-group limit before the final window.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def sort_results(df: DataFrame, keys: list[tuple[str, bool]]) -> DataFrame:
    """Sort a (small) result by ``(column, ascending)`` keys with SQL's default null order.

    Ascending keys put nulls last and descending keys put nulls first, as
    PostgreSQL orders them; Spark's own default (nulls first when ascending)
    would reorder results with null measures.
    """
    return df.orderBy(*[F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_first() for c, asc in keys])
