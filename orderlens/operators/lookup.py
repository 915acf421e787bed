"""Row-count checks before a table is sent whole to every executor."""

from __future__ import annotations

from pyspark.sql import DataFrame


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows; reads at most ``rows + 1`` of them."""
    return df.limit(rows + 1).count() <= rows
