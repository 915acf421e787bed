"""Building blocks of the reference SQL (DuckDB dialect) that tests compare queries with.

Each analysis module defines its reference SQL as module constants assembled
from these fragments; the SQL reads the raw tables registered as views under
their own names.
"""

from __future__ import annotations


def ts(col: str) -> str:
    """Strict ``yyyy-MM-dd HH:mm:ss`` parse; anything else is null."""
    return (f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)")


def value(alias: str = "i") -> str:
    """Line value in exact cents."""
    return (f"CAST(CAST({alias}.price AS DECIMAL(18,2)) + CAST({alias}.freight_value AS DECIMAL(18,2)) "
            f"AS DECIMAL(18,2))")


def half_away(n: str, d: str) -> str:
    """Integer ``n / d`` rounded half away from zero (exact, in 128-bit integers)."""
    n, d = f"CAST({n} AS HUGEINT)", f"CAST({d} AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"(CASE WHEN ({n} < 0) <> ({d} < 0) AND {n} <> 0 THEN -1 ELSE 1 END) * "
            f"((abs({n}) * 2 + abs({d})) // (abs({d}) * 2)) END)")


def percent(part: str, whole: str) -> str:
    """Exact ``100 x part / whole`` rounded half away from zero, ``DECIMAL(5,2)``."""
    p = f"CAST(round(({part}) * 100) AS HUGEINT)"
    w = f"CAST(round(({whole}) * 100) AS HUGEINT)"
    return f"CAST(CAST({half_away(p + ' * 10000', w)} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2))"


def cents_ratio(amount: str, count: str) -> str:
    """``amount / count`` rounded half away from zero to cents, ``DECIMAL(18,2)``."""
    a = f"CAST(round(({amount}) * 100) AS HUGEINT)"
    return f"CAST(CAST({half_away(a, count)} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"


def month(expr: str) -> str:
    return f"CAST(date_trunc('month', {expr}) AS DATE)"
