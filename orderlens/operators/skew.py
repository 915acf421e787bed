"""Joins on skewed keys: rows of a hot key are spread over several tasks.

One product can hold a tenth of all order lines, and one person hundreds of
orders. In a shuffle join every row of a key goes to one task, so a hot key
makes one straggler task (or an out-of-memory failure). The hot keys are found
from a sample of the large side. Each of their rows gets one of a few salts from a
hash of the row, and the matching rows of the other side are repeated once per salt.

The salts only change the plan, never the result, whatever the sample says.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, share: float = 0.002, fraction: float = 0.01, min_sampled: int = 20,
             max_keys: int = 500, seed: int = 11) -> list:
    """Keys holding at least ``share`` of a sample of ``df`` (and ``min_sampled`` sampled rows).

    A sampled, partially aggregated count per key; at most ``max_keys`` keys
    (the most frequent) are returned to the driver.
    """
    sample = df.select(key).sample(fraction=fraction, seed=seed).where(F.col(key).isNotNull())
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = sample.agg(F.count(F.lit(1)).alias("_t"))
    hot = (counts.crossJoin(F.broadcast(total))
           .where((F.col("_n") >= min_sampled) & (F.col("_n") >= F.col("_t") * share))
           .orderBy(F.desc("_n")).limit(max_keys))
    return [r[0] for r in hot.select(key).collect()]


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                            keys: list | Callable[[], list] | None = None, salts: int = 32, **options) -> DataFrame:
    """``big.join(small, key, how)`` without letting a hot key of ``big`` overload one task.

    The hot keys of ``big`` are given as ``keys``, by a function returning them, or
    sampled. Both sides are read once. ``how`` is ``inner`` or ``left`` (``big`` keeps all its rows).
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if callable(keys):
        keys = keys()
    hot = hot_keys(big, key, **options) if keys is None else list(keys)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    spread = F.when(is_hot, F.pmod(F.xxhash64(*big.columns), F.lit(salts))).otherwise(0).cast("int")
    repeated = F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))))
    return (big.withColumn("_salt", spread).join(small.withColumn("_salt", repeated), [key, "_salt"], how)
            .drop("_salt"))
