"""Mixing sources to target weights by Poisson replication.

A source that should make up more of the training set than it has text for is
repeated, one that has too much is thinned. Each document draws how often it occurs
from a Poisson distribution whose mean is its source's repetition rate. The draw comes
from a hash of the document, so it is the same on every run and on every machine.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "other sources"


def cumulative_poisson(rate: float) -> list[float]:
    """Probabilities of at most 0, 1, 2 ... at mean ``rate``, up to where a double reaches one."""
    most = math.ceil(rate + 12 * math.sqrt(rate) + 20) if rate > 0 else 0
    chances = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate > 0 else 1.0 for k in range(most + 1))
    return [min(total, 1.0) for total in itertools.accumulate(chances)]


def repetition_rates(docs: DataFrame, weights: Mapping[str, float], size: float = 1.0) -> dict[str, float]:
    """How often a document of each source should occur on average.

    ``weights`` gives each source's share of the result by characters; ``OTHER`` names all
    sources without one, null included. Shares are scaled to sum to one over the sources that have
    text. ``size`` is the length of the result in multiples of the input. At most one row for each
    weight reaches the driver.
    """
    bucket = _bucket(weights)
    chars = {r["bucket"]: r["chars"] for r in docs.groupBy(bucket.alias("bucket")).agg(F.sum(F.length("text")).alias("chars")).collect()}
    there = {name: weight for name, weight in weights.items() if chars.get(name)}
    total = sum(there.values())
    return {name: size * weight / total * sum(c or 0 for c in chars.values()) / chars[name]
            for name, weight in there.items() if total > 0}


def _bucket(weights: Mapping[str, float]) -> Column:
    return F.when(F.col("source").isin([w for w in weights if w != OTHER]), F.col("source")).otherwise(OTHER)


def mix(docs: DataFrame, weights: Mapping[str, float], size: float = 1.0, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated to its source's target weight, in random order; ``copy`` numbers repeats from 1.

    Sources that neither ``weights`` nor ``OTHER`` covers, and sources of weight 0, leave the
    result. So do null and empty texts only if their draw is 0: they count no characters but are
    drawn like other rows of their source; a source without any text is left out. Rows that repeat
    an id and text draw the same count. A column named ``copy`` is replaced. The order is random
    both among partitions and within each.
    """
    rates = repetition_rates(docs, weights, size)
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(2**53))
    times = F.lit(0)
    for name, rate in rates.items():
        below = F.filter(F.lit(cumulative_poisson(rate)), lambda total: total <= F.col("_chance"))
        times = F.when(_bucket(weights) == name, F.size(below)).otherwise(times)
    drawn = docs.drop("copy").withColumn("_chance", chance).withColumn("_times", times).where("_times > 0")
    copies = drawn.select(*docs.drop("copy").columns, F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "source", "copy")
    return copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")
