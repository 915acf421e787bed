"""Helpers shared by the text operations: tokens, hashes, stored steps and bit filters."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.store import work_dir

# Blank, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = "[\\x20\\x09-\\x0D]+"
# An odd 64-bit multiplier; it spreads the positions of a sequence over all bits.
MIX = np.uint64(0x9E3779B97F4A7C15)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    What follows reads a fixed copy, so a lost executor costs no more than its
    own tasks, and several readers do not compute the rows again.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for each row, however often ``body`` names it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def remainder(key: str, divisor: int) -> Column:
    """CRC-32 of a key's text modulo ``divisor``: a split of rows that never changes."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash for each word of a UTF-8 text, with A-Z lower-cased."""
    found = (text or b"").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive entries."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    out = hashes[:n].copy()
    for i in range(1, size):
        out = out * MIX + hashes[i:n + i]
    return out


def bit_positions(hashes: np.ndarray, probes: int, bits: int) -> np.ndarray:
    """Where each hash sets its bits in a filter of ``bits`` (a power of two) bits: one row per probe."""
    step = (hashes * MIX) | np.uint64(1)
    turns = np.arange(probes, dtype=np.uint64)[:, None]
    return ((hashes >> np.uint64(17)) + turns * (step >> np.uint64(11))) & np.uint64(bits - 1)


def has_bits(words64: np.ndarray, hashes: np.ndarray, probes: int) -> np.ndarray:
    """Whether a filter holds each hash: never false for one that was added."""
    left = np.arange(len(hashes))
    for probe in range(probes):
        at = bit_positions(hashes[left], probes, len(words64) * 64)[probe]
        left = left[(words64[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1]
    out = np.zeros(len(hashes), bool)
    out[left] = True
    return out


def collect_filter(positions: DataFrame, bits: int) -> np.ndarray:
    """Gather the filter whose set bits are the ``position`` values, as 64-bit words.

    Spark merges the bits; at most ``bits`` / 64 rows reach the driver, however many
    positions there are.
    """
    merged = (positions.groupBy(F.shiftright("position", 6).alias("word"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(position & 63 AS INT)))").alias("bits")).toArrow())
    out = np.zeros(bits // 64, np.int64)
    out[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return out.view(np.uint64)
