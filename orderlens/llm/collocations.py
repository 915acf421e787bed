"""Phrases whose words stand together more often than the counts of their parts explain.

Every task indexes the texts it reads in shards: an FM-index over word ids, sorted by as many words as a
phrase has. Interval extension to both sides lists the phrases of a shard with their counts, and
Spark adds up the counts of all shards. A phrase is only as frequent as its parts, so phrases of
three and more words are listed where both shorter ones are frequent; that leaves out no result.

Texts are lower-cased (A-Z) and cut into pieces at sentence marks and line ends; a phrase lies within
one piece. Null and empty texts hold no words; a null language counts as ``und``. Repeated texts count
each time. Equal scores are ordered by count and then by phrase, so results never depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import bit_positions, collect_filter, has_bits, stored, window_hashes, word_hashes

NO_LANGUAGE = "und"
# Sentence marks and line ends: line feed, vertical tab, form feed, carriage return.
BREAKS = b".,;:!?\n\x0b\x0c\r"
LETTERS = bytes(range(ord("A"), ord("Z") + 1))
PLAIN = bytes.maketrans(LETTERS + BREAKS, LETTERS.lower() + b"\n" * len(BREAKS))
# Words indexed together, texts unpacked at a time and phrases sent at a time. Larger shards repeat fewer phrases and take more memory.
SHARD_WORDS, READ_TEXTS, SENT_PHRASES = 400_000, 500, 50_000
PROBES = 4
# Bits of the filter of frequent phrases: 16 for each, at most 2^28 (32 MB). A full filter only saves less work.
BITS_EACH, MOST_BITS = 16, 1 << 28


def word_ids(texts: list[str | None]) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts as numbers from 1, with 0 after each piece, and the word of each number from 1."""
    data = "\n".join(t or "" for t in texts).encode().translate(PLAIN)
    found = pc.ascii_split_whitespace(pa.array([data.decode()], pa.large_string()))
    if not data.strip():
        return np.zeros(1, np.int32), pa.array([], pa.large_string())
    found = found.flatten()
    encoded = found.filter(pc.not_equal(found, "")).dictionary_encode()
    del found
    marks = np.frombuffer(data, np.uint8)
    inside = (marks != 32) & (marks != 9) & (marks != 10)
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    piece = np.searchsorted(np.flatnonzero(marks == 10), starts)
    place = np.arange(len(starts)) + np.cumsum(np.append(0, piece[1:] != piece[:-1]))
    ids = np.zeros(place[-1] + 2, np.int32)
    ids[place] = encoded.indices.to_numpy() + 1
    return ids, encoded.dictionary


def runs(*keys: np.ndarray) -> np.ndarray:
    """Number the stretches of positions at which all keys stay the same."""
    new = np.zeros(len(keys[0]), bool)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.cumsum(new, dtype=np.int32)


class ShardIndex:
    """The places of a word sequence, sorted by the next ``depth`` words, and the word before each place.

    The places where a phrase of at most ``depth`` words begins form an interval. A labelling gives
    every sorted place the number of its interval; it can be extended to either side.
    """

    def __init__(self, ids: np.ndarray, depth: int) -> None:
        self.ids = np.append(ids, np.zeros(depth, np.int32))
        size, key = int(ids.max()) + 1, ids.astype(np.int64)
        for i in range(1, depth):
            if int(key.max() + 1) * size >= 1 << 63:
                key = np.unique(key, return_inverse=True)[1]
            key = key * size + self.ids[i:i + len(ids)]
        self.order = np.argsort(key, kind="stable").astype(np.int32)
        self.before = ids[self.order - 1]
        self.back = np.argsort(self.before, kind="stable").astype(np.int32)

    def words(self) -> np.ndarray:
        """The intervals of single words."""
        return runs(self.ids[self.order])

    def right(self, intervals: np.ndarray, size: int) -> np.ndarray:
        """Phrases of ``size`` words, each with every word that follows."""
        return runs(intervals, self.ids[self.order + size])

    def left(self, intervals: np.ndarray) -> np.ndarray:
        """Phrases, each with every word that stands before."""
        return runs(intervals[self.back], self.before[self.back])

    def phrases(self, intervals: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Interval number, one place in the sequence and the count of every phrase within a piece."""
        first = np.flatnonzero(np.append(True, intervals[1:] != intervals[:-1]))
        count = np.diff(np.append(first, len(intervals)))
        at = self.order[first]
        whole = np.all([self.ids[at + i] > 0 for i in range(size)], axis=0)
        return np.flatnonzero(whole), at[whole], count[whole]


def phrase_texts(ids: np.ndarray, words: pa.Array, at: np.ndarray, size: int) -> pa.Array:
    """The phrases of ``size`` words that begin at the places ``at``, words joined by spaces."""
    return pc.binary_join_element_wise(*(words.take(pa.array(ids[at + i] - 1)) for i in range(size)), pa.scalar(" ", pa.large_string()))


def shard_counts(texts: list[str | None], size: int, frequent: np.ndarray | None, seed: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases and their counts in one shard: of ``size`` words, or of one and two words without a filter."""
    ids, words = word_ids(texts)
    if not len(words):
        return
    index = ShardIndex(ids, size)
    if frequent is None:
        yield pa.array([""], pa.large_string()), np.array([np.count_nonzero(ids)])
        found = index.words()
        for n in (1, 2):
            _, at, count = index.phrases(found, n)
            yield phrase_texts(ids, words, at, n), count
            found = index.right(found, n)
        return
    found = index.words()
    for n in range(1, size - 1):
        found = index.right(found, n)
    number, at, _ = index.phrases(found, size - 1)
    hashes = np.append(np.uint64(0), np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words)))
    parts = np.stack([hashes[ids[at + i]] for i in range(size - 1)], axis=1)
    known = np.zeros(found[-1] + 1, bool)
    known[number] = has_bits(frequent, joined_hashes(parts) ^ np.uint64(seed), PROBES)
    begins = np.zeros(len(index.ids), bool)
    begins[index.order] = known[found]
    _, at, count = index.phrases(index.left(found), size)
    keep = begins[at] & begins[at + 1]
    if keep.any():
        yield phrase_texts(ids, words, at[keep], size), count[keep]


def joined_hashes(parts: np.ndarray) -> np.ndarray:
    """One hash for each row of word hashes, as ``window_hashes`` makes it."""
    return window_hashes(parts.reshape(-1), parts.shape[1])[::parts.shape[1]]


def phrase_counts(docs: DataFrame, size: int, frequent: np.ndarray | None = None) -> DataFrame:
    """``lang, phrase, a``: phrases and how often they occur; without a filter also the empty phrase, once per word."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[str, list] = {}
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, of_lang in texts.items():
                for phrases, count in shard_counts(of_lang, size, shared.value, xxhash.xxh3_64_intdigest(lang)):
                    for at in range(0, len(phrases), SENT_PHRASES):
                        sent = phrases[at:at + SENT_PHRASES].cast(pa.string())
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(lang, len(sent)), sent, pa.array(count[at:at + SENT_PHRASES], pa.int64())], ["lang", "phrase", "a"])
            texts.clear()
            pa.default_memory_pool().release_unused()

        for batch in (b[at:at + READ_TEXTS] for b in batches for at in range(0, len(b), READ_TEXTS)):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                texts.setdefault(lang, []).append(text)
                # No word is shorter than a letter and a gap; six bytes a word is usual.
                held += len(text or "") // 6
                if held >= SHARD_WORDS:
                    yield from flush()
                    held = 0
        yield from flush()

    read = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), "text")
    return (read.mapInArrow(counted, "lang string, phrase string, a long")
            .groupBy("lang", "phrase").agg(F.sum("a").alias("a")))


def frequent_filter(phrases: DataFrame) -> np.ndarray:
    """A bit filter that holds all of ``lang, phrase``."""
    bits = min(MOST_BITS, 1 << max(16, (phrases.count() * BITS_EACH).bit_length()))

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [int(window_hashes(h, len(h))[0]) ^ xxhash.xxh3_64_intdigest(lang) for lang, h in
                      zip(batch["lang"].to_pylist(), (word_hashes(p.encode()) for p in batch["phrase"].to_pylist()))]
            found = bit_positions(np.array(hashes, np.uint64), PROBES, bits).reshape(-1)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], ["position"])

    return collect_filter(phrases.mapInArrow(positions, "position long"), bits)


def mine(docs: DataFrame, longest: int = 3, least: int = 10, absorbed_percent: int = 50) -> DataFrame:
    """Phrases of two to ``longest`` words that occur ``least`` times or more, with a score of their cohesion.

    Reads ``lang`` and ``text``. Returns ``lang, phrase, a, l, r, n, score``: the counts of the phrase, of its
    two parts and of all words of the language. The score is a million times a * a / (l * r), rounded
    down, at the cut where it is lowest (the first such cut). A phrase is left out if a longer one around
    it occurs at least ``absorbed_percent`` percent as often. A table without words gives no rows.
    """
    enough = F.col("a") >= least
    pairs = stored(phrase_counts(docs, 2).where(enough | (F.col("phrase") == "")), "phrases_2")
    counted, last = pairs.where("phrase != ''"), pairs.where("phrase LIKE '% %'")
    for size in range(3, longest + 1):
        last = stored(phrase_counts(docs, size, frequent_filter(last)).where(enough), f"phrases_{size}")
        counted = counted.unionByName(last)

    words = F.split("phrase", " ")
    found = counted.where(enough).withColumn("words", words).where("size(words) > 1")

    def part(begin: str, length: str):
        return F.array_join(F.expr(f"slice(words, {begin}, {length})"), " ")

    def count_of(name: str, key: str) -> DataFrame:
        return counted.select("lang", F.col("phrase").alias(key), F.col("a").alias(name))

    # Of all longer phrases around one, those with one word more are the most frequent.
    around = (found.where("size(words) > 2")
              .select("lang", "a", F.explode(F.array(part("1", "size(words) - 1"), part("2", "size(words) - 1"))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    cuts = (found.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
            .select("lang", "phrase", "a", "cut", part("1", "cut").alias("head"), part("cut + 1", "size(words) - cut").alias("rest"))
            .join(count_of("l", "head"), ["lang", "head"]).join(count_of("r", "rest"), ["lang", "rest"]))
    # Decimals of 38 digits hold the products; div drops the fraction without rounding first.
    score = F.expr("(1000000 * cast(a AS decimal(16,0)) * cast(a AS decimal(16,0))) div (cast(l AS decimal(19,0)) * cast(r AS decimal(19,0)))")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
              .join(around, ["lang", "phrase"], "left")
              .where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True))))
    totals = pairs.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return scored.join(totals, "lang").select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def strongest(phrases: DataFrame, most: int = 2000) -> DataFrame:
    """The first ``most`` phrases of each language by score, with their ``rank`` from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
