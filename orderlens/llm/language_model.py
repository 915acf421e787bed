"""Scoring texts with a word-pair model whose frequent pairs lie in a log-frequency Bloom filter.

The filter stores how frequent a pair of words is, not the pair: one entry for each step of a
logarithmic scale. A reader probes step by step until an entry is missing, which gives the count
to within a factor of the square root of two.

Every pair of the training texts counts. Only words and pairs with more than 1 / ``SLOTS`` of all
tokens go into the vocabulary and the filter that every task receives, so there are at most
``SLOTS`` of each, however large the corpus is. The exact counts of all pairs are kept in parts,
whose number grows with the corpus; texts send the pairs that the filter lacks to their part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import MIX, bit_positions, has_bits, stored, word_hashes

SLOTS = 1 << 18
FILTER_BITS, PROBES = 1 << 24, 6
# The end of a text. It is counted as a token, and stands before the first word of the next text.
END = np.uint64(1)
CHUNK = 1_000_000
# Training tokens for each part of the pair counts, and parts that there are at least.
PART_TOKENS, LEAST_PARTS = 4_000_000, 1024
# How many occurrences the single-word probabilities weigh after a word.
PRIOR = 100.0


@dataclass(frozen=True)
class PairModel:
    """``words`` (sorted hashes) with ``counts`` in training, and the filter of pairs.

    After a word, a pair's count on the filter's scale times ``scale`` is its probability. Any other
    word has its base probability, plus its count after that word / ``PRIOR``, times ``backoff``.
    """

    words: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_words: int
    filter: np.ndarray
    scale: np.ndarray
    backoff: np.ndarray

    def step_count(self, step: np.ndarray) -> np.ndarray:
        return self.n_tokens / SLOTS * np.exp2((step - 1) / 2)

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of tokens in the vocabulary, and which are in it."""
        at = np.minimum(np.searchsorted(self.words, tokens), max(len(self.words) - 1, 0))
        return at, self.words[at] == tokens if len(self.words) else np.zeros(len(tokens), bool)

    def steps(self, pairs: np.ndarray) -> np.ndarray:
        """The step of each pair on the scale; 0 for pairs that the filter doesn't hold."""
        out = np.zeros(len(pairs), np.int64)
        left = np.arange(len(pairs))
        while len(left):
            left = left[has_bits(self.filter, entry(pairs[left], out[left] + 1), PROBES)]
            out[left] += 1
        return out

    def log_base(self, counts: np.ndarray | None = None) -> np.ndarray:
        return np.log10(((self.counts if counts is None else counts) + 1) / (self.n_tokens + self.n_words + 1))

    def pair_keys(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token but the first, the key of its pair with the one before, and the part that counts it.

        The upper half of a key stands for the second word, the lower for the first: its place in the
        vocabulary, or a hash from ``SLOTS`` up. All pairs that end in the same rare word lie in one part.
        """
        at, known = self.find(tokens)
        code = np.where(known, at.astype(np.uint64), SLOTS + (tokens >> 32) % ((1 << 32) - SLOTS))
        spread = tokens[1:] + np.where(known[1:], tokens[:-1] * MIX, np.uint64(0))
        parts = LEAST_PARTS + self.n_tokens // PART_TOKENS
        return code[1:] << 32 | code[:-1], ((spread * MIX) >> 32).astype(np.int64) % parts


def entry(pairs: np.ndarray, step: np.ndarray) -> np.ndarray:
    """What the filter stores for a pair at a step."""
    mixed = (pairs.astype(np.uint64) + MIX * step.astype(np.uint64)) * MIX
    return (mixed ^ (mixed >> np.uint64(29))) * MIX


def streams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(texts taken, their tokens in one run): each text's words and its end, in chunks."""
    parts, n = [], 0
    for text in texts:
        parts += [word_hashes(text.as_py()), np.array([END])]
        n += len(parts[-2]) + 1
        if n > CHUNK:
            yield len(parts) // 2, np.concatenate(parts)
            parts, n = [], 0
    if parts:
        yield len(parts) // 2, np.concatenate(parts)


def pack(values: np.ndarray) -> bytes:
    """64-bit values, compressed with all first bytes before all second ones."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * 8, "zstd", asbytes=True), np.uint8)
    return planes.reshape(8, size).T.copy().view(np.uint64).ravel()


def packed(part: np.ndarray, key: np.ndarray, value: np.ndarray) -> dict[str, pa.Array]:
    """``part, size, key, value``: one row with the keys and values of each part. ``part`` is sorted."""
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    return {"part": pa.array(part[cuts[:-1]]), "size": pa.array(np.diff(cuts)),
            **{name: pa.array([pack(v[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())
               for name, v in (("key", key), ("value", value))}}


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts."""
    order = np.argsort(keys)
    new = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return keys[order][new], np.add.reduceat(n[order], new)


def word_counts(docs: DataFrame) -> DataFrame:
    """``key, n``: how often each word (by hash) occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens in streams(batch["text"]):
                found, n = np.unique(tokens, return_counts=True)
                yield pa.record_batch({"key": found.view(np.int64), "n": n})

    return docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def pair_counts(docs: DataFrame, model: PairModel) -> DataFrame:
    """``part, size, key, value``: a row for each part, with the keys of its pairs in order and their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens in streams(batch["text"]):
                keys, parts = model.pair_keys(np.concatenate([[END], tokens]))
                order = np.lexsort((keys, parts))
                keys, parts = keys[order], parts[order]
                new = np.flatnonzero((np.diff(keys, prepend=~keys[:1]) != 0) | (np.diff(parts, prepend=-1) != 0))
                yield pa.record_batch(packed(parts[new], keys[new], np.diff(np.append(new, len(keys)))))

    def merge(rows: pa.Table) -> pa.Table:
        sizes = rows["size"].to_pylist()
        keys, n = (np.concatenate([unpack(*x) for x in zip(rows[c].to_pylist(), sizes, strict=True)]) for c in ("key", "value"))
        keys, n = summed(keys, n)
        return pa.table(packed(np.full(len(keys), rows["part"][0].as_py()), keys, n))

    kind = "part long, size long, key binary, value binary"
    return docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, kind).groupBy("part").applyInArrow(merge, kind)


def train(docs: DataFrame) -> tuple[PairModel, DataFrame]:
    """The model, and the counts of all pairs as ``pair_counts`` gives them. Both cover all of ``docs``."""
    counts = stored(word_counts(docs), "word_counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    frequent = counts.where(f"n * {SLOTS}L > {total['n']}L").toArrow()
    order = np.argsort(frequent["key"].to_numpy().view(np.uint64))
    words, n = frequent["key"].to_numpy().view(np.uint64)[order], frequent["n"].to_numpy()[order]
    plain = PairModel(words, n, total["n"], total["words"], np.zeros(FILTER_BITS // 64, np.uint64),
                      np.zeros(len(words)), np.ones(len(words)))
    pairs = stored(pair_counts(docs, plain), "pair_counts")

    # A pair is no more frequent than either word, so both words of a frequent pair are in the vocabulary.
    def frequent_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, key, value in zip(*(batch[c].to_pylist() for c in ("size", "key", "value")), strict=True):
                keys, n = unpack(key, size), unpack(value, size).view(np.int64)
                keys, n = keys[n * SLOTS > plain.n_tokens].view(np.int64), n[n * SLOTS > plain.n_tokens]
                yield pa.record_batch({"pair": (keys & 0xFFFFFFFF) * SLOTS + (keys >> 32), "n": n})

    kept = pairs.mapInArrow(frequent_pairs, "pair long, n long").toArrow()
    return with_pairs(plain, kept["pair"].to_numpy(), kept["n"].to_numpy()), pairs


def with_pairs(model: PairModel, pairs: np.ndarray, n: np.ndarray) -> PairModel:
    """Fill the filter and work out ``scale`` and ``backoff``.

    Kept pairs have their exact share together, less a part for other words that grows with the
    number of different pairs. The rest is shared among all other words by their counts after the word
    and their base probabilities. So the probabilities after each word sum to one.
    """
    steps = 1 + np.floor(2 * np.log2(n / (model.n_tokens / SLOTS))).astype(np.int64) if len(n) else n
    held = np.zeros(FILTER_BITS, bool)
    for step in range(1, int(steps.max(initial=0)) + 1):
        there = pairs[steps >= step]
        held[bit_positions(entry(there, np.full(len(there), step)), PROBES, FILTER_BITS)] = True
    first, second, size = pairs // SLOTS, pairs % SLOTS, len(model.words)
    total = np.maximum(model.counts + np.bincount(first, minlength=size), 1)
    exact, rounded = np.bincount(first, n, size), np.bincount(first, model.step_count(steps), size)
    base = np.bincount(first, 10 ** model.log_base()[second], size)
    backoff = (1 - exact / total) / np.maximum((model.counts - exact) / PRIOR + 1 - base, 1e-6)
    packed = np.packbits(held, bitorder="little").view(np.uint64)
    return PairModel(model.words, model.counts, model.n_tokens, model.n_words, packed,
                     exact / np.maximum(rounded, 1e-9) / total, backoff)


def answers(model: PairModel, pairs: np.ndarray, ends: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, ...]:
    """What each asked pair adds to ``n_known``, ``base_score`` and ``score`` of its text.

    ``pairs`` are the keys of a part in order and ``ends`` their cumulated counts from 0. The second word, if
    rare, adds its base probability, and its backoff for the word after it.
    """
    at = np.searchsorted(pairs, asked)
    n = ends[np.searchsorted(pairs, asked, "right")] - ends[at]
    second = (asked >> 32).astype(np.int64)
    rare = second >= SLOTS
    count = np.zeros(len(asked), np.int64)
    count[~rare] = model.counts[second[~rare]]
    low = np.uint64(0xFFFFFFFF)
    count[rare] = ends[np.searchsorted(pairs, asked[rare] | low, "right")] - ends[np.searchsorted(pairs, asked[rare] & ~low)]
    base = model.log_base(count)
    own = np.log10(1 + n / (PRIOR * 10 ** base)) + np.where(rare, base - np.log10(1 + count / PRIOR), 0)
    return rare & (count > 0), np.where(rare, base, 0), own


def score(docs: DataFrame, model: PairModel, pairs: DataFrame) -> DataFrame:
    """Add to ``docs`` the probability of each whole text.

    ``n_tokens`` counts its words and its end, ``n_known`` those seen in training. ``base_score``
    is the log10 probability by single words with one added to each count; ``score`` that of the
    model, in which every pair seen in training counts. ``train_tokens`` is the number of training tokens.

    A null text counts as empty: its end is its only token. Rows that repeat are scored each. Of
    ``docs``, all columns but ``text`` stay; those named like results are replaced.
    """
    own = docs.drop("text", "n_tokens", "n_known", "train_tokens", "base_score", "score").columns
    names = [f"own_{i}" for i in range(len(own))]
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("text").cast("binary").alias("text"),
                           *(F.col(c).alias(n) for c, n in zip(own, names, strict=True)))
    log_base = model.log_base()
    log_backoff = np.log10(model.backoff)
    sums = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}
    # Texts measured together make one request to each part that counts their pairs, and get one answer from it.
    sent = {"request": pa.int64(), "part": pa.int64(), "size": pa.int64(), "key": pa.binary(), "value": pa.binary()}

    def filled(given: dict, kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
        n = len(next(iter(given.values())))
        return pa.record_batch({c: given[c] if c in given else pa.nulls(n, kind) for c, kind in kinds.items()})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for taken, tokens in streams(batch["text"]):
                yield from measured(batch.slice(start, taken), tokens)
                start += taken

    def measured(texts: pa.RecordBatch, tokens: np.ndarray) -> Iterator[pa.RecordBatch]:
        kinds = {"row": pa.int64(), **{c: texts[c].type for c in names}, **sums, **sent}
        ends = np.flatnonzero(tokens == END)
        starts = np.concatenate([[0], ends[:-1] + 1])
        run = np.concatenate([[END], tokens])
        at, known = model.find(run)
        before, at, led, known = at[:-1], at[1:], known[:-1], known[1:]
        base = np.where(known, log_base[at], 0.0) if len(log_base) else np.zeros(len(tokens))
        own = base + (np.where(led, log_backoff[before], 0.0) if len(log_base) else 0)
        both = np.flatnonzero(led & known)
        steps = model.steps(before[both] * SLOTS + at[both])
        both, steps = both[steps > 0], steps[steps > 0]
        own[both] = np.log10(np.minimum(model.step_count(steps) * model.scale[before[both]], 1))
        keys, parts = model.pair_keys(run)
        request = texts["row"][0]
        yield filled({
            "request": pa.repeat(request, len(texts)), "row": texts["row"], **{c: texts[c] for c in names}, "part": texts["row"],
            "n_tokens": ends - starts + 1, "n_known": np.add.reduceat(known.astype(np.int64), starts),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(own, starts)}, kinds)
        asked = np.delete(np.arange(len(tokens)), both)
        asked = asked[np.lexsort((keys[asked], parts[asked]))]
        row = np.repeat(texts["row"].to_numpy(), ends - starts + 1)
        if len(asked):
            lists = packed(parts[asked], keys[asked], row[asked])
            yield filled({"request": pa.repeat(request, len(lists["part"])), **lists}, kinds)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, ends = -1, np.zeros(0, np.uint64), np.zeros(1, np.int64)
        for batch in batches:
            kinds = {c: batch[c].type for c in ("request", "size", "value", "row", *names, *sums)}
            yield batch.filter(pc.is_null(batch["size"])).select(list(kinds))
            lists, found = batch.filter(pc.is_valid(batch["size"])), []
            for request, at, counts, size, key, value in zip(
                    *(lists[c].to_pylist() for c in ("request", "part", "counts", "size", "key", "value")), strict=True):
                keys, values = unpack(key, size), unpack(value, size).view(np.int64)
                if counts:
                    part, held, ends = at, keys, np.concatenate([[0], np.cumsum(values)])
                    continue
                if at != part:
                    part, held, ends = at, keys[:0], np.zeros(1, np.int64)
                summed_up = by_row(values - request, *answers(model, held, ends, keys))
                found.append((request, summed_up.shape[1], pack(summed_up.ravel())))
            if found:
                yield filled({c: pa.array(v, kinds[c]) for c, v in zip(("request", "size", "value"), zip(*found))}, kinds)

    def by_row(row: np.ndarray, n_known: np.ndarray, base: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Each text's row number from the first of its request, and the sums of its pairs: one line for each value.

        The model's own part is rounded to 32 binary places, so that it packs well; it is off by less than 2e-10 each time.
        """
        rows, at = np.unique(row, return_inverse=True)
        return np.stack([rows.astype(np.float64), *(np.bincount(at, v) for v in (n_known, base)), np.round(np.bincount(at, own) * 2**32) / 2**32])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the answers to the texts of their request; rows arrive request by request."""
        request, texts, got = None, [], []

        def added() -> pa.RecordBatch:
            own = pa.concat_batches(texts)
            rows = own["row"].to_numpy() - request
            order = np.argsort(rows)
            answered = np.concatenate(got, axis=1) if got else np.zeros((4, 0))
            at = order[np.searchsorted(rows, answered[0].astype(np.int64), sorter=order)]
            more = dict(zip(("n_known", "base_score", "score"), (np.bincount(at, v, len(rows)) for v in answered[1:])))
            return filled({c: pc.add(own[c], pa.array(more[c]).cast(own[c].type)) if c in more else own[c] for c in ("row", *names, *sums)},
                          {c: own[c].type for c in ("row", *names, *sums)})

        for batch in batches:
            requests = batch["request"].to_numpy()
            cuts = np.append(np.flatnonzero(np.diff(requests, prepend=-1)), len(requests))
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if requests[start] != request and texts:
                    yield added()
                    texts, got = [], []
                request, part = requests[start], batch.slice(start, end - start)
                texts.append(part.filter(pc.is_null(part["size"])))
                for size, value in zip(*(part.filter(pc.is_valid(part["size"]))[c].to_pylist() for c in ("size", "value"))):
                    got.append(unpack(value, size * 4).view(np.float64).reshape(4, size))
        if texts:
            yield added()

    kinds = "row long, " + "".join(f"{c} {numbered.schema[c].dataType.simpleString()}, " for c in names)
    kinds += "n_tokens long, n_known long, base_score double, score double"
    asked = numbered.mapInArrow(measure, f"{kinds}, request long, part long, size long, key binary, value binary")
    # The counts of a part come before the pairs that texts ask it for.
    met = (asked.withColumn("counts", F.lit(False)).unionByName(pairs.withColumn("counts", F.lit(True)), allowMissingColumns=True)
           .repartition("part").sortWithinPartitions("part", F.desc("counts")))
    whole = (met.mapInArrow(answer, f"request long, size long, value binary, {kinds}")
             .repartition("request").sortWithinPartitions("request").mapInArrow(add_up, kinds))
    return whole.select(*(F.col(n).alias(c) for c, n in zip(own, names, strict=True)), "n_tokens", "n_known",
                        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
