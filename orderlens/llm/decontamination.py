"""Benchmark decontamination by templates.

Numbers, names and units become typed placeholders, so a question that returns with
other values still has the same template. Windows of templates are joined by hash; a
match counts only if the values fill the slots consistently: nearly always, equal values of the
item stand for equal values in the text. Items too short or too full of values for a template are
matched word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import MIX, bit_positions, collect_filter, has_bits, stored, window_hashes

UNITS = frozenset("""mm cm m km in ft yd mi mg g kg lb oz ml l gal s sec min h hr hours minutes seconds days weeks
months years metres meters kilometres kilometers miles feet inches grams kilograms pounds litres liters gallons
dollars euros cents percent degrees kmh mph w kw v hz""".split())
EDGES = ".,;:!?()[]{}<>\"'`*#$%&|«»„“”‘’¿¡-–—_=+/\\"
NUMBER = re.compile(r"[+-]?\d[\d.,:/]*")
LITERAL, NUMERIC, NAME, UNIT = range(4)
KINDS = np.array([0, *(xxhash.xxh3_64_intdigest(k) for k in ("number", "name", "unit"))], np.uint64)
# Bits and probes of the filter that tells which windows a benchmark can hold, at 2 MB whatever its size.
FILTER_BITS, PROBES = 1 << 24, 4
# Items with fewer words are found only where they fill whole sentences or lines, because their words may follow each other anywhere.
FEWEST_WORDS = 5


class Templates:
    """Turns texts into template tokens; what a word is by itself is kept for the next text."""

    def __init__(self) -> None:
        self.seen: dict[str, tuple[int, int, bool]] = {}

    def word(self, word: str) -> tuple[int, int, bool]:
        """Hash, kind and whether a sentence ends here; hash 0 for a word of punctuation alone."""
        core = word.strip(EDGES)
        if not core:
            found = (0, LITERAL, word[-1] in ".!?")
        else:
            kind = NUMERIC if NUMBER.fullmatch(core) else NAME if core.istitle() else UNIT if core.lower() in UNITS else LITERAL
            found = (xxhash.xxh3_64_intdigest(core.lower()) or 1, kind, word[-1] in ".!?:")
        if len(self.seen) > 400_000:
            self.seen.clear()
        self.seen[word] = found
        return found

    def sentences(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of a text's words as they stand, and whether a sentence or line ends with each."""
        hashes, ends = [], []
        for line in text.splitlines():
            for word in line.split():
                found, _, end = self.seen.get(word) or self.word(word)
                if found:
                    hashes.append(found)
                    ends.append(end)
                elif end and ends:
                    ends[-1] = True
            if ends:
                ends[-1] = True
        return np.array(hashes, np.uint64), np.array(ends, bool)

    def tokens(self, text: str, names: bool = True) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Template hashes and kinds of a text's tokens, and the words.

        A capitalised word is a name only inside a sentence, and never without ``names``; a unit is one
        only after a number.
        """
        words = text.split()
        rows = [self.seen.get(w) or self.word(w) for w in words]
        if not rows:
            return np.zeros(0, np.uint64), np.zeros(0, np.int8), []
        hashes = np.fromiter((r[0] for r in rows), np.uint64, len(rows))
        kinds = np.fromiter((r[1] for r in rows), np.int8, len(rows))
        ends = np.fromiter((r[2] for r in rows), bool, len(rows))
        first = np.concatenate([[True], ends[:-1]])
        after_number = np.concatenate([[False], kinds[:-1] == NUMERIC])
        kinds[(kinds == NAME) & (first | (not names)) | (kinds == UNIT) & ~after_number] = LITERAL
        real = hashes != 0
        if not real.all():
            words = [w for w, r in zip(words, real, strict=True) if r]
        hashes, kinds = hashes[real], kinds[real]
        return np.where(kinds == LITERAL, hashes, KINDS[kinds]), kinds, words


def windows(texts: DataFrame, key: str, size: int, literals: int, held: np.ndarray | None = None,
            names: bool = True) -> DataFrame:
    """``key, place, template, slots`` for every window of ``size`` template tokens with enough literal words.

    ``slots`` holds the lower-cased value of each placeholder and null for each literal word. With
    ``held``, only windows that the filter may hold are returned. Without ``names``, names are literal words.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for batch in batches:
            keys, places, found, slots = [], [], [], []
            for name, text in zip(batch[key].to_pylist(), batch["text"].to_pylist(), strict=True):
                hashes, kinds, words = templates.tokens(text or "", names)
                runs = window_hashes(hashes, size)
                if not len(runs):
                    continue
                plain = np.concatenate([[0], np.cumsum(kinds == LITERAL)])
                at = np.flatnonzero(plain[size:] - plain[:-size] >= literals)
                if held is not None:
                    at = at[has_bits(held, runs[at], PROBES)]
                for i in at.tolist():
                    slots.append([None if kinds[j] == LITERAL else words[j].strip(EDGES).lower() for j in range(i, i + size)])
                keys += [name] * len(at)
                places += at.tolist()
                found.append(runs[at].view(np.int64))
            yield pa.record_batch({key: pa.array(keys, pa.int64()), "place": pa.array(places, pa.int64()),
                                   "template": np.concatenate(found) if found else np.zeros(0, np.int64),
                                   "slots": pa.array(slots, pa.list_(pa.string()))})

    return texts.select(F.col(key).cast("long"), "text").where(f"{key} IS NOT NULL").mapInArrow(
        cut, f"{key} long, place long, template long, slots array<string>")


def plain_windows(texts: DataFrame, key: str, size: int, sizes: list[int] | None = None, held: np.ndarray | None = None) -> DataFrame:
    """Windows of words as they stand, in the form that ``windows`` has: of each of ``sizes``, or else of
    ``size`` words or the whole of a shorter text. With ``held``, only those that the filter may hold; those of fewer
    than ``FEWEST_WORDS`` words also have to be whole sentences or lines."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for batch in batches:
            keys, places, found, lengths = [], [], [], []
            for name, text in zip(batch[key].to_pylist(), batch["text"].to_pylist(), strict=True):
                hashes, ends = templates.sentences(text or "")
                for n in sizes or [min(size, len(hashes))] * (len(hashes) > 0):
                    runs = (window_hashes(hashes, n) + np.uint64(n)) * MIX
                    at = np.arange(len(runs)) if held is None else np.flatnonzero(has_bits(held, runs, PROBES))
                    if held is not None and n < FEWEST_WORDS:
                        at = at[ends[at + n - 1] & ((at == 0) | ends[at - 1])]
                    keys += [name] * len(at)
                    places += at.tolist()
                    lengths += [n] * len(at)
                    found.append(runs[at].view(np.int64))
            yield pa.record_batch({key: pa.array(keys, pa.int64()), "place": pa.array(places, pa.int64()),
                                   "template": np.concatenate(found) if found else np.zeros(0, np.int64),
                                   "slots": pa.array([[None] * n for n in lengths], pa.list_(pa.string()))})

    return texts.select(F.col(key).cast("long"), "text").where(f"{key} IS NOT NULL").mapInArrow(
        cut, f"{key} long, place long, template long, slots array<string>")


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 8, literals: int = 5) -> DataFrame:
    """``doc_id, item_id, n_windows, reworded`` for every document that holds part of a benchmark item.

    A part is at least ``size`` template tokens in a row, ``literals`` of them ordinary words.
    ``n_windows`` counts the matching windows of the best aligned passage and ``reworded``
    tells that some slot holds another value than the item. Different values of the item may become
    the same. Where a fifth or more of a passage's slots contradict the others, because one value of the
    item became several, only its windows with the item's own values count.

    An item without such a part, because it is short or full of values, matches by ``size`` of its words in
    a row as they stand, or by all of them if it has fewer. An item of fewer than ``FEWEST_WORDS`` words counts only where it
    fills whole sentences or lines: "Yes." is no leak in "Yes we walked".

    A filter of fixed size over the benchmark's windows drops nearly all document windows where
    they arise; the join decides. Case, white space and punctuation make no difference. Null and
    empty texts match nothing. Rows without an id are
    left out, and rows that repeat one count as one document or item.
    """
    # Texts in capitals or small letters show no names, so the items' names also stand as plain words.
    templates = stored(windows(benchmark, "item_id", size, literals).unionByName(
        windows(benchmark, "item_id", size, literals, names=False)).distinct(), "benchmark_windows")
    others = benchmark.select(F.col("item_id").cast("long"), "text").join(templates.select("item_id").distinct(), "item_id", "left_anti")
    plain = stored(plain_windows(others, "item_id", size).distinct(), "plain_benchmark_windows")
    sizes = [r[0] for r in plain.select(F.size("slots")).distinct().collect()]
    items = templates.unionByName(plain)

    def place_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"position": bit_positions(batch["template"].to_numpy().view(np.uint64), PROBES, FILTER_BITS)
                                   .ravel().astype(np.int64)})

    held = collect_filter(items.select("template").mapInArrow(place_bits, "position long"), FILTER_BITS)
    parts = windows(docs, "doc_id", size, literals, held)
    if sizes:
        parts = parts.unionByName(plain_windows(docs, "doc_id", size, sizes, held))
    met = (parts.withColumnsRenamed({"place": "doc_place", "slots": "doc_slots"})
           .join(items, "template").withColumn("shift", F.col("doc_place") - F.col("place")))
    pairs = F.filter(F.transform(F.arrays_zip(F.col("slots").alias("item"), F.col("doc_slots").alias("doc")), lambda p, i: F.struct(
        (F.col("place") + i).alias("at"), p.item.alias("item"), p.doc.alias("doc"))), lambda p: p.item.isNotNull())
    differs = F.exists(pairs, lambda p: p.item != p.doc)
    # A passage is as long as its item at most, so its places and values stay few.
    passages = (met.groupBy("doc_id", "item_id", "shift")
                .agg(F.size(F.collect_set("place")).alias("all"), F.size(F.collect_set(F.when(~differs, F.col("place")))).alias("equal"),
                     F.array_distinct(F.flatten(F.collect_set(pairs))).alias("values")))

    def most_frequent(values: Column) -> Column:
        return F.array_max(F.transform(F.array_distinct(values), lambda v: F.size(F.filter(values, lambda w: w == v))))

    # Slots that hold what the item's value there mostly became.
    agree = F.aggregate(F.array_distinct("values.item"), F.lit(0), lambda n, item: n + most_frequent(
        F.transform(F.filter("values", lambda p: p.item == item), lambda p: p.doc)))
    clashes = F.size("values") - agree
    consistent = (clashes == 0) | (clashes * 5 < F.size("values"))
    found = passages.select("doc_id", "item_id", F.struct(
        F.when(consistent, F.col("all")).otherwise(F.col("equal")).cast("long").alias("n_windows"),
        (consistent & (F.col("equal") < F.col("all"))).alias("reworded")).alias("passage"))
    return (found.where("passage.n_windows > 0").groupBy("doc_id", "item_id").agg(F.max("passage").alias("best"))
            .select("doc_id", "item_id", "best.n_windows", "best.reworded"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no part of a benchmark item. Documents without an id stay."""
    return docs.join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
