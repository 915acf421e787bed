"""Texts as token sequences of a fixed length for training, with hardly any padding and few cuts.

Every task packs the texts it reads in one pass and keeps a fixed number of windows open. A text goes to the
window it fills best. Where it fits none, the fullest window takes the text's first tokens and is done. What
stays open at the end is merged: joined into full windows, the last rest cut at powers of two, which need no
padding. Nothing is shuffled, memory does not grow with the table, and a repeated task gives the same result.

A null text counts as empty and consists of its end mark only. Repeated texts are packed each time. A text longer
than a window fills windows of its own and packs its rest. An empty table gives no pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

OPEN_WINDOWS = 64
# A gap of fewer tokens stays empty, so that no text is cut for it.
LEAST_PIECE = 16
# Bytes of text that are tokenized together, and the most tokens of known words that a process keeps.
SLICE_BYTES, KNOWN_TOKENS = 32 << 20, 8 << 20
COLUMNS = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

_known: dict[str, "WordTokens"] = {}


class WordTokens:
    """Token ids of texts, each distinct word tokenized once.

    For tokenizers that treat white space as a border and drop it. Words are kept for the texts that follow,
    also of later tasks in the same process; when they hold too many tokens, the memory starts anew.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = [np.zeros(0, np.uint32)]
        self.counts = [np.zeros(0, np.int64)]

    def learn(self, words: list[str]) -> None:
        coded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.ids.append(np.array(coded.ids, np.uint32))
        self.counts.append(np.bincount(np.array(coded.word_ids, np.int64), minlength=len(words)))

    def encode(self, texts: pa.Array, end: int) -> list[np.ndarray]:
        """The ids of each text, with the ``end`` mark behind it."""
        if sum(map(len, self.ids)) > KNOWN_TOKENS:
            self.forget()
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [w for w in words if w not in self.number]
        if new:
            self.learn(new)
        pool, counts = np.concatenate(self.ids), np.concatenate(self.counts)
        self.ids, self.counts = [pool], [counts]
        begins = np.cumsum(counts) - counts
        number = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        length = counts[number]
        after = np.cumsum(length)
        ids = pool[np.arange(after[-1] if len(after) else 0) + np.repeat(begins[number] - after + length, length)]
        borders = np.append(0, after)[np.cumsum(pc.list_value_length(split).to_numpy())]
        return [np.append(part, np.uint32(end)) for part in np.split(ids, borders[:-1])]


@dataclass(order=True)
class Window:
    """A sequence in the making; windows are ordered by free space."""

    free: int
    born: int
    pieces: list = field(default_factory=list, compare=False)


class Packer:
    """Places texts into sequences of ``size`` tokens; ``done`` holds the pieces of finished sequences."""

    def __init__(self, size: int, task: int) -> None:
        self.size, self.sequence = size, task << 33
        self.born = 0
        self.open: list[Window] = []
        self.done: list[tuple] = []

    def finish(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.done.append((doc_id, start, len(ids), total, self.sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.sequence += 1

    def put(self, window: Window, piece: tuple) -> None:
        """Add a piece to a window that is not in the open list, and keep it there if it has space left."""
        window.pieces.append(piece)
        window.free -= len(piece[-1])
        if window.free:
            insort(self.open, window)
        else:
            self.finish(window.pieces)

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        total, start = len(ids), 0
        while total - start >= self.size:
            self.finish([(doc_id, start, total, ids[start:start + self.size])])
            start += self.size
        if start == total:
            return
        best = bisect_left(self.open, total - start, key=lambda w: w.free)
        if best < len(self.open):
            self.put(self.open.pop(best), (doc_id, start, total, ids[start:]))
            return
        if len(self.open) == OPEN_WINDOWS:
            fullest = self.open.pop(0)
            if fullest.free >= LEAST_PIECE:
                fullest.pieces.append((doc_id, start, total, ids[start:start + fullest.free]))
                start += fullest.free
            self.finish(fullest.pieces)
        self.born += 1
        self.put(Window(self.size, self.born), (doc_id, start, total, ids[start:]))

    def close(self) -> None:
        """Merge what is left in the open windows into full sequences and a rest of powers of two."""
        pieces = [piece for window in self.open for piece in window.pieces]
        left = sum(len(piece[-1]) for piece in pieces)
        self.open = []
        while left:
            room = min(self.size, 1 << left.bit_length() - 1) if left < self.size else self.size
            left -= room
            sequence = []
            while room:
                doc_id, start, total, ids = pieces.pop(0)
                sequence.append((doc_id, start, total, ids[:room]))
                if len(ids) > room:
                    pieces.insert(0, (doc_id, start + room, total, ids[room:]))
                room -= len(sequence[-1][-1])
            self.finish(sequence)


def pack(docs: DataFrame, tokenizer: str, end: int, size: int = 4096) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id, text``) into sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a definition for the ``tokenizers`` library whose tokens never cross white space; it is
    read here and sent to the tasks. ``end`` is the id put behind every text. Each row of the result is a piece:
    tokens ``start`` to ``start + length`` of its text's ``doc_tokens``, at ``offset`` of sequence ``sequence_id``,
    with their ``ids`` as little-endian 32-bit integers.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _known.get(tokenizer) or _known.setdefault(tokenizer, WordTokens(definition.value))
        packer = Packer(size, TaskContext.get().partitionId())

        def finished() -> pa.RecordBatch:
            done, packer.done = packer.done, []
            columns = list(zip(*done)) or [()] * 7
            types = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            texts, ids = batch["text"], batch["doc_id"].to_pylist()
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
            at = 0
            while at < len(ids):
                past = ends[at - 1] if at else 0
                until = max(at + 1, int(np.searchsorted(ends, past + SLICE_BYTES)))
                for doc_id, coded in zip(ids[at:until], tokens.encode(texts[at:until], end)):
                    packer.add(doc_id, coded)
                at = until
                yield finished()
        packer.close()
        yield finished()

    names = [column.split()[0] for column in COLUMNS.split(", ")]
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(packed, COLUMNS)
