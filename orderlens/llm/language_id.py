"""Language identification by prediction by partial matching over bytes.

For every language a tree of byte contexts holds how often each byte followed it.
A text is coded under each language in turn: a byte seen after the current context
costs its frequency, any other byte an escape to the next shorter context. The
language with the shortest code wins. The statistics are frozen after training, so
all code lengths are worked out once, into a table that tasks only look up.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Bytes of context, and the size of the table of code lengths that every task receives.
ORDER = 3
TABLE_BYTES = 16_000_000
# ASCII letters stay, every other ASCII character reads as a blank.
PLAIN = bytes(c if c > 127 or chr(c) in string.ascii_lowercase else 32 for c in range(256))


def plain_bytes(text: str) -> np.ndarray:
    """The bytes that the model sees of a text."""
    return np.frombuffer(text.lower().encode().translate(PLAIN), np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """``codes`` numbers the bytes seen in training from 1; ``state`` gives the longest known context for any
    ``ORDER`` codes; ``bits`` holds a row of code lengths, one for each language, by context and next code."""

    languages: list[str]
    codes: np.ndarray
    state: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that the whole text takes in each language."""
        size = int(self.codes.max()) + 1
        symbols = np.concatenate([np.zeros(ORDER, np.int64), self.codes[plain_bytes(text)]])
        total = np.zeros(len(self.languages))
        for start in range(ORDER, len(symbols), 65_536):
            part = symbols[start - ORDER:start + 65_536]
            context = (part[:-3] * size + part[1:-2]) * size + part[2:-1]
            total += self.bits.take(self.state[context] * size + part[3:], axis=0).sum(axis=0, dtype=np.float64)
        return total


def count_contexts(sample: DataFrame) -> DataFrame:
    """``lang, length, gram, n``: how often each byte followed each context of ``length`` bytes.

    ``gram`` holds the byte in its lowest eight bits and the context above, nearest byte first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                data = np.concatenate([np.zeros(ORDER, np.int64), plain_bytes(text)])
                gram = np.zeros(len(data) - ORDER, np.int64)
                for length in range(ORDER + 1):
                    gram = gram + (data[ORDER - length:len(data) - length] << 8 * length)
                    found, n = np.unique(gram, return_counts=True)
                    yield pa.record_batch({"lang": pa.array([lang] * len(n), pa.string()),
                                           "length": pa.array([length] * len(n), pa.int32()), "gram": found, "n": n})

    return (sample.select("lang", "text").mapInArrow(count, "lang string, length int, gram long, n long")
            .groupBy("lang", "length", "gram").agg(F.sum("n").alias("n")))


def train(docs: DataFrame, rows_per_language: int = 200, max_languages: int = 100) -> LanguageModel:
    """Fit the model on ``lang, text`` of at most ``rows_per_language`` whole documents of each language.

    The sample is drawn by a hash of the text, and Spark counts its contexts. Rows without
    language or text are left out. At most ``max_languages`` languages are learned, those with
    most rows first. The most frequent contexts enter the table, as many as ``TABLE_BYTES`` holds.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    names = sorted(r["lang"] for r in labelled.groupBy("lang").count()
                   .orderBy(F.desc("count"), "lang").limit(max_languages).collect())
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text")))
    sample = labelled.where(F.col("lang").isin(names)).withColumn("place", place).where(f"place <= {rows_per_language}")
    return fit(names, count_contexts(sample).where("length = 0 OR n > 1").toPandas())


def fit(names: list[str], counts: pd.DataFrame) -> LanguageModel:
    """Work out the code lengths from the counts of ``count_contexts``.

    A byte seen ``n`` times after a context costs ``n / (total + kinds)``, where ``kinds`` is
    the number of different bytes seen there. The escape, ``kinds / (total + kinds)``, is shared
    among the other bytes as the next shorter context has them, so each row sums to one.
    """
    length, gram, n = (counts[c].to_numpy(np.int64) for c in ("length", "gram", "n"))
    used = np.unique(gram[length == 0])
    codes = np.zeros(256, np.int64)
    codes[used] = np.arange(1, len(used) + 1)
    size, languages = len(used) + 1, max(len(names), 1)
    lang = counts["lang"].map({name: i for i, name in enumerate(names)}).to_numpy(np.int64)
    context = np.zeros(len(gram), np.int64)
    for back in range(ORDER, 0, -1):
        context = context * size + codes[(gram >> 8 * back) & 255] * (back <= length)

    state = np.zeros(size ** ORDER, np.int32)
    table = np.full((1, languages, size), 1 / size)
    for k in range(ORDER + 1):
        here = length == k
        seen, at = np.unique(context[here], return_inverse=True)
        room = max(TABLE_BYTES // (4 * languages * size) - len(table), 0)
        best = np.sort(np.argsort(-np.bincount(at, n[here], len(seen)), kind="stable")[:room])
        row = np.full(len(seen), -1)
        row[best] = np.arange(len(best))
        at = row[at]
        followed = np.zeros((len(best), languages, size), np.float32)
        np.add.at(followed, (at[at >= 0], lang[here][at >= 0], codes[gram[here] & 255][at >= 0]), n[here][at >= 0])
        shorter = table[state[seen[best] % size ** max(k - 1, 0)]]
        total, kinds = followed.sum(axis=2, keepdims=True), (followed > 0).sum(axis=2, keepdims=True)
        shorter_rest = np.where(followed > 0, 0, shorter)
        left = shorter_rest.sum(axis=2, keepdims=True)
        escape = np.where(left > 0, kinds / np.maximum(total + kinds, 1), 0)
        known = followed * (1 - escape) / np.maximum(total, 1) + shorter_rest * escape / np.maximum(left, 1e-30)
        state.reshape(-1, size ** k)[:, seen[best]] = np.arange(len(table), len(table) + len(best))
        table = np.concatenate([table, np.where(total > 0, known, shorter)]).astype(np.float32)
    bits = -np.log2(np.maximum(table, 1e-12)).transpose(0, 2, 1).reshape(-1, languages)
    return LanguageModel(names, codes, state, np.ascontiguousarray(bits, np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, found from column ``text`` alone.

    ``score`` is the probability of the language among the learned ones, all equally likely
    beforehand. A text that is null, empty or without any letter gets ``und`` and 0, as does
    every text when no language was learned. Columns that already have these names are replaced.
    """
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            if model.languages and any(map(str.isalpha, text or "")):
                bits = model.code_lengths(text)
                best = int(bits.argmin())
                out.append((model.languages[best], 1 / float(np.exp2(np.maximum(bits[best] - bits, -1000)).sum())))
            else:
                out.append((UNDETERMINED, 0.0))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    guess = F.pandas_udf(predict, "lang_pred string, score double")
    return (docs.drop("lang_pred", "score").withColumn("_guess", guess("text"))
            .select("*", "_guess.lang_pred", "_guess.score").drop("_guess"))
