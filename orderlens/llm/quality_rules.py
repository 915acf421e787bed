"""Quality rules over documents, kept as a ledger of failure bits and measurements.

Every rule is evaluated once for each text. What a policy keeps, and what each of its
rules alone removes, is then a question to the stored bits: no text is read again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import let, words

# Rule names and when a text fails them, by the ledger's measurements. A rule's bit is its place in this list.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "shouting": "2 * n_upper_words > n_words",
    "stuttering": "10 * n_echo_words > 3 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_windows"))
STANDARD = Policy("standard", 1, tuple(RULES))


def repeated_words(found: Column, size: int = 5) -> Column:
    """Words that lie in some ``size``-word window which occurs twice or more in ``found``."""
    def positions(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: F.coalesce(x.h == F.get(s, i - 1).h, F.lit(False))
                     | F.coalesce(x.h == F.get(s, i + 1).h, F.lit(False))), lambda x: x.i)))

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda p, i: F.least(F.coalesce(F.get(starts, i + 1) - p, F.lit(size)),
                                                                    F.lit(size))), F.lit(0), lambda a, b: a + b)

    def count(hashes: Column) -> Column:
        windows = F.slice(F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, size)))),
                          F.lit(1), F.greatest(F.size(hashes) - (size - 1), F.lit(0)))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0)
                   .otherwise(let(positions(w), covered)))

    return let(F.transform(found, lambda w: F.xxhash64(w)), count)


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements of each text and ``failed_rules``, a bit for every rule it fails.

    Words are runs without white space. ``n_symbols`` counts ``#*$%&|<>``; ``n_dup_lines``
    the lines with a word that equal an earlier one; ``n_repeat_words`` the words in 5-word
    windows found more than once, first ones included; ``n_echo_words`` the words that equal
    the one before. A null text counts as empty, which
    fails ``few_words``. Columns that already have these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))

    def measured(w: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda a, x: a + F.length(x)).alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x)))
                                          .cast("long").alias("dup"))).alias("lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.rlike("^\\p{Lu}{2}"))).cast("long").alias("n_upper_words"),
            F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).cast("long").alias("n_echo_words"))

    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_echo_words"]
    plain = docs.drop(*names, "failed_rules").withColumn("_m", let(words(F.col("text")), measured))
    wide = plain.select("*", *(F.col({"n_lines": "_m.lines.n", "n_dup_lines": "_m.lines.dup"}.get(n, f"_m.{n}")).alias(n)
                               for n in names)).drop("_m")
    bits = sum((F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(RULES.values())), F.lit(0))
    return wide.withColumn("failed_rules", bits)


def passes(policy: Policy) -> Column:
    """Whether a row of the ledger passes every rule of a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(measured: DataFrame, policy: Policy) -> DataFrame:
    """``policy, version, rule, n_failed, n_failed_alone`` for each rule of a policy.

    ``n_failed_alone`` counts the rows that the policy would keep without the rule. An empty ledger gives zeros.
    """
    failed = F.col("failed_rules").bitwiseAND(F.lit(policy.mask))
    counts = [F.struct(F.lit(rule).alias("rule"),
                       F.count(F.when(failed.bitwiseAND(F.lit(bit)) != 0, 1)).alias("n_failed"),
                       F.count(F.when(failed == bit, 1)).alias("n_failed_alone"))
              for rule in policy.rules for bit in [1 << list(RULES).index(rule)]]
    return (measured.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
            .select(F.lit(policy.name).alias("policy"), F.lit(policy.version).alias("version"), "*"))
