"""URL filter: listed rules first, gradient-boosted trees for every other address.

The trees see only the address: its lengths, depth, digits, entropy and parameters, and
how often labelled addresses with the same ending were unwanted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import let, stored

FEATURES = ["url_chars", "host_chars", "host_labels", "host_hyphens", "name_chars", "depth", "path_chars",
            "digit_ratio", "n_parameters", "has_fragment", "entropy", "suffix_share"]


@dataclass(frozen=True)
class Rule:
    """A verdict (``allow`` or ``block``) for a host with its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def with_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for null and for text without ``://``."""
    url = F.coalesce("url", F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return urls.withColumns({"host": F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), upper, upper.lower()),
                             "path": F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)})


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path`` as a struct ``rule, verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = (F.concat(F.lit("."), "host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def lexical(urls: DataFrame) -> DataFrame:
    """Add the lexical features of ``url``, ``host`` and ``path``."""
    url, labels = F.coalesce("url", F.lit("")), F.split("host", "\\.")

    def entropy(letters: Column) -> Column:
        n = F.greatest(F.size(letters), F.lit(1))
        return F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda a, c: a - let(
            (F.size(letters) - F.size(F.array_remove(letters, c))) / n, lambda p: p * F.log2(p)))

    count = lambda column, pattern: F.length(column) - F.length(F.regexp_replace(column, pattern, ""))
    return urls.withColumns({
        "url_chars": F.length(url), "host_chars": F.length("host"), "host_labels": F.size(labels),
        "host_hyphens": count("host", "-"), "name_chars": F.coalesce(F.length(F.get(labels, F.size(labels) - 3)), F.lit(0)),
        "depth": count("path", "/"), "path_chars": F.length("path"),
        "digit_ratio": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "n_parameters": count(url, "="), "has_fragment": F.contains(url, F.lit("#")).cast("int"),
        "entropy": let(F.split("host", ""), entropy), "suffix": F.element_at(labels, -1)})


def examples(known: DataFrame, rows_per_label: int) -> DataFrame:
    """For either label, the ``rows_per_label`` addresses with the lowest hashes; all if there are fewer.

    Hashes spread evenly, so the label's count tells below which hash they lie. Only those few
    rows are sorted, however many addresses and partitions there are.
    """
    counts = {r["unwanted"]: r["n"] for r in known.groupBy("unwanted").agg(F.count("*").alias("n")).collect()}
    # Ten standard deviations more than asked for, so that enough rows lie below the bound.
    wanted = rows_per_label + 10 * math.sqrt(rows_per_label) + 20

    def lowest(label: bool) -> DataFrame:
        bound = int(min(1.0, wanted / max(counts.get(label, 0), 1)) * 2**64) - 2**63 - 1
        own = known.where((F.col("unwanted") == label) & (F.xxhash64("url") <= bound))
        return own.orderBy(F.xxhash64("url"), "url").limit(rows_per_label)

    return lowest(True).unionByName(lowest(False))


def judge(urls: DataFrame, rules: Sequence[Rule], labelled: DataFrame, rows_per_label: int = 5000) -> DataFrame:
    """Add ``host, path, rule, verdict, unwanted_score`` to rows with a ``url``.

    ``verdict`` is that of the longest rule that fits, with ``rule`` its text. Where none fits,
    it is ``block`` if the trees find the address more likely unwanted than not, else ``allow``;
    ``unwanted_score`` is their probability. They are fitted on at most ``rows_per_label`` different
    addresses of either label of ``labelled`` (``url, unwanted`` boolean), drawn by a hash.
    Without examples of both labels, whatever no rule covers is allowed with score 0. Null and
    malformed addresses have empty parts and are judged like any other. Columns that already
    have these names are replaced.
    """
    names = ["host", "path", "rule", "verdict", "unwanted_score"]
    known = labelled.where("url IS NOT NULL").select("url", "unwanted").distinct()
    sample = stored(lexical(with_parts(examples(known, rows_per_label))), "labelled_urls")
    parted = with_parts(urls.drop(*names)).withColumn("_rule", matching_rule(rules))
    plain = urls.drop(*names).columns
    if sample.select("unwanted").distinct().count() < 2:
        return parted.select(*plain, "host", "path", "_rule.rule", F.coalesce("_rule.verdict", F.lit("allow")).alias("verdict"),
                             F.lit(0.0).alias("unwanted_score"))

    # At most one row for each address of the sample, so small enough for every task.
    endings = stored(sample.groupBy("suffix").agg(F.count_if("unwanted").alias("_bad"), F.count("*").alias("_all")), "url_suffixes")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")

    def vectors(rows: DataFrame, own: Column = F.lit(0), one: int = 0) -> DataFrame:
        share = (F.coalesce("_bad", F.lit(0)) - own + 1) / (F.coalesce("_all", F.lit(0)) - one + 2)
        return assembler.transform(rows.join(F.broadcast(endings), "suffix", "left").withColumn("suffix_share", share))

    # An example's own label is left out of its ending's share, or a rare ending would give it away.
    train = vectors(sample, F.col("unwanted").cast("int"), 1).select("features", F.col("unwanted").cast("double").alias("label"))
    model = GBTClassifier(maxIter=15, maxDepth=3, seed=7).fit(train.coalesce(4))
    # The other columns wait under names that no feature has.
    wide = parted.select("url", "host", "path", "_rule", *(F.col(c).alias(f"_{i}") for i, c in enumerate(plain)))
    scored = model.transform(vectors(lexical(wide))).withColumn("unwanted_score", vector_to_array("probability")[1])
    verdict = F.coalesce("_rule.verdict", F.when(F.col("unwanted_score") > 0.5, "block").otherwise("allow"))
    return scored.select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(plain)), "host", "path", "_rule.rule",
                         verdict.alias("verdict"), "unwanted_score")
