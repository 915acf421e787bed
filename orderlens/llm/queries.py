"""The text operations over a folder of tables, with production settings.

Each function takes ``(spark, folder)`` and reads whole tables ``<name>.parquet`` from the folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (collocations, decontamination, language_id, language_model, license_scan, mixing, near_duplicates,
                           packing, page_text, quality_rules, url_filter)
from orderlens.llm.common import remainder

URL_RULES = (url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow"),
             url_filter.Rule("example.com", "/de/", "block"), url_filter.Rule("org", "/fr/", "allow"))
# Parts of host names that label an address as unwanted.
UNWANTED_HOSTS = "(?:^|[.-])(?:adult|ads|bets|casino|pills|porn|spam|track|viagra|warez|xxx)(?:[.-]|$)"
# The share of the training set that each source gets.
SOURCE_WEIGHTS = {"src0": 0.1, "src1": 0.1, mixing.OTHER: 0.8}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, by shingles of two words."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), size=2)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated or thinned to the target weight of their source, in random order."""
    return mixing.mix(read(spark, folder, "documents"), SOURCE_WEIGHTS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, also with other numbers, names or units."""
    return decontamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality ledger of every document, with the verdicts of the base and the standard policy."""
    measured = quality_rules.ledger(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
    judged = measured.withColumns({"base_failed": ~quality_rules.passes(quality_rules.BASE),
                                   "kept": quality_rules.passes(quality_rules.STANDARD)})
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to fetch each page's address, by rules and then by trees trained on hosts with telling names."""
    urls = read(spark, folder, "pages").select("page_id", "url")
    labelled = url_filter.with_parts(urls).select("url", F.col("host").rlike(UNWANTED_HOSTS).alias("unwanted"))
    return url_filter.judge(urls, URL_RULES, labelled).drop("url")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.main_text(read(spark, folder, "pages"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model of six sevenths of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text", F.coalesce(remainder("doc_id", 7) == 2, F.lit(True)).alias("held_out"))
    return language_model.score(docs, *language_model.train(docs.where("NOT held_out")))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that documents state."""
    return license_scan.scan(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, folder, "documents").select(
        "doc_id", "text", "lang", F.coalesce(remainder("doc_id", 4) == 2, F.lit(True)).alias("held_out"))
    model = language_id.train(docs.where("NOT held_out"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def training_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as sequences of 4096 tokens, with a checksum for the ids of every piece.

    ``tokenizers`` is the folder of tokenizer definitions, by default the one that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(read(spark, folder, "documents"), path, end=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two and three words with the strongest cohesion in each language."""
    return collocations.strongest(collocations.mine(read(spark, folder, "documents")))
