"""From raw documents to a training set: the stages, in order, and a function that runs them.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on to the next. All but
the last keep the columns of the documents; the last also numbers the copies it makes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import decontamination, language_id, mixing, near_duplicates, quality_rules
from orderlens.llm.common import stored
from orderlens.llm.queries import SOURCE_WEIGHTS, read


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in a language; texts without any letter go, and only those if no document is labelled."""
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike("\\p{L}"))
    named = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    return language_id.identify(named, model).where(F.col("lang_pred") != language_id.UNDETERMINED).select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the standard quality policy."""
    named = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    return quality_rules.ledger(named).where(quality_rules.passes(quality_rules.STANDARD)).select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, by shingles of five words."""
    return near_duplicates.keep_one_of_each(docs).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.without_contaminated(docs, read(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned to the target weight of their source."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("mixture", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each on what the one before stored."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
