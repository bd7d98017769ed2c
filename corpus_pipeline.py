"""From raw documents to training sequences: filter, drop near copies, cut repeats, pack.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)`` and works on all
rows its predecessor kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epizone.llm import packing, quality, repeats, simhash
from epizone.llm.runtime import read_table, ship_package, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    ship_package(spark)
    weights = quality.train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return quality.score(docs.select(*COLUMNS), weights).where(
        F.col("score") >= quality.THRESHOLD).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    ship_package(spark)
    return simhash.one_of_each_group(docs.select(*COLUMNS))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out long passages that an earlier document, or an earlier place, already has."""
    ship_package(spark)
    return repeats.without_repeats(docs.select(*COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    ship_package(spark)
    return packing.pack_summary(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing what each one returns."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
