"""From raw documents to packed training sequences, one written table after another.

``STAGES`` names the steps in order. Each takes ``(spark, docs, folder)`` and returns
a table with the columns of ``documents``, but for the last, which returns the pieces
of the packed sequences. :func:`run` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrecon.llm.language_id import in_known_languages
from tillrecon.llm.line_dedup import remove_widespread_lines
from tillrecon.llm.mixing import mix_sources, take_mix
from tillrecon.llm.near_duplicates import near_duplicate_groups
from tillrecon.llm.packing import pack_documents
from tillrecon.llm.scratch import keep


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in none of the languages that the labelled ones teach, whatever their label; null texts and texts without letters go too."""
    return in_known_languages(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that many sources share; every document stays."""
    return remove_widespread_lines(docs).drop("lines_removed")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that of the smallest id; rows that share an id are judged by their own texts.

    A null text is like no other, but rows that repeat it under one id are one.
    """
    rows = keep(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    own = rows.select("_row", "doc_id", F.when(F.col("text").isNull(), F.struct("doc_id")).alias("blank"))
    grouped = near_duplicate_groups(rows, "_row").select("_row", "group_id").join(own, "_row")
    group = F.when(F.col("blank").isNull(), F.col("group_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))["_row"]
    chosen = keep(grouped.groupBy(group.alias("group"), "blank").agg(first.alias("_row")).select("_row"), "chosen")
    return rows.hint("merge").join(chosen, "_row", "left_semi").drop("_row")


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return take_mix(docs, keep(mix_sources(docs).select("doc_id", "copies"), "mix"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("lines", without_boilerplate),
    ("near-duplicates", one_of_each_group),
    ("mix", weighted_mix),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name)
    return docs
