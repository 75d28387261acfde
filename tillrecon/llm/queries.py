"""The operators with production settings, over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillrecon.llm.embedding_groups import embedding_groups as _embedding_groups
from tillrecon.llm.fingerprints import fingerprint_edits
from tillrecon.llm.language_id import identify_languages
from tillrecon.llm.line_dedup import remove_widespread_lines
from tillrecon.llm.mixing import mix_sources
from tillrecon.llm.near_duplicates import near_duplicate_groups
from tillrecon.llm.packing import pack_documents
from tillrecon.llm.phrases import collocations
from tillrecon.llm.repeated_passages import repeated_spans
from tillrecon.llm.sharding import assign_shards
from tillrecon.llm.url_filter import filter_urls
from tillrecon.llm.warc import read_archives, write_archives
from tillrecon.llm.whitening import whiten
from tillrecon.session import fresh_path

SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, and the one of each group to keep."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a training mix with weighted sources takes."""
    return mix_sources(_table(spark, folder, "documents")).drop("copies")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages to cut because an earlier document has them."""
    return repeated_spans(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place in it of each document."""
    return assign_shards(_table(spark, folder, "documents"), SHARDS)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return remove_widespread_lines(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a tokenised document lies in the training sequences."""
    return pack_documents(_table(spark, folder, "documents")).drop("ids")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how well they hold when a quarter of the text changes."""
    return fingerprint_edits(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, by a model of those that are not held out."""
    return identify_languages(_table(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical vectors, and the one of each group to keep."""
    return _embedding_groups(_table(spark, folder, "embeddings"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages the URL rules allow, aliases included."""
    return filter_urls(_table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the web archives written from all pages hold, read back from them."""
    index = write_archives(_table(spark, folder, "pages"), fresh_path(spark, "llm", "archives"))
    return read_archives(spark, index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Uncorrelated components of all vectors, with how well they do."""
    return whiten(_table(spark, folder, "embeddings"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations(_table(spark, folder, "documents"))
