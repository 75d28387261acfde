"""The landed tables, read from a folder of parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = {
    "card_a": "card_a_settlements",
    "card_b": "card_b_settlements",
    "finance": "finance_invoices",
    "wallet": "wallet_payments",
    "ledger": "ledger_entries",
    "pos_export": "pos_collections",
}

TABLE_NAMES = (
    "sites", "master_map", "pos_tenders", "landing_files", "payout_lines", "bank_entries", *FEED_TABLES.values(),
)


class Tables:
    """Lazy access to the tables under ``root``: ``Tables(spark, root).pos_tenders``.

    Each attribute is a fresh parquet scan, so column pruning and filters reach
    the files of every query that uses it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def feed(self, feed: str) -> DataFrame:
        return self.read(FEED_TABLES[feed])

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)
