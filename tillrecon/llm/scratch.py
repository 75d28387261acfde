"""Intermediate tables in the shared output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillrecon.session import fresh_path


def keep(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared output folder and read back.

    Cuts the lineage: an executor lost later costs a re-read, not a recomputation,
    and several readers share one computation.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
