"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from memberpulse.sources.workspace import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the session's shared folder and read back.

    Later steps then depend on files that every executor can reach, not on shuffle
    output of executors that may be lost.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
