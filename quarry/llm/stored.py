"""Intermediate tables that several steps read and no lost executor can take."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.workspace import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back."""
    folder = run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
