"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kinnet.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table of its own and read back.

    Later steps then start from the table: nothing before it runs again, also not when an
    executor is lost.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
