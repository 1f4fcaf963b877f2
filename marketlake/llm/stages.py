"""Tables written between the steps of a job, in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.session import run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` and read it back, so that later steps neither repeat it nor depend on its executors."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
