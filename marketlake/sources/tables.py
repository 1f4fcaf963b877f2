"""Readers for the landed tables.

Each landed table is one Parquet dataset named after the table under a root
folder.  Readers select only the columns a job needs so that the scan prunes
columns; filters applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import use_utc

LANDED_TABLES = (
    "venues",
    "instruments",
    "candle_responses",
    "oi_responses",
    "trade_ticks",
    "asset_metrics",
    "load_log",
    "source_marks",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; session time zone is pinned to UTC first."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


def candle_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "candle_responses")


def oi_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "oi_responses")


def instruments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instruments")


def venues(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "venues")


def trade_ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_ticks")


def asset_metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "asset_metrics")


def load_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_log")


def source_marks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_marks")
