"""Lazy builders for the shared stages every job starts from.

Each builder returns a DataFrame plan over the landed tables under ``root``;
nothing is computed until a job writes or returns it, so Catalyst optimises
each job end to end (column pruning reaches the Parquet scans).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlake.operators import bronze, instruments, payloads, silver, trades
from marketlake.sources import tables


def listings(spark: SparkSession, root: str) -> DataFrame:
    """Current instrument listings, one per natural key."""
    return instruments.current_listings(tables.instruments(spark, root))


def candle_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed candle responses with settlement filled."""
    return instruments.fill_response_settlement(tables.candle_responses(spark, root), listings(spark, root))


def oi_responses(spark: SparkSession, root: str) -> DataFrame:
    return instruments.fill_response_settlement(tables.oi_responses(spark, root), listings(spark, root))


def candle_points(spark: SparkSession, root: str) -> DataFrame:
    return payloads.candle_points(candle_responses(spark, root))


def oi_points(spark: SparkSession, root: str) -> DataFrame:
    return payloads.oi_points(oi_responses(spark, root))


def deduplicated_candles(spark: SparkSession, root: str) -> DataFrame:
    return bronze.deduplicated_candles(candle_points(spark, root))


def _accepted(derived: DataFrame, path: str) -> DataFrame:
    """Accepted rows of the bronze table at ``path``, which keeps no payload positions."""
    columns = [field for field in derived.schema if field.name != "pos"]
    schema = T.StructType([*columns, T.StructField("accepted", T.BooleanType())])
    return derived.sparkSession.read.schema(schema).parquet(path).filter("accepted").drop("accepted")


def bronze_candles(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Bronze candles as stored in a lake folder, or derived from the landed responses."""
    derived = bronze.bronze_candles(candle_points(spark, root))
    return derived if lake_dir is None else _accepted(derived, f"{lake_dir.rstrip('/')}/bronze/ohlcv")


def bronze_open_interest(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Bronze open interest as stored in a lake folder, or derived from the landed responses."""
    derived = bronze.bronze_open_interest(oi_points(spark, root))
    return derived if lake_dir is None else _accepted(derived, f"{lake_dir.rstrip('/')}/bronze/open_interest")


def _stored(derived: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, which has the columns of ``derived`` and the partition column ``day``."""
    schema = T.StructType([*derived.schema, T.StructField("day", T.DateType())])
    return derived.sparkSession.read.schema(schema).parquet(path)


def silver_candles(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Silver candles as stored in a lake folder, or derived from the landed responses."""
    derived = silver.silver_candles(bronze_candles(spark, root))
    return derived if lake_dir is None else _stored(derived, f"{lake_dir.rstrip('/')}/silver/ohlcv")


def silver_open_interest(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Silver open interest as stored in a lake folder, or derived from the landed responses."""
    derived = silver.silver_open_interest(bronze_open_interest(spark, root))
    return derived if lake_dir is None else _stored(derived, f"{lake_dir.rstrip('/')}/silver/open_interest")


def clean_trades(spark: SparkSession, root: str) -> DataFrame:
    return trades.clean_trades(tables.trade_ticks(spark, root))
