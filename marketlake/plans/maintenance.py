"""Clearing stored market data for a fresh start."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.plans import stages
from marketlake.plans.ingest import BRONZE_PARTITIONS, BRONZE_SORT, SILVER_PARTITIONS
from marketlake.session import run_folder
from marketlake.sinks import lake

REPORT_KEY = ["layer", "data_type", "exchange", "canonical", "market_type", "timeframe"]


def _matches(exchange: str | None, canonical: str | None) -> Column:
    condition = F.lit(True)
    for column, value in (("exchange", exchange), ("canonical", canonical)):
        if value is not None:
            condition = condition & F.col(column).eqNullSafe(F.lit(value))
    return condition


def reset_stored_market_data(
    spark: SparkSession, root: str, lake_dir: str, exchange: str | None = "binance", canonical: str | None = "BTC",
) -> DataFrame:
    """Delete chosen assets from all layers and marks of a lake, and report the rows removed.

    A null parameter matches everything.  Only partitions that hold matching rows are
    rewritten.  Marks and the ledger of loaded files go first and bronze last: a reset that
    stops halfway never leaves marks that claim data which is gone, and the next load reads all
    landed files again.  A second run finds nothing and returns no rows.
    """
    base, matches = lake_dir.rstrip("/"), _matches(exchange, canonical)
    bronze_schema = lambda df: T.StructType([*[f for f in df.schema if f.name != "pos"], T.StructField("accepted", T.BooleanType())])
    day = T.StructField("day", T.DateType())
    silver_schema = lambda df: T.StructType([*df.schema, day])
    layers = [
        ("silver", "ohlcv", silver_schema(stages.silver_candles(spark, root)), SILVER_PARTITIONS, ["exchange", "canonical", "ts"]),
        ("silver", "open_interest", silver_schema(stages.silver_open_interest(spark, root)), SILVER_PARTITIONS, ["exchange", "canonical", "ts"]),
        ("bronze", "ohlcv", bronze_schema(stages.bronze_candles(spark, root)), BRONZE_PARTITIONS, BRONZE_SORT),
        ("bronze", "open_interest", bronze_schema(stages.bronze_open_interest(spark, root)), BRONZE_PARTITIONS, BRONZE_SORT),
    ]
    layers = [layer for layer in layers if lake.table_exists(spark, f"{base}/{layer[0]}/{layer[1]}")]

    def found(rows: DataFrame, layer: str, partitions: list[str], counted: Column) -> DataFrame:
        """Matching rows of each partition.  Those of refused days go as well, but were never part of the table."""
        by = [*REPORT_KEY, *[c for c in partitions if c not in REPORT_KEY]]
        return rows.filter(matches).withColumn("layer", F.lit(layer)).groupBy(*by).agg(F.count_if(counted).alias("rows_removed"))

    marks_path, every = f"{base}/marks/series", F.lit(True)
    parts = [spark.createDataFrame([], ", ".join(f"{c} string" for c in REPORT_KEY) + ", source string, day date, rows_removed long")]
    if lake.table_exists(spark, marks_path):
        parts.append(found(spark.read.parquet(marks_path), "marks", [], every))
    for layer, data_type, schema, partitions, _ in layers:
        rows = spark.read.schema(schema).parquet(f"{base}/{layer}/{data_type}").withColumn("data_type", F.lit(data_type))
        parts.append(found(rows, layer, partitions, F.col("accepted") if layer == "bronze" else every))
    # One look at each table gives both the report and the partitions to rewrite.
    folder = run_folder(spark, "reset")
    hits = lake.overwrite_table(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), f"{folder}/found")
    removed = hits.groupBy(*REPORT_KEY).agg(F.sum("rows_removed").alias("rows_removed")).filter("rows_removed > 0")
    report = lake.overwrite_table(removed, f"{folder}/report")

    for data_type in ("ohlcv", "open_interest"):
        ledger = f"{base}/loaded/{data_type}"
        if lake.table_exists(spark, ledger):
            lake.overwrite_table(spark.createDataFrame([], "path string"), ledger)
    for name in ("series", "silver_ohlcv", "silver_open_interest"):
        if lake.table_exists(spark, f"{base}/marks/{name}"):
            with lake.staging(spark) as staged:
                lake.overwrite_table(staged(spark.read.parquet(f"{base}/marks/{name}").filter(~matches)), f"{base}/marks/{name}")
    for layer, data_type, schema, partitions, sort in layers:
        touched = lake.partition_values(hits.filter((F.col("layer") == layer) & (F.col("data_type") == data_type)), partitions)
        lake.delete_rows(spark, f"{base}/{layer}/{data_type}", schema, matches, partitions, sort, touched)
    return report
