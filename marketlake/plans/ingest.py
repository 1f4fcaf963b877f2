"""Loading jobs: landed responses to bronze, bronze to silver, trades, metrics.

Each job takes the folder of landed tables (``root``) and an optional lake
folder; without one it writes into a new folder of this run under the
session's shared checkpoint folder.  Jobs return the written table read back
from storage, so downstream work starts from committed files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators import bronze as bronze_ops
from marketlake.operators import instruments, payloads, silver, trades
from marketlake.plans import stages
from marketlake.session import run_folder
from marketlake.sinks import lake
from marketlake.sources import tables

# Bronze folders: source, timeframe and UTC day; the series key and ts are sorted inside
# each file so Parquet min/max statistics prune series within a day.
BRONZE_PARTITIONS = ["source", "timeframe", "day"]
# The finer per-series layout (one folder per source, exchange, market type, asset,
# timeframe and day), available for small universes.
SERIES_DAY_PARTITIONS = ["source", "exchange", "market_type", "canonical", "timeframe", "day"]
BRONZE_SORT = ["exchange", "market_type", "canonical", "settlement_currency", "ts"]
BRONZE_KEY = ["source", "exchange", "canonical", "market_type", "settlement_currency", "timeframe", "ts"]
SILVER_PARTITIONS = ["timeframe", "day"]
SERIES = ["exchange", "canonical", "market_type", "settlement_currency", "timeframe"]

BRONZE_CANDLE_COLUMNS = [*BRONZE_KEY, "open", "high", "low", "close", "volume", "response_id"]
BRONZE_OI_COLUMNS = [
    *BRONZE_KEY, "open_interest", "open_interest_value", "long_oi", "short_oi", "long_short_ratio", "response_id",
]


def _lake(spark: SparkSession, lake_dir: str | None, job: str) -> str:
    return lake_dir.rstrip("/") if lake_dir else run_folder(spark, job)


def _stage_points(spark: SparkSession, points: DataFrame, folder: str) -> DataFrame:
    """Write parsed points once; bronze rows and rejects both read the staged copy."""
    points.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def rejected_responses(responses: DataFrame, data_type: str) -> DataFrame:
    """Responses that cannot be parsed, with the raw response columns."""
    return (
        payloads.with_document(responses)
        .filter(F.col("response_reason").isNotNull())
        .select(
            F.lit(data_type).alias("data_type"), *payloads.RESPONSE_COLUMNS, "payload",
            F.lit(None).cast("int").alias("pos"), F.col("response_reason").alias("reason"),
        )
    )


def rejected_points(points: DataFrame, data_type: str) -> DataFrame:
    cols = [c for c in payloads.RESPONSE_COLUMNS if c != "timeframe"]
    return points.filter(F.col("reason").isNotNull()).select(
        F.lit(data_type).alias("data_type"), *cols, F.col("raw_timeframe").alias("timeframe"),
        F.lit(None).cast("string").alias("payload"), "pos", "reason",
    )


def _unread(landed: DataFrame, ledger: str) -> tuple[DataFrame, list[str]]:
    """Landed rows of files that the ledger doesn't list, and those files.

    A landed file never changes once it is written, so its path is enough.
    """
    # Spark lists local files with an empty host, but leaves it out of a row's own path.
    spark, files = landed.sparkSession, [path.replace(":///", ":/", 1) for path in landed.inputFiles()]
    if not lake.table_exists(spark, ledger):
        return landed, files
    read = {row["path"] for row in spark.read.schema("path string").parquet(ledger).toLocalIterator()}
    new = [path for path in files if path not in read]
    return landed.filter(F.col("_metadata.file_path").isin(new)), new


def _load_bronze(spark, root, lake_dir, job, data_type, landed, to_points, deduplicate, bad, columns):
    """Load landed files that weren't loaded before, and return the bronze table."""
    base = _lake(spark, lake_dir, job)
    ledger = f"{base}/loaded/{data_type}"
    unread, files = _unread(landed, ledger)
    responses = instruments.fill_response_settlement(unread, stages.listings(spark, root))
    if not files:
        rows = deduplicate(to_points(responses)).select(*columns, "fetched_at", "symbol", "day")
        return stored_bronze(rows, base, data_type)
    table, _ = _merge_points(spark, responses, base, job, data_type, to_points, deduplicate, bad, columns)
    # Written last, so that a load that stopped halfway is repeated.
    spark.createDataFrame([(path,) for path in files], "path string").coalesce(1).write.mode("append").parquet(ledger)
    return table


def _merge_points(spark, responses, base, job, data_type, to_points, deduplicate, bad, columns):
    """Stage the parsed points, merge their bronze rows, and return (table, points)."""
    points = _stage_points(spark, to_points(responses), f"{run_folder(spark, job + '-points')}")
    table = merge_bronze(spark, deduplicate(points).select(*columns, "fetched_at", "symbol", "day"), base, data_type, bad)
    rejects = rejected_responses(responses, data_type).unionByName(rejected_points(points, data_type))
    lake.append_new_keys(spark, rejects, f"{base}/rejects/{data_type}", ["source", "response_id", "pos"], ["source"])
    return table, points


def stored_bronze(rows: DataFrame, base: str, data_type: str) -> DataFrame:
    """Accepted rows of a stored bronze table with the columns of ``rows``."""
    schema = T.StructType([*rows.schema, T.StructField("accepted", T.BooleanType())])
    return rows.sparkSession.read.schema(schema).parquet(f"{base}/bronze/{data_type}").filter("accepted").drop("accepted")


CHANGE_SCHEMA = "timeframe string, day date"


def merge_bronze(spark: SparkSession, rows: DataFrame, base: str, data_type: str, bad: Column) -> DataFrame:
    """Merge de-duplicated rows into a bronze table and return the rows of its accepted days.

    Rows of refused days are stored too, marked in ``accepted``, and each touched day is
    judged anew over all its rows.  A later correction thus brings back the whole day, a
    later bad bar takes the whole day out, and loads in steps equal one load.  The days of an
    existing table are listed as changed before they are rewritten, for silver to follow.
    """
    def announce(partitions: list[Row]) -> None:
        days = {(partition["timeframe"], partition["day"]) for partition in partitions}
        spark.createDataFrame(list(days), CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/changes/{data_type}")

    table = lake.merge_into(
        spark,
        rows.withColumn("accepted", F.lit(None).cast("boolean")),
        f"{base}/bronze/{data_type}",
        key_cols=BRONZE_KEY,
        partition_cols=BRONZE_PARTITIONS,
        order=F.struct("fetched_at", "response_id"),
        sort_cols=BRONZE_SORT,
        unique_batch=True,
        finish=lambda merged: bronze_ops.with_verdict(merged, bad),
        announce=announce,
    )
    return table.filter("accepted").drop("accepted")


def load_bronze_candles(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """The stored bronze candle table after loading every landed file that is new to it."""
    return _load_bronze(
        spark, root, lake_dir, "bronze_candle_load", "ohlcv", tables.candle_responses(spark, root),
        payloads.candle_points, bronze_ops.deduplicated_candles, bronze_ops.candle_bad_bar(), BRONZE_CANDLE_COLUMNS,
    )


def load_bronze_open_interest(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    return _load_bronze(
        spark, root, lake_dir, "bronze_open_interest_load", "open_interest", tables.oi_responses(spark, root),
        payloads.oi_points, bronze_ops.deduplicated_open_interest, bronze_ops.oi_bad_point(), BRONZE_OI_COLUMNS,
    )


def bronze_candle_load(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Parse every landed candle response into bronze rows, per source.

    Points lacking a time, price or volume, with a non-numeric value, or
    outside 2010..2100 go to the rejects table with a reason; repeats keep the
    latest fetch; a (source, series, UTC day) with a bad bar is dropped whole.
    The table is Hive-partitioned by source, timeframe and UTC day (series
    sorted inside files), and only touched days are rewritten.
    """
    return load_bronze_candles(spark, root, lake_dir).select(*BRONZE_CANDLE_COLUMNS)


def bronze_open_interest_load(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Parse every landed open-interest response (five venue dialects, two
    aggregator shapes) into bronze rows, gated by series-day."""
    return load_bronze_open_interest(spark, root, lake_dir).select(*BRONZE_OI_COLUMNS)


def bronze_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per (source, series, UTC day): bars, bad bars, and whether the day enters bronze."""
    rows = stages.deduplicated_candles(spark, root)
    report = bronze_ops.gate_report(rows, bronze_ops.candle_bad_bar())
    return report.select(
        "source", *SERIES, "day", "bars", "bad_bars", "accepted",
    )


def bronze_write_daily(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Write bronze candles as one file set per source, series and UTC day.

    This is the per-series folder layout (source, exchange, market type, asset,
    timeframe, day).  Only days present in the batch are overwritten; rows
    without a valid time never reach a partition.  Returns rows written per
    partition, counted in the staged batch: listing and opening the many small
    files again would take longer than counting their rows.
    """
    base = _lake(spark, lake_dir, "bronze_write_daily")
    rows = stages.bronze_candles(spark, root).filter(F.col("ts").isNotNull())
    with lake.staging(spark) as staged:
        batch = staged(rows.select(*BRONZE_CANDLE_COLUMNS, "fetched_at", "symbol", "day"))
        lake.write_partitioned(batch, f"{base}/bronze/ohlcv", SERIES_DAY_PARTITIONS, ["settlement_currency", "ts"])
        # An empty text and a null share a folder.
        folder = [F.nullif(F.col(c), F.lit("")).alias(c) for c in SERIES_DAY_PARTITIONS if c != "day"]
        written = batch.groupBy(*folder, "day").agg(F.count("*").alias("rows"))
        return lake.overwrite_table(written, f"{base}/reports/written_days")


def purge_slice(
    spark: SparkSession,
    root: str,
    source: str | None = "unified",
    exchange: str | None = "binance",
    canonical: str | None = "BTC",
) -> DataFrame:
    """Delete the bronze candle rows of a slice and report rows removed per partition.

    A null parameter matches everything; a row with a null in a tested column
    is kept.  The bronze table is built by this run; touched partitions that
    keep rows are rewritten, emptied ones removed, all others left untouched.
    """
    base = run_folder(spark, "purge_slice")
    table = load_bronze_candles(spark, root, base)
    tests = {"source": source, "exchange": exchange, "canonical": canonical}
    hit = F.lit(True)
    for col, value in tests.items():
        if value is not None:
            hit = hit & F.coalesce(F.col(col) == value, F.lit(False))
    path = f"{base}/bronze/ohlcv"
    # Rows of refused days are stored as well and go with the slice, but aren't bronze rows to report.
    stored = spark.read.schema(T.StructType([*table.schema, T.StructField("accepted", T.BooleanType())])).parquet(path)
    flagged = stored.withColumn("_hit", hit)
    report = (
        flagged.filter("_hit and accepted")
        .groupBy("source", "exchange", "canonical", "timeframe", "day")
        .agg(F.count("*").alias("rows_removed"))
    )
    report = lake.overwrite_table(report, f"{base}/reports/purge")
    by_partition = flagged.groupBy(*BRONZE_PARTITIONS).agg(
        F.count_if("_hit").alias("hit"), F.count("*").alias("total")
    ).filter("hit > 0")
    keep = flagged.filter(~F.col("_hit")).join(by_partition.filter("hit < total").select(*BRONZE_PARTITIONS),
                                              BRONZE_PARTITIONS, "left_semi").drop("_hit")
    stage = run_folder(spark, "purge_keep")
    keep.write.mode("overwrite").parquet(stage)
    kept = spark.read.parquet(stage)
    emptied = [r.asDict() for r in by_partition.filter("hit = total").select(*BRONZE_PARTITIONS).toLocalIterator()]
    if kept.take(1):
        lake.write_partitioned(kept, path, BRONZE_PARTITIONS, BRONZE_SORT)
    lake.delete_partitions(spark, path, emptied)
    return report


def _oversized(points: DataFrame) -> DataFrame:
    """Give complete candle points with a value beyond DECIMAL(20,8) the reason ``bad_number``."""
    fits = F.lit(True)
    for measure in bronze_ops.CANDLE_MEASURES:
        fits = fits & F.col(measure).try_cast("decimal(20,8)").isNotNull()
    return points.withColumn("reason", F.coalesce("reason", F.when(~fits, F.lit("bad_number"))))


def payload_rejects(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Every landed response or point that fails to normalise, with its reason.

    Responses: ``http_status``, ``empty_payload``, ``bad_json`` (pos null).
    Points: ``missing_time``, ``bad_time``, ``missing_field``, ``bad_number``.
    The rows, with the raw response columns, are written to a rejects table.
    """
    base = _lake(spark, lake_dir, "payload_rejects")
    c = stages.candle_responses(spark, root)
    o = stages.oi_responses(spark, root)
    rejects = (
        rejected_responses(c, "ohlcv")
        .unionByName(rejected_points(_oversized(payloads.candle_points(c)), "ohlcv"))
        .unionByName(rejected_responses(o, "open_interest"))
        .unionByName(rejected_points(payloads.oi_points(o), "open_interest"))
    )
    stored = lake.overwrite_table(rejects, f"{base}/rejects/payloads", ["data_type"])
    return stored.select("data_type", "response_id", "pos", "reason")


SILVER_CANDLE_COLUMNS = [*SERIES, "ts", "open", "high", "low", "close", "volume", "volume_unit", "data_source"]
SILVER_OI_COLUMNS = [
    *SERIES, "ts", "open_interest", "open_interest_value", "long_oi_usd", "short_oi_usd", "long_short_ratio",
    "data_source",
]


def _series_marks(table: DataFrame) -> DataFrame:
    return table.groupBy(*SERIES).agg(
        F.min("ts").alias("earliest_ts"), F.max("ts").alias("latest_ts"), F.count("*").alias("rows")
    )


def _merge_silver(bronze_rows: DataFrame, base: str, data_type: str, valid: Column, errors: Column,
                  to_silver: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring the silver table under ``base`` up to date with accepted bronze rows and return it.

    The first merge builds the table.  Later ones rebuild only the days that bronze lists as
    changed, from all their rows: a bar whose day was refused since then leaves silver, or gives
    way to another source's bar.  Rows failing the record rules go to rejects with their
    errors; marks per series are rewritten after the merge commits.
    """
    spark = bronze_rows.sparkSession
    path, marks, feed = f"{base}/silver/{data_type}", f"{base}/marks/silver_{data_type}", f"{base}/changes/{data_type}"
    rejects_path = f"{base}/rejects/silver_{data_type}"
    sort = ["exchange", "canonical", "ts"]
    shaped = lambda rows: to_silver(rows).withColumn("day", F.to_date("ts"))
    refused = lambda rows: rows.filter(~valid).withColumn("errors", errors)
    announced = lake.table_exists(spark, feed)
    # Marks exist once a merge is complete; a first one that stopped halfway starts again.
    if not lake.table_exists(spark, marks):
        lake.overwrite_table(refused(bronze_rows), rejects_path)
        table = lake.replace_table(shaped(bronze_rows), path, SILVER_PARTITIONS, sort)
    else:
        schema = shaped(bronze_rows).schema
        days = spark.read.schema(CHANGE_SCHEMA).parquet(feed).distinct().collect() if announced else []
        table = spark.read.schema(schema).parquet(path)
        if not days:
            return table
        changed = lake.within(bronze_rows, days, SILVER_PARTITIONS)
        lake.replace_partitions(shaped(changed), path, SILVER_PARTITIONS, sort, days)
        lake.delete_and_add(rejects_path, refused(changed), days, SILVER_PARTITIONS)
        table = spark.read.schema(schema).parquet(path)
    lake.overwrite_table(_series_marks(table), marks)
    if announced:
        lake.overwrite_table(spark.createDataFrame([], CHANGE_SCHEMA), feed)
    return table


def merge_silver_candles(spark: SparkSession, bronze_rows: DataFrame, base: str) -> DataFrame:
    """The silver candle table under ``base``, up to date with bronze."""
    return _merge_silver(
        bronze_rows, base, "ohlcv", silver.candle_record_valid(), silver.candle_record_errors(), silver.silver_candles)


def merge_silver_open_interest(spark: SparkSession, bronze_rows: DataFrame, base: str) -> DataFrame:
    """The silver open-interest table under ``base``, up to date with bronze."""
    return _merge_silver(
        bronze_rows, base, "open_interest", silver.oi_record_valid(), silver.oi_record_errors(), silver.silver_open_interest)


def silver_candle_merge(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """The keyed silver candle table: one validated bar per series and time.

    Built from bronze rows of all sources: the latest fetch wins, then the
    source order unified, aggregator, vendor; measures in DECIMAL(20,8).
    Re-running or merging later batches converges to the one-run table.
    """
    base = _lake(spark, lake_dir, "silver_candle_merge")
    bronze_rows = load_bronze_candles(spark, root, base)
    return merge_silver_candles(spark, bronze_rows, base).select(*SILVER_CANDLE_COLUMNS)


def silver_open_interest_merge(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """The keyed silver open-interest table: one validated value per series and time."""
    base = _lake(spark, lake_dir, "silver_open_interest_merge")
    bronze_rows = load_bronze_open_interest(spark, root, base)
    return merge_silver_open_interest(spark, bronze_rows, base).select(*SILVER_OI_COLUMNS)


def insert_ignore_candles(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Silver candles where a stored bar is never replaced.

    Per key the first fetched version wins (ties: smaller response id, then
    source order); later versions of stored keys are not appended.
    """
    base = _lake(spark, lake_dir, "insert_ignore_candles")
    rows = silver.silver_candles(stages.bronze_candles(spark, root), earliest=True).withColumn("day", F.to_date("ts"))
    table = lake.append_new_keys(spark, rows, f"{base}/silver/ohlcv_first", silver.KEY, SILVER_PARTITIONS)
    return table.select(*SERIES, "ts", "open", "high", "low", "close", "volume", "data_source")


TRADE_COLUMNS = ["exchange", "symbol", "trade_id", "ts", "price", "quantity", "quote_amount", "side", "tick_id"]


def store_trades(spark: SparkSession, ticks: DataFrame, base: str, counts: Observation | None = None) -> DataFrame:
    """Append clean trades by UTC day, skipping stored keys; rejects kept with errors.

    ``counts`` takes the numbers of ticks that ``rejected_ticks`` describes.
    """
    with lake.staging(spark) as staged:
        # Counted in a write without a shuffle, where a repeated task doesn't count its ticks twice.
        rejects = staged(trades.rejected_ticks(ticks, counts))
        lake.append_new_keys(spark, rejects, f"{base}/rejects/trades", ["exchange", "tick_id"], ["exchange"])
    clean = trades.clean_trades(ticks).withColumn("day", F.to_date("ts"))
    return lake.append_new_keys(spark, clean, f"{base}/trades", trades.TRADE_KEY, ["day"])


def trade_ingest(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Normalise and validate landed trades, drop replays, append to the trade table.

    ``side`` is trimmed and lower-cased and must be buy or sell; price and
    amount must be positive decimals; times in seconds or ms must lie in
    2010..2100.  A replay keeps the earliest landing.  Re-running adds nothing.
    """
    base = _lake(spark, lake_dir, "trade_ingest")
    return store_trades(spark, tables.trade_ticks(spark, root), base).select(*TRADE_COLUMNS)


FUNNEL_COLUMNS = ["data_type", "source", "processed", "normalized", "valid", "stored"]


def _point_funnel(points: DataFrame, valid: Column, data_type: str) -> DataFrame:
    """Points found, complete and passing the record rules, per source."""
    normalized = F.col("reason").isNull()
    return points.groupBy("source").agg(
        F.count("*").alias("processed"),
        F.count_if(normalized).alias("normalized"),
        F.count_if(normalized & valid).alias("valid"),
    ).withColumn("data_type", F.lit(data_type))


def _stored_counts(table: DataFrame, data_type: str) -> DataFrame:
    return table.groupBy(F.col("data_source").alias("source")).agg(F.count("*").alias("stored")).withColumn(
        "data_type", F.lit(data_type)
    )


def transform_and_store(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Normalise, validate and store candles, open interest and trades in one run.

    Candles and open interest go through bronze into the keyed silver tables
    by merge; trades are appended without replays.  Invalid rows are dropped
    from the tables and kept in the rejects folders.  Returns the row funnel
    per data type and source: ``processed`` points in parseable payloads (for
    trades, ticks), ``normalized`` complete typed records, ``valid`` records
    passing the record rules, and ``stored`` rows that won their key in the
    stored table.  Each count is at most the one before it.
    """
    base = _lake(spark, lake_dir, "transform_and_store")
    candle_bronze, candle_points = _merge_points(
        spark, stages.candle_responses(spark, root), base, "transform_and_store", "ohlcv",
        payloads.candle_points, bronze_ops.deduplicated_candles, bronze_ops.candle_bad_bar(), BRONZE_CANDLE_COLUMNS,
    )
    candle_silver = merge_silver_candles(spark, candle_bronze, base)
    oi_bronze, oi_points = _merge_points(
        spark, stages.oi_responses(spark, root), base, "transform_and_store", "open_interest",
        payloads.oi_points, bronze_ops.deduplicated_open_interest, bronze_ops.oi_bad_point(), BRONZE_OI_COLUMNS,
    )
    oi_silver = merge_silver_open_interest(spark, oi_bronze, base)
    ticks = tables.trade_ticks(spark, root)
    counts = Observation("ticks")
    stored_trades = store_trades(spark, ticks, base, counts)
    found = counts.get
    trade_funnel = spark.createDataFrame(
        [("unified", found["processed"], found["normalized"], found["valid"], "trades")],
        "source string, processed long, normalized long, valid long, data_type string",
    )
    trade_stored = stored_trades.agg(F.count("*").alias("stored")).withColumns(
        {"source": F.lit("unified"), "data_type": F.lit("trades")}
    )

    funnel = (
        _point_funnel(candle_points, silver.candle_record_valid(), "ohlcv")
        .unionByName(_point_funnel(oi_points, silver.oi_record_valid(), "open_interest"))
        .unionByName(trade_funnel)
    )
    stored = (
        _stored_counts(candle_silver, "ohlcv")
        .unionByName(_stored_counts(oi_silver, "open_interest"))
        .unionByName(trade_stored)
    )
    return (
        funnel.join(stored, ["data_type", "source"], "left")
        .withColumn("stored", F.coalesce(F.col("stored"), F.lit(0)).cast("bigint"))
        .select(*FUNNEL_COLUMNS)
    )


def dimension_upsert(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Merge listings into the instrument dimension, one row per natural key.

    Values from the latest ``updated_at`` (ties: larger id), the key's first
    ``created_at``, ``asset_class`` trimmed and lower-cased.  Re-running with
    the same input leaves the table unchanged.
    """
    base = _lake(spark, lake_dir, "dimension_upsert")
    path = f"{base}/dimensions/instruments"
    current = instruments.current_listings(tables.instruments(spark, root))
    if lake.table_exists(spark, path):
        stored = spark.read.schema(current.schema).parquet(path)
        both = stored.unionByName(current)
        created = both.groupBy(*instruments.NATURAL_KEY).agg(F.min("created_at").alias("first_created"))
        current = (
            lake.keep_one_per_key(both, instruments.NATURAL_KEY, F.struct("updated_at", "instrument_id"))
            .join(created, instruments.NATURAL_KEY)
            .withColumn("created_at", F.col("first_created"))
            .drop("first_created")
            .select(*current.columns)
        )
    stage = run_folder(spark, "dimension_stage")
    current.write.mode("overwrite").parquet(stage)
    table = lake.overwrite_table(spark.read.parquet(stage), path)
    return table.select(*instruments.DIMENSION_COLUMNS)


METRIC_COLUMNS = ["PriceUSD", "ReferenceRateUSD", "CapMrktCurUSD", "AdrActCnt", "TxCnt", "SplyCur", "HashRate"]


def long_metrics(metrics: DataFrame) -> DataFrame:
    """Wide vendor metric rows to (asset, ts, metric, value, row_id), values non-null."""
    from marketlake.functions.time import parse_time_text

    present = [c for c in METRIC_COLUMNS if c in metrics.columns]
    shaped = metrics.select(
        F.upper(F.trim("asset")).alias("asset"), parse_time_text(F.col("time")).alias("ts"), "row_id",
        *[F.col(c).cast("double").alias(c) for c in present],
    )
    return shaped.unpivot(["asset", "ts", "row_id"], present, "metric", "value").filter(F.col("value").isNotNull())


def asset_metrics_load(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Load vendor asset metrics into a long typed table without repeats.

    Times in epoch seconds or ISO (zone converted to UTC); unparseable times
    drop the row; for a repeated (asset, ts, metric) the larger row id wins.
    Merged into a table partitioned by asset and month, so a later file of the
    same month adds to it.
    """
    base = _lake(spark, lake_dir, "asset_metrics_load")
    rows = long_metrics(tables.asset_metrics(spark, root)).filter(F.col("ts").isNotNull())
    table = lake.merge_into(
        spark, rows.withColumn("month", F.date_format("ts", "yyyy-MM")), f"{base}/metrics/asset_metrics",
        key_cols=["asset", "ts", "metric"], partition_cols=["asset", "month"], order=F.col("row_id"),
        sort_cols=["ts", "metric"])
    return table.select("asset", "ts", "metric", "value")


# Reference SQL (DuckDB) over the landed ``trade_ticks`` table, used to check ``trade_ingest``.
TRADE_INGEST_SQL = """
WITH typed AS (
    SELECT tick_id, exchange, symbol, trade_id, ingest_ts, cost,
           lower(trim(side)) AS side,
           TRY_CAST(trim(price) AS DECIMAL(20, 8)) AS price,
           TRY_CAST(trim(amount) AS DECIMAL(20, 8)) AS quantity,
           CASE WHEN ts_ms <= 10000000000 THEN ts_ms * 1000 ELSE ts_ms END AS ms
    FROM trade_ticks
), valid AS (
    SELECT * FROM typed
    WHERE price > 0 AND quantity > 0 AND side IN ('buy', 'sell')
      AND ms BETWEEN 1262304000000 AND 4102444800000
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY exchange, symbol, trade_id ORDER BY ingest_ts, tick_id) AS rn FROM valid
)
SELECT exchange, symbol, trade_id, make_timestamptz(ms * 1000) AS ts, price, quantity,
       coalesce(TRY_CAST(cost AS DECIMAL(20, 2)), round(price * quantity, 2)::DECIMAL(20, 2)) AS quote_amount,
       side, tick_id
FROM ranked WHERE rn = 1
"""

# Reference SQL (DuckDB) for ``asset_metrics_load``: long metric rows, for a repeated
# (asset, ts, metric) the non-null value of the larger row id.
ASSET_METRICS_LOAD_SQL = """
WITH parsed AS (
    SELECT upper(trim(asset)) AS asset, row_id,
           CASE WHEN regexp_full_match(trim(time), '[0-9]+')
                THEN CASE WHEN trim(time)::DOUBLE > 1e10 THEN make_timestamptz((trim(time)::DOUBLE * 1000)::BIGINT)
                          ELSE make_timestamptz((trim(time)::DOUBLE * 1000000)::BIGINT) END
                ELSE try_cast(trim(time) AS TIMESTAMPTZ) END AS ts,
           PriceUSD, ReferenceRateUSD, CapMrktCurUSD, AdrActCnt, TxCnt, SplyCur, HashRate
    FROM asset_metrics
), long AS (
    UNPIVOT parsed ON PriceUSD, ReferenceRateUSD, CapMrktCurUSD, AdrActCnt, TxCnt, SplyCur, HashRate
    INTO NAME metric VALUE value
)
SELECT asset, ts, metric, arg_max(value, row_id)::DOUBLE AS value
FROM long WHERE value IS NOT NULL AND ts IS NOT NULL
GROUP BY asset, ts, metric
"""
