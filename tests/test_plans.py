import os

from marketlake.plans import parsing, reads


def _plan(df):
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_dimensions_are_broadcast_and_scans_are_pruned(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    enriched = _plan(reads.enrich_with_dimensions(spark, root))
    assert "BroadcastHashJoin" in enriched or "BroadcastExchange" in enriched

    scan = reads.candles_in_range(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in scan
    raw = _plan(parsing.scan_raw_candles(spark, root))
    assert "PushedFilters: [" in raw and "EqualTo(exchange,binance)" in raw and "EqualTo(symbol,BTCUSDT)" in raw


def test_latest_rows_are_limited_before_the_shuffle(spark, data_dir):
    plan = _plan(reads.latest_candles(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_range_reads_prune_stored_day_partitions(spark, data_dir, lake_dir):
    from marketlake.plans import ingest

    stored = ingest.silver_candle_merge(spark, os.path.join(data_dir, "sf0.001"), lake_dir)
    rows = reads._series_range(stored, "binance", "BTC", "linear_perpetual", "USDT", "1h",
                               "2024-02-01 00:00:00", "2024-02-08 00:00:00")
    plan = _plan(rows)
    (partition_filters,) = [line for line in plan.splitlines() if "PartitionFilters: [" in line][:1]
    assert "day" in partition_filters and "timeframe" in partition_filters
