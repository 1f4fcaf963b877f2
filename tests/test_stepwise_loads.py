"""Loads in several steps must leave the same tables as one load."""

import os

import pytest
from builders import ms, response, responses, tick, ticks
from pyspark.sql import functions as F

from marketlake.plans import ingest, loads
from marketlake.streaming import jobs

COLUMNS = [*ingest.SERIES, "ts", "open", "close", "volume"]


def _land(spark, data_dir, root, rows):
    """Made-up candle responses beside the small instrument table."""
    spark.read.parquet(os.path.join(data_dir, "sf0.001", "instruments.parquet")).write.parquet(f"{root}/instruments.parquet")
    responses(spark, rows).write.parquet(f"{root}/candle_responses.parquet")


def _rows(df, columns=COLUMNS):
    return sorted(tuple(str(r[c]) for c in columns) for r in df.collect())


def bar(time, low=0.5, volume=1):
    return [ms(time), 1, 2, low, 1.5, volume]


GOOD = response(1, [bar("2024-02-01 00:00:00"), bar("2024-02-01 01:00:00")], fetched="2024-02-02 00:00:00")
BAD = response(2, [bar("2024-02-01 02:00:00", low=-1)], fetched="2024-02-03 00:00:00")
FIXED = response(3, [bar("2024-02-01 02:00:00")], fetched="2024-02-04 00:00:00")


@pytest.mark.parametrize("steps", [[[GOOD], [BAD]], [[GOOD, BAD], [FIXED]], [[FIXED], [BAD], [GOOD]]])
def test_silver_merged_in_steps_equals_one_run(spark, data_dir, lake_dir, steps):
    for i, step in enumerate(steps):
        _land(spark, data_dir, f"{lake_dir}/step{i}", step)
        stepwise = ingest.silver_candle_merge(spark, f"{lake_dir}/step{i}", f"{lake_dir}/stepwise")
    _land(spark, data_dir, f"{lake_dir}/all", [r for step in steps for r in step])
    whole = ingest.silver_candle_merge(spark, f"{lake_dir}/all", f"{lake_dir}/whole")
    assert _rows(stepwise) == _rows(whole)


def test_a_chunk_without_landed_rows_stays_pending_until_they_land(spark, data_dir, lake_dir):
    from test_backfill import LOG_SCHEMA, _attempt

    log = spark.createDataFrame([_attempt(1, "2024-02-01", "2024-02-02", "failed", "2024-03-01 00:00:00")], LOG_SCHEMA)
    for name, rows in (("before", []), ("after", [GOOD])):
        _land(spark, data_dir, f"{lake_dir}/{name}", rows)
        log.write.parquet(f"{lake_dir}/{name}/load_log.parquet")
        responses(spark, []).write.parquet(f"{lake_dir}/{name}/oi_responses.parquet")
    base = f"{lake_dir}/lake"
    assert loads.resumable_backfill(spark, f"{lake_dir}/before", base).count() == 1
    assert loads.resumable_backfill(spark, f"{lake_dir}/after", base).count() == 1
    assert loads.resumable_backfill(spark, f"{lake_dir}/after", base).count() == 0
    done = spark.read.parquet(f"{base}/loads/attempts").filter("status = 'completed'").collect()
    assert [(r["rows_read"], r["rows_written"]) for r in done] == [(2, 2)]


def test_trades_of_an_open_window_may_land_in_a_later_run(spark, lake_dir):
    t0 = ms("2024-02-01 10:00:00")
    root, path = f"{lake_dir}/landed", f"{lake_dir}/landed/trade_ticks.parquet"
    # Made-up trades of one minute, landed before two runs of the stream.
    ticks(spark, [tick(1, "a", t0)]).coalesce(1).write.mode("append").parquet(path)
    assert jobs.stream_trades_to_candles(spark, root, f"{lake_dir}/lake").first()["trades"] == 1
    ticks(spark, [tick(2, "b", t0 + 20_000)]).coalesce(1).write.mode("append").parquet(path)
    assert [r["trades"] for r in jobs.stream_trades_to_candles(spark, root, f"{lake_dir}/lake").collect()] == [2]


def test_a_second_metrics_file_of_a_month_keeps_earlier_days(spark, data_dir, lake_dir):
    source = spark.read.parquet(os.path.join(data_dir, "sf0.001", "asset_metrics.parquet"))
    for name, rest in (("one", "row_id % 2 = 0"), ("two", "row_id % 2 = 1"), ("all", "true")):
        source.filter(rest).write.parquet(f"{lake_dir}/{name}/asset_metrics.parquet")
    ingest.asset_metrics_load(spark, f"{lake_dir}/one", f"{lake_dir}/steps")
    steps = ingest.asset_metrics_load(spark, f"{lake_dir}/two", f"{lake_dir}/steps")
    whole = ingest.asset_metrics_load(spark, f"{lake_dir}/all", f"{lake_dir}/whole")
    columns = ["asset", "ts", "metric", "value"]
    assert _rows(steps, columns) == _rows(whole, columns)


def test_rejected_trades_do_not_grow_on_a_rerun(spark, lake_dir):
    # Made-up ticks with bad prices, one without an exchange.
    ticks(spark, [tick(1, "a", 1, price="NaN"), tick(2, "b", 2, price="-1")]).withColumn(
        "exchange", F.when(F.col("tick_id") == 1, F.col("exchange"))).write.parquet(f"{lake_dir}/in/trade_ticks.parquet")
    for _ in range(2):
        ingest.trade_ingest(spark, f"{lake_dir}/in", f"{lake_dir}/lake")
    assert spark.read.parquet(f"{lake_dir}/lake/rejects/trades").count() == 2
