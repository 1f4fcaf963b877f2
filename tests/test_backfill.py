import glob
import os
from collections import defaultdict

from builders import UTC, ms, response, responses, ts
from pyspark.sql import types as T

from marketlake.plans import loads

CHUNK = ["source", "data_type", "exchange", "canonical", "market_type", "settlement_currency", "timeframe",
         "chunk_start", "chunk_end"]

LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()), T.StructField("run_id", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in CHUNK[:7]],
    T.StructField("chunk_start", T.TimestampType()), T.StructField("chunk_end", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("started_at", T.TimestampType()), T.StructField("updated_at", T.TimestampType()),
    T.StructField("rows_read", T.LongType()), T.StructField("rows_written", T.LongType()),
])


def _attempt(log_id, start, end, status, updated, error=None):
    return (log_id, "landed", "unified", "ohlcv", "binance", "BTC", "linear_perpetual", "USDT", "1h",
            ts(start), ts(end), status, error, ts(updated), ts(updated), None, None)


def _brute_pending(log_rows):
    """Chunks with no completed attempt: attempts, and status and error of the latest attempt."""
    by_chunk = defaultdict(list)
    for r in log_rows:
        by_chunk[tuple(r[c] for c in CHUNK)].append(r)
    out = {}
    for key, rows in by_chunk.items():
        if any(r["status"] == "completed" for r in rows):
            continue
        last = max(rows, key=lambda r: (r["updated_at"], r["log_id"]))
        out[key] = (len(rows), last["status"], last["error"])
    return out


def _rows_in(spark, folder):
    """Rows stored under a table folder; a folder without data files holds none."""
    if not glob.glob(f"{folder}/**/*.parquet", recursive=True):
        return 0
    return spark.read.parquet(folder).count()


def test_backfill_loads_pending_chunks_and_a_rerun_resumes_with_nothing_left(spark, data_dir, lake_dir):
    root = f"{lake_dir}/landed"
    spark.read.parquet(os.path.join(data_dir, "sf0.001", "instruments.parquet")).write.parquet(
        f"{root}/instruments.parquet")
    spark.createDataFrame([], responses(spark, []).schema).write.parquet(f"{root}/oi_responses.parquet")
    # Made-up attempts: day 1 failed then completed; day 2 failed twice (same update time,
    # the larger id is the latest); day 3 was rate limited once.
    log = [
        _attempt(1, "2024-02-01", "2024-02-02", "failed", "2024-03-01 00:00:00", "timeout"),
        _attempt(2, "2024-02-01", "2024-02-02", "completed", "2024-03-01 01:00:00"),
        _attempt(3, "2024-02-02", "2024-02-03", "failed", "2024-03-01 00:00:00", "first"),
        _attempt(4, "2024-02-02", "2024-02-03", "failed", "2024-03-01 00:00:00", "second"),
        _attempt(5, "2024-02-03", "2024-02-04", "rate_limited", "2024-03-01 00:00:00"),
    ]
    spark.createDataFrame(log, LOG_SCHEMA).write.parquet(f"{root}/load_log.parquet")
    # Made-up hourly bars over days 1-3, plus one bar exactly at the end of day 3 (outside every chunk).
    bars = [[ms(f"2024-02-0{d} {h:02d}:00:00"), 1, 2, 0.5, 1.5, 1] for d in (1, 2, 3) for h in (0, 12, 23)]
    bars.append([ms("2024-02-04 00:00:00"), 1, 2, 0.5, 1.5, 1])
    responses(spark, [response(1, bars)]).write.parquet(f"{root}/candle_responses.parquet")

    lake = f"{lake_dir}/lake"
    first = loads.resumable_backfill(spark, root, lake, run_id="first")
    got = {tuple(r[c] for c in CHUNK): (r["attempts"], r["last_status"], r["last_error"]) for r in first.collect()}
    log_rows = spark.createDataFrame(log, LOG_SCHEMA).collect()
    assert got == _brute_pending(log_rows)
    assert sorted(v for v in got.values()) == [(1, "rate_limited", None), (2, "failed", "second")]

    stored = spark.read.parquet(f"{lake}/bronze/ohlcv")
    assert sorted(r["ts"].replace(tzinfo=UTC).day for r in stored.collect()) == [2, 2, 2, 3, 3, 3]
    attempts = spark.read.parquet(f"{lake}/loads/attempts")
    assert sorted(r["rows_read"] for r in attempts.filter("run_id = 'first'").collect()) == [3, 3]

    second = loads.resumable_backfill(spark, root, lake, run_id="second")
    assert second.count() == 0
    assert _rows_in(spark, f"{lake}/bronze/ohlcv") == 6
    assert attempts.filter("run_id = 'second'").count() == 0
