"""Small landed tables built in tests; every row is made up for the test."""

import datetime as dt
import json

from pyspark.sql import types as T

UTC = dt.timezone.utc

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("canonical", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("market_type", T.StringType()),
    T.StructField("settlement_currency", T.StringType()),
    T.StructField("timeframe", T.StringType()),
    T.StructField("range_start", T.TimestampType()),
    T.StructField("range_end", T.TimestampType()),
    T.StructField("requested_limit", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

TICK_SCHEMA = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("taker_or_maker", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def response(rid, payload, source="unified", exchange="binance", canonical="BTC", symbol="BTCUSDT",
             market_type="linear_perpetual", settlement="USDT", timeframe="1h", status=200,
             fetched="2024-02-02 00:00:00", limit=1000):
    text = payload if isinstance(payload, str) or payload is None else json.dumps(payload)
    return (rid, source, exchange, canonical, symbol, market_type, settlement, timeframe,
            ts("2024-02-01 00:00:00"), ts("2024-02-02 00:00:00"), limit, status, ts(fetched), text)


def responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def tick(tid, trade_id, ts_ms, side="buy", price="100.5", amount="2", exchange="binance", symbol="BTC/USDT:USDT",
         cost=None, ingest="2024-02-01 00:00:00"):
    return (tid, exchange, symbol, trade_id, ts_ms, side, price, amount, cost, "taker", ts(ingest))


def ticks(spark, rows):
    return spark.createDataFrame(rows, TICK_SCHEMA)


def ms(text: str) -> int:
    return int(ts(text).timestamp() * 1000)
