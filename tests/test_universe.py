import datetime as dt

from pyspark.sql import functions as F

from marketlake.operators import instruments
from marketlake.plans import audits


def _symbols(spark, rows, fn):
    df = spark.createDataFrame(rows, "canonical string, exchange string, market_type string, settlement string")
    return [r[0] for r in df.select(fn(F.col("canonical"), F.col("exchange"), F.col("market_type"),
                                       F.col("settlement"))).collect()]


def test_aggregator_symbol_rules(spark):
    rows = [
        ("btc", "binance", "linear_perpetual", "BUSD"), ("BTC", "bybit", "linear_perpetual", "BUSD"),
        ("BTC", "gateio", "inverse_perpetual", "BTC"), ("BTC", "deribit", "inverse_perpetual", "BTC"),
        ("BTC", "deribit", "linear_perpetual", "USDT"), ("BTC", "binance", "spot", "USDT"),
        ("ETH", "huobi", "linear_perpetual", "USDC"), ("ETH", "okx", "inverse_perpetual", "ETH"),
    ]
    assert _symbols(spark, rows, instruments.aggregator_symbol) == [
        "BTCBUSD_PERP.A", "BTCUSDT.6", "BTC_USD.Y", "BTC-USD.2", None, None, "ETHUSDC_PERP.4", "ETHUSD.3",
    ]


def test_native_symbol_rules(spark):
    rows = [
        ("BTC", "binance", "spot", None), ("BTC", "binance", "linear_perpetual", "USDC"),
        ("BTC", "bybit", "linear_perpetual", "USDC"), ("BTC", "bybit", "inverse_perpetual", "BTC"),
        ("BTC", "huobi", "spot", "USDT"), ("BTC", "okx", "linear_perpetual", None),
        ("BTC", "okx", "inverse_perpetual", "BTC"), ("ETH", "kraken", "spot", "USD"),
        ("ETH", "kraken", "linear_perpetual", "USD"), ("ETH", "other", "inverse_perpetual", "ETH"),
    ]
    assert _symbols(spark, rows, instruments.native_symbol) == [
        "BTCUSDT", "BTCUSDC", "BTCUSDT", "BTCUSD", "btcusdt", "BTC-USDT-SWAP", "BTC-USD-SWAP",
        "XETHZUSD", "PF_XETHUSD", "ETHUSD",
    ]


def test_eleven_default_contracts(spark):
    out = instruments.expand_contracts(spark.createDataFrame([("SOL",)], "canonical string")).collect()
    assert len(out) == 11
    assert {r["settlement_currency"] for r in out if r["market_type"] == "inverse_perpetual"} == {"SOL"}


def test_current_listing_keeps_first_creation(spark):
    def t(day):
        return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)

    rows = [
        (1, "BTC", "Crypto ", "binance", "linear_perpetual", None, "USDT", "BTCUSDT", {}, 0, 0.1, 0.01, True, True, t(1), t(1)),
        (9, "BTC", "crypto", "binance", "linear_perpetual", "USDT", "USDT", "BTCUSDT", {}, 0, 0.1, 0.02, False, True, t(5), t(9)),
    ]
    schema = ("instrument_id long, canonical string, asset_class string, exchange string, market_type string, "
              "settlement_currency string, quote_currency string, native_symbol string, "
              "endpoint_symbols map<string,string>, listing_pos int, min_lot_size double, tick_size double, "
              "is_active boolean, is_major boolean, created_at timestamp, updated_at timestamp")
    out = instruments.current_listings(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 1
    row = out[0]
    assert row["tick_size"] == 0.02 and not row["is_active"] and row["asset_class"] == "crypto"
    assert row["created_at"].day == 1 and row["updated_at"].day == 9


def test_lag_thresholds(spark):
    base = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    lags = [2 * 3600_000, 2 * 3600_000 + 1, 4 * 3600_000, 4 * 3600_000 + 1, -5]
    rows = []
    for i, lag in enumerate(lags):
        rows.append(("unified", f"x{i}", "BTC", "linear_perpetual", "1h", base))
        rows.append(("aggregator", f"x{i}", "BTC", "linear_perpetual", "1h", base + dt.timedelta(milliseconds=lag)))
    df = spark.createDataFrame(rows, "source string, exchange string, canonical string, market_type string, "
                                     "timeframe string, ts timestamp")
    got = {r["exchange"]: (r["warn"], r["alert"]) for r in audits.lag_pairs(df).collect()}
    assert got == {"x0": (False, False), "x1": (True, False), "x2": (True, False), "x3": (True, True),
                   "x4": (False, False)}
