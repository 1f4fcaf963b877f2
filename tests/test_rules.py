from builders import ms, tick, ticks
from pyspark.sql import functions as F
from marketlake.operators import trades

H1 = ms("2024-02-01 10:00:00")


def test_trade_normalisation_and_replays(spark):
    rows = [
        tick(1, "a", H1, side=" BUY "),
        tick(2, "a", H1, side=" BUY ", ingest="2024-02-02 00:00:00"),
        tick(3, "b", H1, side="hold"),
        tick(4, "c", H1 // 1000, side="sell", price="NaN"),
        tick(5, "d", H1 // 1000, side="sell", amount="0"),
        tick(6, "e", H1 // 1000, side="sell", cost=12.345),
    ]
    clean = {r["trade_id"]: r for r in trades.clean_trades(ticks(spark, rows)).collect()}
    assert set(clean) == {"a", "e"}
    assert clean["a"]["tick_id"] == 1 and clean["a"]["side"] == "buy"
    assert clean["e"]["ts"].timestamp() * 1000 == H1
    assert str(clean["e"]["quote_amount"]) == "12.35"


def test_validate_trades_rule_order(spark):
    rows = [tick(1, "a", H1, side="BUY"), tick(2, "b", None, price=""), tick(3, "c", H1 // 1000, amount="-1")]
    got = {r["tick_id"]: r["errors"] for r in trades.validate_ticks(ticks(spark, rows)).collect()}
    assert got[1] == ["bad_side"]
    assert got[2] == ["null_price", "null_ts_ms"]
    assert got[3] == ["negative_quantity", "bad_timestamp"]


def test_trade_candles_match_brute_force(spark):
    base = ms("2024-02-01 10:00:00")
    rows = [tick(i, str(100 + i), base + (i % 7) * 15_000, price=str(100 + (i * 37) % 11), amount=str(1 + i % 3))
            for i in range(40)]
    clean = trades.clean_trades(ticks(spark, rows))
    got = {r["bucket"].timestamp(): r for r in trades.trade_candles(clean, 60).collect()}
    local = [r.asDict() for r in clean.collect()]
    for start, row in got.items():
        inside = [t for t in local if start <= t["ts"].timestamp() < start + 60]
        first = min(inside, key=lambda t: (t["ts"], t["trade_id"]))
        last = max(inside, key=lambda t: (t["ts"], t["trade_id"]))
        assert row["open"] == first["price"] and row["close"] == last["price"]
        assert row["trades"] == len(inside)
        assert row["volume"] == sum(t["quantity"] for t in inside)
    assert sum(r["trades"] for r in got.values()) == clean.count()
    assert clean.filter(F.col("price") <= 0).count() == 0
