"""Points read by their provider's own keys; all payloads are made up for the tests."""

import pytest
from builders import ms, response, responses, ts
from marketlake.plans import parsing

H1 = ms("2024-02-01 10:00:00")
T1 = H1 // 1000
PRICES = {"open": 1, "high": 2, "low": 0.5, "close": 1.5}
BAR = {"t": T1, "o": 1, "h": 2, "l": 0.5, "c": 1.5, "v": 3}


@pytest.fixture
def landed(spark, tmp_path):
    """Write landed responses and return a function that runs a job over them, by (response, position)."""
    def run(job, candles=(), interest=()):
        for name, rows in (("candle_responses", candles), ("oi_responses", interest)):
            responses(spark, list(rows)).write.parquet(str(tmp_path / f"{name}.parquet"))
        return {(r["response_id"], r["pos"]): r.asDict() for r in job(spark, str(tmp_path)).collect()}
    return run


def test_exchange_candles_use_the_venues_keys(landed):
    both = {"id": T1, "timestamp": 1, "vol": 4, "volume": 9, **PRICES}
    got = landed(parsing.harmonize_exchange_candles, [
        response(1, [both, {"timestamp": H1, "volume": 9, **PRICES}], exchange="huobi"),
        response(2, [{"id": T1, "vol": 4, **PRICES}, {"timestamp": H1, "volume": "9", **PRICES}, [T1, 1, 2, 0.5, 1.5, 7]]),
    ])
    seen = {key: (row["time_ms"], row["close"], row["volume"]) for key, row in got.items()}
    assert seen == {(1, 0): (H1, 1.5, 4.0), (1, 1): (H1, 1.5, None), (2, 0): (None, 1.5, None),
                    (2, 1): (H1, 1.5, 9.0), (2, 2): (H1, 1.5, 7.0)}


def test_exchange_open_interest_settlement_and_time(landed):
    got = landed(parsing.harmonize_exchange_open_interest, interest=[
        response(1, [{"ts": H1, "size": 3}, {"ts": H1, "size": 0, "marginCoin": "USDC"}], exchange="bitget"),
        response(2, [{"t": T1, "openInterestAmount": 5}, {"timestamp": H1, "openInterestAmount": 5}]),
        response(3, [{"timestamp": H1}, {"timestamp": H1, "openInterest": 0}], exchange="bybit"),
    ])
    seen = {key: (row["time_ms"], row["amount"], row["settlement"]) for key, row in got.items()}
    assert seen == {(1, 0): (H1, 3.0, None), (1, 1): (H1, 0.0, "USDC"), (2, 0): (None, 5.0, "USDT"),
                    (2, 1): (H1, 5.0, "USDT"), (3, 1): (H1, 0.0, "USDT")}


INCOMPLETE = [{k: v for k, v in BAR.items() if k != gone} for gone in BAR]


def test_history_candles_need_all_six_values(landed):
    early = {**BAR, "t": 5}
    no_high = {k: v for k, v in early.items() if k != "h"}
    got = landed(parsing.explode_history_candles, [
        response(1, [{"symbol": "A", "history": [*INCOMPLETE, BAR, early, no_high, {**BAR, "c": "x"}]}], source="aggregator")])
    assert sorted(got) == [(1, 6), (1, 7)]
    assert got[(1, 6)]["ts"].replace(tzinfo=ts("2024-02-01").tzinfo) == ts("2024-02-01 10:00:00")


def test_history_open_interest_needs_envelopes(landed):
    bars = [BAR, {"t": T1, "v": 8}, {"t": T1}, {"c": 1}]
    got = landed(parsing.explode_history_open_interest, interest=[
        response(1, [{"symbol": "A", "history": bars}], source="aggregator"),
        response(2, {"data": bars}, source="aggregator"),
        response(3, bars, source="aggregator"),
    ])
    assert {key: row["open_interest"] for key, row in got.items()} == {(1, 0): 1.5, (1, 1): 8.0}


def test_mixed_feed_follows_each_providers_rule(landed):
    got = landed(parsing.normalize_mixed_feed, [
        response(1, [{"timestamp": H1, "vol": 2, **PRICES}]),
        response(2, [{"symbol": "A", "history": [BAR, *INCOMPLETE]}], source="aggregator"),
        response(3, {"data": [{"time": "2024-02-01T10:00:00Z", **PRICES}, {"timestamp": T1, "price_open": 7, **PRICES}]},
                 source="vendor"),
        response(4, [[H1, 1, 2, 0.5, 1.5, 7]], source="Unified"),
    ])
    assert {key: (row["source"], row["volume"]) for key, row in got.items()} == {
        (1, 0): ("unified", None), (2, 0): ("aggregator", 3.0), (3, 0): ("vendor", None)}


def test_backfill_rows_fill_defaults(landed):
    candles = [response(1, [{"ts": H1, "timestamp": 1, "open": 1}, {"open": 1}, [5, 1, 2, 0.5, 1.5, 7]], timeframe="1hour")]
    got = landed(parsing.conform_backfill_rows, candles, [
        response(2, [{"ts": H1, "timestamp": 1, "openInterestValue": 6}, {"timestamp": H1}, {"timestamp": H1, "openInterestAmount": 0}]),
        response(3, [{"time": H1, "open_interest": 4}, {"t": T1, "v": 5}], source="aggregator"),
    ])
    candle = got.pop((1, 0))
    assert (candle["timeframe"], candle["open"], candle["high"], candle["volume"], candle["open_interest"]) == ("1hour", 1.0, None, 0.0, None)
    assert {key: row["open_interest"] for key, row in got.items()} == {
        (2, 0): 6.0, (2, 1): 0.0, (2, 2): 0.0, (3, 0): 4.0, (3, 1): 5.0}
