from builders import ms, response, responses

from marketlake.operators import payloads

H1 = ms("2024-02-01 10:00:00")


def _points(spark, rows, kind="candle"):
    df = responses(spark, rows)
    fn = payloads.candle_points if kind == "candle" else payloads.oi_points
    return {(r["response_id"], r["pos"]): r.asDict() for r in fn(df).collect()}


def test_unified_arrays_in_ms_and_seconds(spark):
    got = _points(spark, [
        response(1, [[H1, 1, 2, 0.5, 1.5, 10]]),
        response(2, [[H1 // 1000, "1", "2", "0.5", "1.5", "10"]]),
    ])
    assert got[(1, 0)]["time_ms"] == H1 and got[(1, 0)]["reason"] is None
    assert got[(2, 0)]["time_ms"] == H1 and got[(2, 0)]["close"] == 1.5


def test_exactly_ten_to_the_ten_is_seconds(spark):
    got = _points(spark, [response(1, [[10_000_000_000, 1, 2, 0.5, 1.5, 10]])])
    assert got[(1, 0)]["time_ms"] == 10_000_000_000_000
    assert got[(1, 0)]["reason"] == "bad_time"


def test_objects_and_huobi_dialect(spark):
    got = _points(spark, [
        response(1, [{"timestamp": H1, "open": 1, "high": 2, "low": 0.5, "close": 1.5, "volume": 3}]),
        response(2, [{"id": H1 // 1000, "open": 1, "high": 2, "low": 0.5, "close": 1.5, "vol": 4}], exchange="huobi"),
    ])
    assert got[(1, 0)]["volume"] == 3
    assert got[(2, 0)]["time_ms"] == H1 and got[(2, 0)]["volume"] == 4


def test_aggregator_envelopes_flatten_with_positions(spark):
    payload = [
        {"symbol": "BTCUSDT_PERP.A", "history": [{"t": H1 // 1000, "o": 1, "h": 2, "l": 0.5, "c": 1.5, "v": 1},
                                                 {"t": H1 // 1000 + 3600, "o": 1, "h": 2, "l": 0.5, "c": 1.5}]},
        {"symbol": "BTCUSDT_PERP.A", "history": [{"t": H1 // 1000 + 7200, "o": 1, "h": 2, "l": 0.5, "c": 1.5, "v": 2}]},
    ]
    got = _points(spark, [response(1, payload, source="aggregator")])
    assert sorted(got) == [(1, 0), (1, 1), (1, 2)]
    assert got[(1, 1)]["reason"] == "missing_field"
    assert got[(1, 2)]["volume"] == 2


def test_vendor_timestamp_wins_over_iso_and_price_family(spark):
    payload = {"data": [
        {"timestamp": H1 // 1000, "time": "2030-01-01T00:00:00Z", "price_open": "1", "price_high": "2",
         "price_low": "0.5", "price_close": "1.5", "volume": "7"},
        {"time": "2024-02-01T12:00:00+02:00", "open": 1, "high": 2, "low": 0.5, "close": 1.5, "volume": 1},
    ]}
    got = _points(spark, [response(1, payload, source="vendor")])
    assert got[(1, 0)]["time_ms"] == H1 and got[(1, 0)]["open"] == 1.0
    assert got[(1, 1)]["time_ms"] == H1


def test_point_reasons_in_order(spark):
    payload = [
        [None, 1, 2, 0.5, 1.5, 1],
        [1, 1, 2, 0.5, 1.5, 1],
        [H1, None, 2, 0.5, 1.5, 1],
        [H1, "abc", 2, 0.5, 1.5, 1],
        [H1, "NaN", 2, 0.5, 1.5, 1],
    ]
    got = _points(spark, [response(1, payload)])
    assert [got[(1, i)]["reason"] for i in range(5)] == [
        "missing_time", "bad_time", "missing_field", "bad_number", "bad_number"
    ]


def test_unusable_responses_yield_no_points(spark):
    got = _points(spark, [
        response(1, '[[1704110400000, 1, 2', ),
        response(2, None),
        response(3, [[H1, 1, 2, 0.5, 1.5, 1]], status=429),
        response(4, []),
    ])
    assert got == {}


def test_open_interest_dialects(spark):
    rows = [
        response(1, [{"symbol": "BTCUSDT", "sumOpenInterest": "10.5", "timestamp": H1}], exchange="binance"),
        response(2, [{"openInterest": None, "timestamp": H1}, {"openInterest": "0", "timestamp": H1}], exchange="bybit"),
        response(3, [{"t": H1 // 1000, "timestamp": 1, "v": 5, "openInterestValue": 50}], exchange="gateio"),
        response(4, [{"ts": H1, "volume": 7, "openInterestValue": None}], exchange="huobi",
                 market_type="inverse_perpetual", settlement="BTC"),
        response(5, [{"ts": H1, "size": 3, "marginCoin": "USDT"}], exchange="bitget"),
        response(6, [{"time": H1, "open_interest": "100.5", "long_oi": "60", "short_oi": "40.5",
                      "long_short_ratio": "1.48", "settlement_currency": " usdt "}], source="aggregator"),
        response(7, [{"symbol": "X", "history": [{"t": H1 // 1000, "o": 1, "h": 1, "l": 1, "v": 9}]}], source="aggregator"),
    ]
    got = _points(spark, rows, kind="oi")
    assert got[(1, 0)]["open_interest"] == 10.5 and got[(1, 0)]["open_interest_value"] is None
    assert got[(2, 0)]["reason"] == "missing_field"
    assert got[(2, 1)]["open_interest"] == 0.0 and got[(2, 1)]["reason"] is None
    assert got[(3, 0)]["time_ms"] == H1 and got[(3, 0)]["open_interest"] == 5
    assert got[(4, 0)]["open_interest_value"] == 7
    assert got[(5, 0)]["point_settlement"] == "USDT"
    assert got[(6, 0)]["is_flat"] and got[(6, 0)]["long_short_ratio"] == 1.48
    assert got[(7, 0)]["open_interest"] == 9 and got[(7, 0)]["open_interest_value"] == 9


def test_envelope_errors_check_keys_not_values(spark):
    from pyspark.sql import functions as F

    from marketlake.plans.parsing import envelope_error

    point = {"t": 1706781600, "o": None, "h": 2, "l": 0.5, "c": 1.5}
    # Made-up aggregator payloads: a JSON null still counts as a present key.
    cases = {
        1: [{"symbol": None, "history": [point]}],
        2: [{"history": [point]}],
        3: [{"symbol": "BTCUSDT_PERP.A", "history": [{"t": 1706781600, "o": 1}]}],
        4: [{"symbol": "BTCUSDT_PERP.A", "history": None}],
        5: [],
        6: [{"symbol": "A", "history": []}, 7],
        7: {"data": [{"t": 1, "o": None, "h": 1, "l": 1, "c": 1, "v": None}]},
        8: {"data": "none"},
        9: "[{",
    }
    rows = [response(rid, payload, source="aggregator") for rid, payload in cases.items()]
    df = responses(spark, rows).select(
        "response_id", envelope_error(F.try_parse_json("payload"), F.lit("ohlcv")).alias("error"))
    got = {r["response_id"]: r["error"] for r in df.collect()}
    assert got == {1: None, 2: "missing_symbol", 3: "missing_fields", 4: "missing_history", 5: None,
                   6: "not_object", 7: None, 8: "missing_data", 9: "bad_json"}


def test_point_counts_of_parseable_payloads(spark):
    from pyspark.sql import functions as F

    # Made-up payloads: two envelopes, a data object, an object without points, an empty list.
    rows = [
        response(1, [{"symbol": "A", "history": [{"t": 1}, {"t": 2}]}, {"symbol": "B", "history": [{"t": 3}]}],
                 source="aggregator"),
        response(2, {"data": [{"t": 1}, {"t": 2}]}, source="vendor"),
        response(3, {"error": "none"}),
        response(4, []),
    ]
    df = responses(spark, rows).select(
        "response_id", payloads.point_count(F.try_parse_json("payload"), F.col("source")).alias("n"))
    assert {r["response_id"]: r["n"] for r in df.collect()} == {1: 3, 2: 2, 3: 0, 4: 0}
