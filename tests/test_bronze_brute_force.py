"""Bronze candle rows checked against a point-by-point Python reading of the landed payloads."""

import datetime as dt
import json
import math
import os

import pytest

from marketlake.plans import stages

MIN_MS, MAX_MS = 1262304000000, 4102444800000
ALIASES = {"1hour": "1h", "daily": "1d", "1min": "1m", "5min": "5m", "15min": "15m", "30min": "30m", "4hour": "4h"}


def _text(v):
    """A JSON value as the text a reader sees; None for null, objects and lists."""
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else repr(v)


def _present(v):
    t = _text(v)
    return t is not None and t.strip() != ""


def _first(*values):
    return next((v for v in values if _present(v)), None)


def _number(v):
    try:
        x = float(_text(v))
    except (TypeError, ValueError):
        return None
    return x if math.isfinite(x) else None


def _points(doc, source):
    if isinstance(doc, list):
        if source != "aggregator":
            return doc
        out = []
        for item in doc:
            history = item.get("history") if isinstance(item, dict) else None
            out.extend(history if isinstance(history, list) else [item])
        return out
    if isinstance(doc, dict) and isinstance(doc.get("data"), list):
        return doc["data"]
    return []


def _fields(p, exchange):
    """(time text, iso text, open, high, low, close, volume) of one point."""
    if isinstance(p, list):
        at = [p[i] if i < len(p) else None for i in range(6)]
        return at[0], None, *at[1:]
    if not isinstance(p, dict):
        return (None,) * 7
    g = p.get
    t = _first(g("id"), g("timestamp"), g("t")) if exchange == "huobi" else _first(g("timestamp"), g("id"), g("t"))
    if g("price_open") is not None:
        prices = [g("price_open"), g("price_high"), g("price_low"), g("price_close")]
    elif g("open") is not None:
        prices = [g("open"), g("high"), g("low"), g("close")]
    else:
        prices = [g("o"), g("h"), g("l"), g("c")]
    volume = _first(g("vol"), g("volume"), g("v")) if exchange == "huobi" else _first(g("volume"), g("vol"), g("v"))
    return t, g("time"), *prices, volume


def _ms(t, iso):
    if _present(t):
        x = _number(t)
        if x is None:
            return None
        return int(x) if x > 1e10 else int(x * 1000)
    if _present(iso):
        try:
            stamp = dt.datetime.fromisoformat(_text(iso).strip())
        except ValueError:
            return None
        if stamp.tzinfo is None:
            stamp = stamp.replace(tzinfo=dt.timezone.utc)
        return int(stamp.timestamp() * 1000)
    return None


def _expected(responses):
    best = {}
    for r in responses:
        if r["http_status"] != 200 or r["payload"] is None:
            continue
        try:
            doc = json.loads(r["payload"])
        except ValueError:
            continue
        timeframe = ALIASES.get(r["timeframe"], r["timeframe"])
        for pos, p in enumerate(_points(doc, r["source"])):
            t, iso, *measures = _fields(p, r["exchange"])
            ms = _ms(t, iso)
            values = [_number(m) for m in measures]
            if ms is None or not MIN_MS <= ms <= MAX_MS or any(v is None for v in values):
                continue
            key = (r["source"], r["exchange"], r["canonical"], r["market_type"], r["settlement_currency"],
                   timeframe, ms)
            order = (r["fetched_at"], r["response_id"], pos)
            if key not in best or order > best[key][0]:
                best[key] = (order, tuple(values), r["response_id"])
    bad_days = set()
    for key, (_, (o, h, lo, c, v), _) in best.items():
        if min(o, h, lo, c) <= 0 or v < 0 or h < lo:
            bad_days.add((*key[:6], key[6] // 86_400_000))
    return {
        key: (*values, rid) for key, (_, values, rid) in best.items()
        if (*key[:6], key[6] // 86_400_000) not in bad_days
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bronze_candles_match_point_by_point_reading(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    responses = stages.candle_responses(spark, root).collect()
    expected = _expected(responses)
    got = {}
    for r in stages.bronze_candles(spark, root).collect():
        ms = int(r["ts"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        key = (r["source"], r["exchange"], r["canonical"], r["market_type"], r["settlement_currency"], r["timeframe"], ms)
        got[key] = (r["open"], r["high"], r["low"], r["close"], r["volume"], r["response_id"])
    assert len(got) == len(expected)
    assert got == expected


AMOUNT_KEYS = {
    "binance": ("openInterestAmount", "sumOpenInterest"),
    "bybit": ("openInterest",),
    "gateio": ("v", "openInterest"),
    "huobi": ("openInterestAmount", "volume", "openInterest"),
    "bitget": ("size", "openInterest"),
}


def _oi_fields(p, r):
    """(time text, amount, value, long, short, ratio) of one open-interest point."""
    if not isinstance(p, dict):
        return (None,) * 6
    g = p.get
    time_keys = ("t", "timestamp", "ts", "time") if r["exchange"] == "gateio" else ("timestamp", "ts", "t", "time")
    t = _first(*[g(k) for k in time_keys])
    if r["source"] == "aggregator":
        if g("open_interest") is not None:
            amount = g("open_interest")
            return t, amount, amount, g("long_oi"), g("short_oi"), g("long_short_ratio")
        amount = _first(g("c"), g("v"))
        return t, amount, amount, None, None, None
    amount = _first(*[g(k) for k in AMOUNT_KEYS.get(r["exchange"], ("openInterest",))])
    value = g("openInterestValue")
    if r["exchange"] == "huobi" and r["market_type"] == "inverse_perpetual":
        value = _first(value, amount)
    return t, amount, value, None, None, None


def _expected_oi(responses, keep=None):
    best = {}
    for r in responses:
        if r["http_status"] != 200 or r["payload"] is None:
            continue
        try:
            doc = json.loads(r["payload"])
        except ValueError:
            continue
        timeframe = ALIASES.get(r["timeframe"], r["timeframe"])
        for pos, p in enumerate(_points(doc, r["source"])):
            t, amount, *optional = _oi_fields(p, r)
            ms = _ms(t, None)
            level = _number(amount)
            if ms is None or not MIN_MS <= ms <= MAX_MS or level is None:
                continue
            key = (r["source"], r["exchange"], r["canonical"], r["market_type"], r["settlement_currency"],
                   timeframe, ms)
            if keep is not None and not keep(key):
                continue
            order = (r["fetched_at"], r["response_id"], pos)
            if key not in best or order > best[key][0]:
                best[key] = (order, (level, *[_number(v) for v in optional]), r["response_id"])
    bad_days = {(*key[:6], key[6] // 86_400_000) for key, (_, values, _) in best.items() if values[0] < 0}
    return {
        key: (*values, rid) for key, (_, values, rid) in best.items()
        if (*key[:6], key[6] // 86_400_000) not in bad_days
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bronze_open_interest_matches_point_by_point_reading(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    expected = _expected_oi(stages.oi_responses(spark, root).collect())
    got = {}
    for r in stages.bronze_open_interest(spark, root).collect():
        ms = int(r["ts"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        key = (r["source"], r["exchange"], r["canonical"], r["market_type"], r["settlement_currency"], r["timeframe"], ms)
        got[key] = (r["open_interest"], r["open_interest_value"], r["long_oi"], r["short_oi"], r["long_short_ratio"],
                    r["response_id"])
    assert len(got) == len(expected)
    assert got == expected


SOURCE_ORDER = {"unified": 3, "aggregator": 2, "vendor": 1}


def _dec8(x):
    """A double as DECIMAL(20,8) through its shortest decimal text, rounding half-up."""
    from decimal import ROUND_HALF_UP, Decimal

    return Decimal(repr(x)).quantize(Decimal("1E-8"), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silver_candles_match_winner_rule_over_bronze(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    fetched = {r["response_id"]: r["fetched_at"] for r in stages.candle_responses(spark, root).collect()}
    best = {}
    for r in stages.bronze_candles(spark, root).collect():
        o, h, lo, c, v = (r[k] for k in ("open", "high", "low", "close", "volume"))
        if not (h >= lo and min(o, h, lo, c) >= 0 and v > 0):
            continue
        key = (r["exchange"], r["canonical"], r["market_type"], r["settlement_currency"], r["timeframe"], r["ts"])
        order = (fetched[r["response_id"]], SOURCE_ORDER[r["source"]], r["response_id"])
        if key not in best or order > best[key][0]:
            best[key] = (order, (*[_dec8(x) for x in (o, h, lo, c, v)],
                                 "usd" if r["source"] == "aggregator" else "base", r["source"]))
    expected = {k: v for k, (_, v) in best.items()}
    got = {
        (r["exchange"], r["canonical"], r["market_type"], r["settlement_currency"], r["timeframe"], r["ts"]):
        (r["open"], r["high"], r["low"], r["close"], r["volume"], r["volume_unit"], r["data_source"])
        for r in stages.silver_candles(spark, root).collect()
    }
    assert got == expected


def _dec(x, places, precision):
    """A double as DECIMAL(precision, places), rounding half-up; None when absent or too large."""
    from decimal import ROUND_HALF_UP, Decimal

    if x is None:
        return None
    d = Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** (precision - places) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silver_open_interest_matches_winner_rule_over_bronze(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    fetched = {r["response_id"]: r["fetched_at"] for r in stages.oi_responses(spark, root).collect()}
    best = {}
    for r in stages.bronze_open_interest(spark, root).collect():
        oi, long_oi, short_oi, ratio = (r[k] for k in ("open_interest", "long_oi", "short_oi", "long_short_ratio"))
        settlement = r["settlement_currency"]
        if not (oi > 0 and (long_oi is None or long_oi >= 0) and (short_oi is None or short_oi >= 0)
                and (ratio is None or ratio > 0) and settlement is not None and 3 <= len(settlement.upper()) <= 4):
            continue
        key = (r["exchange"], r["canonical"], r["market_type"], settlement, r["timeframe"], r["ts"])
        order = (fetched[r["response_id"]], 2 if r["source"] == "unified" else 1, r["response_id"])
        if key not in best or order > best[key][0]:
            best[key] = (order, (_dec(oi, 8, 20), _dec(r["open_interest_value"], 2, 20), _dec(long_oi, 2, 20),
                                 _dec(short_oi, 2, 20), _dec(ratio, 4, 10), r["source"]))
    expected = {k: v for k, (_, v) in best.items()}
    got = {
        (r["exchange"], r["canonical"], r["market_type"], r["settlement_currency"], r["timeframe"], r["ts"]):
        (r["open_interest"], r["open_interest_value"], r["long_oi_usd"], r["short_oi_usd"], r["long_short_ratio"],
         r["data_source"])
        for r in stages.silver_open_interest(spark, root).collect()
    }
    assert got == expected


def test_candle_summary_matches_per_series_arithmetic(spark, data_dir):
    from marketlake.plans import reads

    root = os.path.join(data_dir, "sf0.01")
    series = {}
    for r in stages.silver_candles(spark, root).collect():
        k = (r["exchange"], r["canonical"], r["market_type"], r["settlement_currency"], r["timeframe"])
        series.setdefault(k, []).append((r["ts"], r["close"], r["volume"]))
    expected = {}
    for k, bars in series.items():
        bars.sort()
        closes = [float(c) for _, c, _ in bars]
        volumes = [v for _, _, v in bars]
        first, last = closes[0], closes[-1]
        expected[k] = (len(bars), bars[0][0], bars[-1][0], min(closes), max(closes), first, last,
                       float(sum(volumes)), float(sum(volumes) / len(volumes)), float(max(volumes)),
                       None if first == 0 else (last / first - 1) * 100)
    got = {}
    for r in reads.candle_summary(spark, root).collect():
        k = (r["exchange"], r["canonical"], r["market_type"], r["settlement_currency"], r["timeframe"])
        got[k] = tuple(r[c] for c in ("bars", "first_ts", "last_ts", "min_close", "max_close", "first_close",
                                      "last_close", "total_volume", "mean_volume", "max_volume", "change_pct"))
    assert set(got) == set(expected)
    for k, row in expected.items():
        assert got[k][:7] == row[:7]
        for a, b in zip(got[k][7:], row[7:]):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
