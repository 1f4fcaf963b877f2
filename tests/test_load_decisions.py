"""What to load next: needs, resume points, request chunks, slices and freshness, with results worked out by hand."""

import datetime as dt
import os

import pytest
from builders import RESPONSE_SCHEMA, ms, response, ts

from marketlake.plans import audits
from marketlake.sources.tables import table_path

AS_OF = "2024-02-02 00:00:00"
INSTRUMENTS = (
    "instrument_id long, canonical string, asset_class string, exchange string, market_type string, "
    "settlement_currency string, quote_currency string, native_symbol string, endpoint_symbols map<string,string>, "
    "listing_pos int, min_lot_size double, tick_size double, is_active boolean, is_major boolean, "
    "created_at timestamp, updated_at timestamp")
MARKS = (
    "mark_id long, source string, exchange string, symbol string, canonical string, timeframe string, market_type string, "
    "data_type string, last_successful_ms long, last_updated timestamp, total_records long, metadata string")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Landed tables made up for the test: three hourly bars and levels of BTC, none of ADA."""
    folder = os.fspath(tmp_path_factory.mktemp("landed"))
    hours = [ms(f"2024-02-01 {hour}:00:00") for hour in ("20", "21", "22")]
    bars = [[hour, 1, 2, 0.5, 1.5, 1] for hour in hours]
    levels = [{"timestamp": hour, "openInterestAmount": 5 + i} for i, hour in enumerate(hours)]
    listings = [
        (i, asset, "crypto", "binance", "linear_perpetual", "USDT", "USDT", f"{asset}USDT", {}, 0, 0.1, 0.1, active, True,
         ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00"))
        for i, (asset, active) in enumerate([("BTC", True), ("ADA", True), ("OLD", False)])]
    marks = [
        (i, "unified", "binance", "BTCUSDT", "BTC", "1h", "linear_perpetual", "open_interest", hour, ts(f"2024-02-01 2{i}:00:00"), 1, None)
        for i, hour in enumerate(hours[:2])]
    for name, rows, schema in (
        ("instruments", listings, INSTRUMENTS), ("source_marks", marks, MARKS),
        ("candle_responses", [response(1, bars, fetched="2024-02-01 23:30:00")], RESPONSE_SCHEMA),
        ("oi_responses", [response(2, levels, fetched="2024-02-01 22:30:00")], RESPONSE_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.parquet(table_path(folder, name))
    return folder


def _by_series(rows, data_type="ohlcv"):
    return {(r["canonical"], r["timeframe"]): r for r in rows.collect() if r["data_type"] == data_type}


def _utc(moment):
    return moment and moment.astimezone(dt.timezone.utc)


def test_incremental_slice_starts_at_the_newest_mark(spark, root):
    def levels(**options):
        rows = audits.incremental_slice(spark, root, as_of=AS_OF, **options).collect()
        return sorted((_utc(r["ts"]).hour, r["open_interest"]) for r in rows)

    assert levels() == [(21, 6.0), (22, 7.0)] == levels(cap=None)
    assert levels(cap=1) == [(21, 6.0)]


def test_freshness_and_coverage(spark, root):
    found = {r["data_type"]: r[1:] for r in audits.freshness_audit(spark, root, as_of=AS_OF).collect()}
    # Both series end two hours before: not yet stale.  Only the levels were loaded over an hour before.
    assert found == {"ohlcv": ("1h", 1, 0, 0, 120), "open_interest": ("1h", 1, 0, 1, 120)}
    days = _by_series(audits.daily_coverage(spark, root, "2024-02-01", "2024-02-04"))
    assert days["BTC", "1h"][6:] == (1, 4, 25.0, True, True)
    assert days["ADA", "1h"][6:] == (0, 4, 0.0, False, True)
