"""Price and open interest panel, source reconciliation and candle versions, by plain reading.

All rows here are made up for the tests.
"""

import datetime as dt
import itertools
import os
import random

import pytest
from builders import  responses

from marketlake.plans import ingest, panels, stages

SERIES = ingest.SERIES
HOUR = dt.timedelta(hours=1)


def test_panel_takes_the_latest_level_known_to_each_bar(spark, data_dir, lake_dir):
    root = os.path.join(data_dir, "sf0.01")
    ingest.silver_candle_merge(spark, root, lake_dir)
    ingest.silver_open_interest_merge(spark, root, lake_dir)
    levels = {}
    for r in stages.silver_open_interest(spark, root, lake_dir).collect():
        levels.setdefault(tuple(r[c] for c in SERIES), []).append((r["ts"], r["open_interest"], r["open_interest_value"]))
    expected = []
    for r in stages.silver_candles(spark, root, lake_dir).filter("market_type like '%_perpetual'").collect():
        key = tuple(r[c] for c in SERIES)
        ts, *level = max((x for x in levels.get(key, []) if x[0] <= r["ts"]), key=lambda x: x[0], default=(None, None, None))
        expected.append((*key, r["ts"], r["close"], r["volume"], r["volume_unit"], *level, ts))
    found = panels.price_open_interest_panel(spark, root, lake_dir)
    assert "candle_responses" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str) and any(row[-1] for row in expected)


def test_levels_are_carried_over_days_and_null_settlements_match(spark):
    at = dt.datetime(2024, 2, 1)
    key = ("x", "BTC", "linear_perpetual", None, "1h")
    schema = "exchange string, canonical string, market_type string, settlement_currency string, timeframe string, ts timestamp, {} int"
    bars = spark.createDataFrame([(*key, at + i * 12 * HOUR, i) for i in range(12)], schema.format("bar"))
    levels = spark.createDataFrame([(*key, at + 12 * HOUR, 100), (*key, at + 13 * HOUR, 101), (*key, at + 97 * HOUR, 102)], schema.format("level"))
    found = {r["bar"]: r["level"] for r in panels.with_latest_level(bars, levels).collect()}
    assert found == {0: None, 1: 100, **{i: 101 for i in range(2, 9)}, 9: 102, 10: 102, 11: 102}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sources_are_reconciled_day_by_day(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    closes = {}
    for r in stages.bronze_candles(spark, root).collect():
        closes.setdefault(tuple(r[c] for c in SERIES), {}).setdefault(r["source"], {})[r["ts"]] = r["close"]
    expected = []
    for key, held in closes.items():
        for a, b in itertools.combinations(sorted(held), 2):
            for day in {ts.date() for s in (a, b) for ts in held[s]}:
                in_a, in_b = ({ts: c for ts, c in held[s].items() if ts.date() == day} for s in (a, b))
                both = in_a.keys() & in_b.keys()
                breaches = sum(abs(in_a[ts] - in_b[ts]) / in_b[ts] > 0.01 for ts in both)
                counts = (len(both), len(in_a) - len(both), len(in_b) - len(both), breaches)
                expected.append((*key, a, b, day, *counts, sum(counts[1:]) == 0))
    found = panels.cross_source_reconciliation(spark, root).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str) and expected


def versions(landed):
    """Versions of the one bar that all responses hold, by reading them in order."""
    fetches = {}
    for rid, fetched, bars in landed:
        for pos, close in enumerate(bars):
            fetches[fetched] = max(fetches.get(fetched, (-1, -1, None)), (rid, pos, close))
    out = []
    for fetched, (_, _, close) in sorted(fetches.items()):
        if not out or out[-1][1] != close:
            if out:
                out[-1][3] = fetched
            out.append([len(out) + 1, close, fetched, None])
    return [tuple(v) for v in out]
