from builders import ms, response, responses
from pyspark.sql import functions as F

from marketlake.operators import bronze, payloads, silver
from marketlake.plans import ingest
from marketlake.plans.reads import rollup_bars
from marketlake.sinks import lake

D1 = "2024-02-01"


def _bars(hours, close=1.5, low=0.5):
    return [[ms(f"{D1} {h:02d}:00:00"), 1, 2, low, close, 1] for h in hours]


def _bronze(spark, rows):
    return bronze.bronze_candles(payloads.candle_points(responses(spark, rows)))


def test_repeat_keeps_latest_fetch(spark):
    rows = [
        response(1, _bars([1, 2]), fetched="2024-02-02 00:00:00"),
        response(2, _bars([2], close=1.7), fetched="2024-02-03 00:00:00"),
    ]
    got = {r["ts"].hour: r["close"] for r in _bronze(spark, rows).collect()}
    assert got == {1: 1.5, 2: 1.7}


def test_one_bad_bar_rejects_its_whole_day_only(spark):
    day2 = [[ms("2024-02-02 05:00:00"), 1, 2, 0.5, 1.5, 1]]
    rows = [response(1, _bars([1, 2, 3]) + [[ms(f"{D1} 04:00:00"), 1, 2, 0, 1.5, 1]] + day2)]
    got = _bronze(spark, rows).collect()
    assert [r["ts"].day for r in got] == [2]
    report = bronze.gate_report(bronze.deduplicated_candles(payloads.candle_points(responses(spark, rows))),
                                bronze.candle_bad_bar())
    verdict = {r["day"].day: (r["bars"], r["bad_bars"], r["accepted"]) for r in report.collect()}
    assert verdict == {1: (4, 1, False), 2: (1, 0, True)}


def test_zero_volume_passes_gate_but_not_silver(spark):
    rows = [response(1, [[ms(f"{D1} 01:00:00"), 1, 2, 0.5, 1.5, 0]])]
    b = _bronze(spark, rows)
    assert b.count() == 1
    assert silver.silver_candles(b).count() == 0


def test_silver_source_order_on_equal_fetch(spark):
    rows = [
        response(1, _bars([1], close=1.5), source="vendor", fetched="2024-02-02 00:00:00"),
        response(2, _bars([1], close=1.6), source="unified", fetched="2024-02-02 00:00:00"),
    ]
    got = silver.silver_candles(_bronze(spark, rows)).collect()
    assert len(got) == 1 and got[0]["data_source"] == "unified" and str(got[0]["close"]) == "1.60000000"


def _merge(spark, rows, path):
    b = _bronze(spark, rows).select(*ingest.BRONZE_CANDLE_COLUMNS, "fetched_at", "symbol", "day")
    return lake.merge_into(spark, b, path, ingest.BRONZE_KEY, ingest.BRONZE_PARTITIONS,
                           F.struct("fetched_at", "response_id"), sort_cols=ingest.BRONZE_SORT)


def _snapshot(df):
    return sorted((r["ts"], r["close"], r["response_id"]) for r in df.collect())


def test_merge_is_idempotent_and_keeps_untouched_rows(spark, lake_dir):
    path = f"{lake_dir}/bronze"
    first = [response(1, _bars([1, 2, 3]), fetched="2024-02-02 00:00:00")]
    once = _snapshot(_merge(spark, first, path))
    twice = _snapshot(_merge(spark, first, path))
    assert once == twice
    later = [response(2, _bars([4]) + _bars([2], close=1.9), fetched="2024-02-03 00:00:00")]
    after = {r[0].hour: r[1] for r in _snapshot(_merge(spark, later, path))}
    assert after == {1: 1.5, 2: 1.9, 3: 1.5, 4: 1.5}
    one_run = {r[0].hour: r[1] for r in _snapshot(_bronze(spark, first + later))}
    assert after == one_run


def test_append_new_keys_never_replaces(spark, lake_dir):
    path = f"{lake_dir}/first"
    a = spark.createDataFrame([("k1", 1, "2024-02-01")], "k string, v int, day string")
    b = spark.createDataFrame([("k1", 2, "2024-02-01"), ("k2", 3, "2024-02-01")], "k string, v int, day string")
    lake.append_new_keys(spark, a, path, ["k"], ["day"])
    out = lake.append_new_keys(spark, b, path, ["k"], ["day"])
    assert sorted((r["k"], r["v"]) for r in out.collect()) == [("k1", 1), ("k2", 3)]


def test_rollups_compose(spark):
    hours = list(range(0, 24))
    five = [[ms(f"{D1} {h:02d}:{m:02d}:00"), 1 + m, 2 + m, 0.5, 1 + m / 100, 1] for h in hours for m in range(0, 60, 5)]
    rows = _bronze(spark, [response(1, five, timeframe="5m")])
    hourly = rollup_bars(rows, "5m", "1h")
    assert hourly.count() == 24 and hourly.filter("is_complete").count() == 24
    as_bars = hourly.withColumnRenamed("window_start", "ts").withColumn("timeframe", F.lit("1h"))
    direct = rollup_bars(rows, "5m", "1d").collect()[0]
    via = rollup_bars(as_bars, "1h", "1d").collect()[0]
    for c in ("open", "high", "low", "close", "volume"):
        assert direct[c] == via[c]
