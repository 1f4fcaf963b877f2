import os

from builders import ms, tick, ticks
from pyspark.sql import functions as F

from marketlake.plans import ingest

T0 = ms("2024-02-01 10:00:00")


def test_funnel_counts_shrink_and_match_stored_tables(spark, data_dir, lake_dir):
    root = os.path.join(data_dir, "sf0.001")
    funnel = {(r["data_type"], r["source"]): r for r in ingest.transform_and_store(spark, root, lake_dir).collect()}
    assert {k[0] for k in funnel} == {"ohlcv", "open_interest", "trades"}
    assert {k[1] for k in funnel if k[0] == "trades"} == {"unified"}
    for row in funnel.values():
        assert row["processed"] >= row["normalized"] >= row["valid"] >= row["stored"] >= 0

    silver = spark.read.parquet(f"{lake_dir}/silver/ohlcv")
    by_source = {r["data_source"]: r["n"] for r in silver.groupBy("data_source").agg(F.count("*").alias("n")).collect()}
    assert by_source == {k[1]: v["stored"] for k, v in funnel.items() if k[0] == "ohlcv" and v["stored"] > 0}
    trades = spark.read.parquet(f"{lake_dir}/trades").count()
    assert funnel[("trades", "unified")]["stored"] == trades


def test_funnel_rerun_into_same_lake_stores_the_same_rows(spark, data_dir, lake_dir):
    root = os.path.join(data_dir, "sf0.001")
    first = sorted(tuple(r) for r in ingest.transform_and_store(spark, root, lake_dir).collect())
    second = sorted(tuple(r) for r in ingest.transform_and_store(spark, root, lake_dir).collect())
    assert first == second


def test_funnel_of_ticks_is_counted_while_rejects_are_written(spark, data_dir, lake_dir):
    """Repeated and odd ticks count as before, and the landed ticks aren't parsed again for the report."""
    for name in ("instruments", "candle_responses", "oi_responses"):
        spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")).write.parquet(f"{lake_dir}/landed/{name}.parquet")
    # Made-up ticks: a replay, one that came twice, and five that fail for different reasons.
    rows = [
        tick(1, "a", T0), tick(2, "a", T0, ingest="2024-02-02 00:00:00"), tick(3, "b", T0), tick(3, "b", T0),
        tick(4, "c", T0, price="NaN"), tick(5, "d", T0, amount="0"), tick(6, "e", None), tick(7, "f", T0, side=None), tick(8, "g", 1),
    ]
    ticks(spark, rows).write.parquet(f"{lake_dir}/landed/trade_ticks.parquet")
    report = ingest.transform_and_store(spark, f"{lake_dir}/landed", f"{lake_dir}/lake")
    assert "trade_ticks.parquet" not in "".join(report.inputFiles())
    assert [tuple(r) for r in report.filter("data_type = 'trades'").collect()] == [("trades", "unified", 9, 6, 4, 2)]
    assert spark.read.parquet(f"{lake_dir}/lake/rejects/trades").count() == 5


def test_funnel_without_ticks_is_zero(spark, data_dir, lake_dir):
    for name in ("instruments", "candle_responses", "oi_responses"):
        spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")).write.parquet(f"{lake_dir}/landed/{name}.parquet")
    ticks(spark, []).write.parquet(f"{lake_dir}/landed/trade_ticks.parquet")
    report = ingest.transform_and_store(spark, f"{lake_dir}/landed", f"{lake_dir}/lake")
    assert [tuple(r) for r in report.filter("data_type = 'trades'").collect()] == [("trades", "unified", 0, 0, 0, 0)]
