import glob
import os

from pyspark.sql import functions as F

from marketlake.plans import ingest, stages


def test_dimension_upsert_rerun_changes_nothing(spark, data_dir, lake_dir):
    root = os.path.join(data_dir, "sf0.001")
    first = sorted(tuple(r) for r in ingest.dimension_upsert(spark, root, lake_dir).collect())
    second = sorted(tuple(r) for r in ingest.dimension_upsert(spark, root, lake_dir).collect())
    assert first == second
    keys = [(r[0], r[1], r[2], r[3]) for r in first]
    assert len(keys) == len(set(keys))


def test_purge_slice_reports_and_removes_exactly_the_slice(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    bronze = stages.bronze_candles(spark, root)
    hit = (F.col("source") == "unified") & (F.col("exchange") == "binance") & (F.col("canonical") == "BTC")
    expected = {
        (r["source"], r["exchange"], r["canonical"], r["timeframe"], r["day"]): r["n"]
        for r in bronze.filter(hit).groupBy("source", "exchange", "canonical", "timeframe", "day")
        .agg(F.count("*").alias("n")).collect()
    }
    report = ingest.purge_slice(spark, root)
    got = {(r["source"], r["exchange"], r["canonical"], r["timeframe"], r["day"]): r["rows_removed"]
           for r in report.collect()}
    assert got == expected and got

    checkpoint = spark.conf.get("spark.checkpoint.dir")
    (table,) = glob.glob(f"{checkpoint}/runs/purge_slice-*/bronze/ohlcv")
    left = spark.read.parquet(table).filter("accepted")
    assert left.filter(hit).count() == 0
    assert left.count() == bronze.count() - sum(expected.values())


def test_series_marks_match_committed_rows_and_never_move_back(spark, data_dir, lake_dir):
    import datetime as dt

    from marketlake.plans import audits

    root = os.path.join(data_dir, "sf0.001")
    key = ["data_type", "source", "exchange", "canonical", "market_type", "timeframe"]
    got = {tuple(r[c] for c in key): (r["earliest_ts"], r["latest_ts"], r["rows"])
           for r in audits.series_marks(spark, root, lake_dir).collect()}

    stats = {}
    for data_type, table in (("ohlcv", "bronze/ohlcv"), ("open_interest", "bronze/open_interest")):
        for r in spark.read.parquet(f"{lake_dir}/{table}").filter("accepted").collect():
            k = (data_type, r["source"], r["exchange"], r["canonical"], r["market_type"], r["timeframe"])
            lo, hi, n = stats.get(k, (r["ts"], r["ts"], 0))
            stats[k] = (min(lo, r["ts"]), max(hi, r["ts"]), n + 1)
    newest = {}
    for r in spark.read.parquet(os.path.join(root, "source_marks.parquet")).collect():
        k = (r["data_type"], r["source"], r["exchange"], r["canonical"], r["market_type"], r["timeframe"])
        if k not in newest or (r["last_updated"], r["mark_id"]) > newest[k][0]:
            newest[k] = ((r["last_updated"], r["mark_id"]), r["last_successful_ms"])
    expected = {}
    for k in set(stats) | set(newest):
        lo, hi, n = stats.get(k, (None, None, 0))
        old = None
        if k in newest:
            old = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=newest[k][1])
        latest = max(v for v in (hi, old) if v is not None)
        expected[k] = (lo, latest, n)
    assert got == expected
