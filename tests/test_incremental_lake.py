"""Merges into a lake that already holds data: what they read, rewrite and delete."""

import datetime as dt
import glob
import os

import pytest
from builders import ms, response, responses, ts
from pyspark.sql import functions as F

from marketlake.plans import audits, ingest, loads, maintenance, stages
from marketlake.sinks import lake


@pytest.fixture(scope="module")
def filled(spark, data_dir):
    """A lake with all landed responses, and the folder they were landed in."""
    from marketlake.session import run_folder

    root, base = os.path.join(data_dir, "sf0.01"), run_folder(spark, "test-lake")
    ingest.silver_candle_merge(spark, root, base)
    ingest.silver_open_interest_merge(spark, root, base)
    audits.series_marks(spark, root, base)
    return root, base


def files(base, table):
    return {path: os.path.getmtime(path) for path in glob.glob(f"{base}/{table}/**/*.parquet", recursive=True)}


def land(spark, data_dir, root, rows):
    """Made-up responses beside the small instrument table."""
    spark.read.parquet(os.path.join(data_dir, "sf0.001", "instruments.parquet")).write.parquet(f"{root}/instruments.parquet")
    responses(spark, rows).write.parquet(f"{root}/candle_responses.parquet")


def bar(time, close=1.5, low=0.5):
    return [ms(time), 1, 2, low, close, 1]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_run_without_new_files_changes_nothing(spark, filled):
    root, base = filled
    before = {**files(base, "bronze"), **files(base, "silver"), **files(base, "rejects")}
    table = ingest.silver_candle_merge(spark, root, base)
    assert {**files(base, "bronze"), **files(base, "silver"), **files(base, "rejects")} == before
    assert rows(table.drop("volume_unit", "data_source")) == rows(
        stages.silver_candles(spark, root).select(table.drop("volume_unit", "data_source").columns))


def test_merges_rewrite_only_the_days_they_touch(spark, data_dir, lake_dir):
    days = [f"2024-02-{d:02d} 00:00:00" for d in range(1, 6)]
    land(spark, data_dir, f"{lake_dir}/one", [response(1, [bar(day) for day in days])])
    land(spark, data_dir, f"{lake_dir}/two", [response(2, [bar(days[2], 1.7), bar(days[4], low=-1)], fetched="2024-03-01 00:00:00")])
    base = f"{lake_dir}/lake"
    ingest.silver_candle_merge(spark, f"{lake_dir}/one", base)
    before = {**files(base, "bronze"), **files(base, "silver")}
    merged = ingest.silver_candle_merge(spark, f"{lake_dir}/two", base)
    # The bar of the last day is refused now, so its day leaves silver.
    assert [float(r["close"]) for r in merged.orderBy("ts").collect()] == [1.5, 1.5, 1.7, 1.5]
    kept = before.keys() & {**files(base, "bronze"), **files(base, "silver")}.keys()
    assert {path.split("day=")[1][:10] for path in kept} == {"2024-02-01", "2024-02-02", "2024-02-04"} and len(kept) == 6


def test_touched_partitions_prune_the_scan(spark, lake_dir):
    schema = "k int, part string, day date"
    one, other = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    spark.createDataFrame([(1, "a", one), (2, None, one), (3, "a", None), (4, "b", other)], schema).write.partitionBy("part", "day").parquet(lake_dir)
    batch = spark.createDataFrame([(9, None, one), (9, "a", None)], schema)
    found = lake.read_partitions(spark, lake_dir, batch.schema, lake.partition_values(batch, ["part", "day"]), ["part", "day"])
    assert sorted(r["k"] for r in found.collect()) == [2, 3]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and "PartitionFilters: [" in plan


def test_reset_clears_an_asset_and_a_reload_restores_it(spark, filled):
    root, base = filled
    tables = {name: f"{base}/{name}" for name in ("bronze/ohlcv", "bronze/open_interest", "silver/ohlcv", "silver/open_interest", "marks/series")}
    read = lambda name: spark.read.parquet(tables[name])
    before = {name: rows(read(name)) for name in tables}
    untouched = {path for name in tables for path in files(base, name)}
    hit = (F.col("exchange") == "binance") & (F.col("canonical") == "BTC")
    kept, expected = {name: read(name).filter(~hit).count() for name in tables}, {}
    for name in tables:
        layer, data_type = name.split("/")
        found = read(name) if layer == "marks" else read(name).withColumn("data_type", F.lit(data_type))
        for r in (found.filter("accepted") if layer == "bronze" else found).filter(hit).collect():
            key = (layer, r["data_type"], r["exchange"], r["canonical"], r["market_type"], r["timeframe"])
            expected[key] = expected.get(key, 0) + 1
    for name in ("bronze/ohlcv", "silver/ohlcv"):
        touched = read(name).filter(hit).select(F.input_file_name().alias("f")).distinct().collect()
        untouched -= {r["f"].replace("file://", "") for r in touched}
    report = maintenance.reset_stored_market_data(spark, root, base)
    assert {tuple(r[:6]): r[6] for r in report.collect()} == expected and len({k[0] for k in expected}) == 3
    for name in tables:
        assert read(name).filter(hit).count() == 0
        assert read(name).count() == kept[name]
    assert all(os.path.exists(path) for path in untouched if "/ohlcv/" in path and "/marks/" not in path)
    assert maintenance.reset_stored_market_data(spark, root, base).count() == 0
    ingest.silver_candle_merge(spark, root, base)
    ingest.silver_open_interest_merge(spark, root, base)
    for name in list(tables)[:4]:
        assert rows(read(name)) == before[name]


def test_reset_reads_a_table_once_to_find_its_rows(spark, data_dir, lake_dir, monkeypatch):
    """The report names the partitions to rewrite, refused days included, so no table is searched for them again."""
    # Made-up bars: the second day has a bad bar and is refused, the third belongs to another asset.
    land(spark, data_dir, f"{lake_dir}/landed", [
        response(1, [bar("2024-02-01 00:00:00"), bar("2024-02-02 00:00:00", low=-1)]),
        response(2, [bar("2024-02-01 00:00:00"), bar("2024-02-03 00:00:00")], canonical="ETH", symbol="ETHUSDT")])
    base = f"{lake_dir}/lake"
    ingest.silver_candle_merge(spark, f"{lake_dir}/landed", base)
    responses(spark, []).write.parquet(f"{lake_dir}/landed/oi_responses.parquet")
    searched, original = [], lake.partition_values
    monkeypatch.setattr(lake, "partition_values", lambda found, columns: (searched.extend(found.inputFiles()), original(found, columns))[1])
    report = maintenance.reset_stored_market_data(spark, f"{lake_dir}/landed", base)
    assert {(r["layer"], r["data_type"], r["rows_removed"]) for r in report.collect()} == {("silver", "ohlcv", 1), ("bronze", "ohlcv", 1)}
    assert searched and not any(path.startswith((f"file://{base}/bronze", f"file://{base}/silver")) for path in searched)
    stored = spark.read.parquet(f"{base}/bronze/ohlcv")
    assert {(r["canonical"], str(r["day"])) for r in stored.collect()} == {("ETH", "2024-02-01"), ("ETH", "2024-02-03")}


@pytest.mark.parametrize("job", [
    audits.freshness_audit, audits.daily_coverage, audits.bronze_inventory,
    loads.completed_chunk_audit])
def test_jobs_read_a_lake_instead_of_landed_payloads(spark, filled, job):
    root, base = filled
    stored = job(spark, root, lake_dir=base)
    assert "_responses.parquet" not in stored._jdf.queryExecution().executedPlan().toString()
    assert rows(stored) == rows(job(spark, root))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_completed_chunks_against_stored_rows(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    series = ["source", "data_type", "exchange", "canonical", "market_type", "settlement_currency", "timeframe"]
    times = {}
    for data_type, table in (("ohlcv", stages.bronze_candles(spark, root)), ("open_interest", stages.bronze_open_interest(spark, root))):
        for r in table.withColumn("data_type", F.lit(data_type)).collect():
            times.setdefault(tuple(r[c] for c in series), []).append(r["ts"])
    latest = {}
    for r in spark.read.parquet(f"{root}/load_log.parquet").filter("status = 'completed'").collect():
        chunk = (*(r[c] for c in series), r["chunk_start"], r["chunk_end"])
        latest[chunk] = max(latest.get(chunk, ()), (r["updated_at"], r["log_id"], r["rows_written"] or 0))
    expected = []
    for chunk, (_, _, logged) in latest.items():
        stored = sum(chunk[-2] <= ts < chunk[-1] for ts in times.get(chunk[:-2], []))
        expected.append((*chunk, logged, stored, max(0, logged - stored), logged > stored))
    found = loads.completed_chunk_audit(spark, root)
    assert rows(found) == sorted(expected, key=str) and any(row[-3] for row in expected)


def test_completed_chunks_of_any_length_are_counted_without_joins(spark, data_dir, lake_dir):
    """A short log can cover many years, which no process should hold day by day to join them."""
    land(spark, data_dir, lake_dir, [response(1, [bar(f"2024-02-{day} {hour}:00:00") for day in ("01", "02", "04") for hour in ("00", "01", "02")])])
    responses(spark, [response(2, [])]).write.parquet(f"{lake_dir}/oi_responses.parquet")
    chunks = {("2011-01-01 00:00:00", "2024-02-02 01:00:00"): 4, ("2024-02-01 01:00:00", "2024-02-04 02:00:00"): 7,
              ("2024-02-02 00:00:00", "2024-02-03 00:00:00"): 3, ("2024-02-03 05:00:00", "2024-02-03 06:00:00"): 0,
              ("2024-02-02 01:00:00", "2024-02-02 01:00:00"): 0, ("2024-02-04 00:00:00", "2024-02-01 00:00:00"): 0}
    log = spark.read.parquet(os.path.join(data_dir, "sf0.001", "load_log.parquet")).schema
    series = {"source": "unified", "data_type": "ohlcv", "exchange": "binance", "canonical": "BTC", "market_type": "linear_perpetual",
              "settlement_currency": "USDT", "timeframe": "1h", "status": "completed", "rows_written": 5}
    attempts = [{**series, "log_id": i, "chunk_start": ts(start), "chunk_end": ts(end), "updated_at": ts(end)} for i, (start, end) in enumerate(chunks)]
    spark.createDataFrame([tuple(row.get(name) for name in log.names) for row in attempts], log).write.parquet(f"{lake_dir}/load_log.parquet")
    ingest.bronze_candle_load(spark, lake_dir, f"{lake_dir}/lake")
    ingest.bronze_open_interest_load(spark, lake_dir, f"{lake_dir}/lake")
    found = loads.completed_chunk_audit(spark, lake_dir, f"{lake_dir}/lake")
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    expected = [(n, max(0, 5 - n), n < 5) for n in chunks.values()]
    assert sorted(map(tuple, found.select("stored_rows", "missing_rows", "reload").collect())) == sorted(expected)


def test_daily_write_reports_the_days_of_its_batch(spark, data_dir, lake_dir):
    """Days of earlier batches stay as they are, and the small files aren't opened again to count rows."""
    land(spark, data_dir, f"{lake_dir}/one", [response(1, [bar("2024-02-01 00:00:00"), bar("2024-02-02 00:00:00")])])
    land(spark, data_dir, f"{lake_dir}/two", [response(2, [bar("2024-02-02 01:00:00"), bar("2024-02-02 02:00:00")])])
    base = f"{lake_dir}/lake"
    report = lambda root: [(str(r["day"]), r["rows"]) for r in ingest.bronze_write_daily(spark, root, base).orderBy("day").collect()]
    assert report(f"{lake_dir}/one") == [("2024-02-01", 1), ("2024-02-02", 1)]
    before = files(base, "bronze/ohlcv")
    assert report(f"{lake_dir}/two") == report(f"{lake_dir}/two") == [("2024-02-02", 2)]
    after = files(base, "bronze/ohlcv")
    assert len(after) == 2 and [path for path in after if path in before] == [path for path in before if "day=2024-02-01" in path]
    folder = "source=unified/exchange=binance/market_type=linear_perpetual/canonical=BTC/timeframe=1h/day=2024-02-02"
    assert spark.read.parquet(f"{base}/bronze/ohlcv/{folder}").count() == 2
    assert not any("/bronze/" in path for path in ingest.bronze_write_daily(spark, f"{lake_dir}/two", base).inputFiles())
