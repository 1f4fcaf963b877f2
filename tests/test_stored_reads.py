"""Reads of stored tables return what reads of the landed responses do."""

import os

import pytest

from marketlake.plans import audits, ingest, reads


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    from marketlake.session import run_folder

    root, lake = os.path.join(data_dir, "sf0.001"), run_folder(spark, "stored-reads")
    ingest.silver_candle_merge(spark, root, lake)
    ingest.silver_open_interest_merge(spark, root, lake)
    return root, lake


def test_mean_levels_agree_but_for_the_order_of_summing(spark, stored):
    root, lake = stored
    read, landed = (audits.ingest_audit_open_interest(spark, root, lake_dir=folder).collect() for folder in (lake, None))
    assert [r[:-1] for r in read] == [r[:-1] for r in landed]
    assert [r["avg_open_interest"] for r in read] == pytest.approx([r["avg_open_interest"] for r in landed], rel=1e-12)


def test_a_range_read_prunes_stored_days(spark, stored):
    root, lake = stored
    series = spark.read.parquet(f"{lake}/silver/ohlcv").groupBy(*ingest.SERIES).count().orderBy("count").collect()[-1]
    picked = {c: series[c] for c in ingest.SERIES} | {"start": "2020-01-01 00:00:00", "end": "2030-01-01 00:00:00"}
    rows = reads.candles_in_range(spark, root, **picked, lake_dir=lake)
    assert rows.count() == series["count"] and rows.collect() == reads.candles_in_range(spark, root, **picked).collect()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "day#" in plan.split("PartitionFilters: [")[1].split("]")[0]
