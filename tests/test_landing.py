"""Landing folders; all responses are made up for the tests."""

import datetime as dt
from pathlib import Path

from builders import response, responses, ts

from marketlake.streaming import jobs

FIRST = [
    response(1, [[1, 2]], fetched="2024-02-03 00:00:00"),
    response(2, '{"broken', source="vendor", fetched="2024-02-02 01:00:00"),
    response(3, None, source="vendor", fetched="2024-02-02 01:00:01", status=500),
    response(4, "  [ ] ", source="", fetched="2024-02-01 23:59:59"),
    response(4, "  [ ] ", source="", fetched="2024-02-01 23:59:59"),
    response(5, [], source=None, fetched="2024-02-01 00:00:00"),
    (6, "unified", *[None] * 12),
]
# One more of a row that is there twice, one that is there, and two new ones.
SECOND = [FIRST[4], FIRST[4], FIRST[4], FIRST[0], response(7, [], fetched="2024-02-03 10:00:00"), response(8, [], fetched="2024-01-31 10:00:00")]


def _land(spark, root, rows, lake_dir):
    responses(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{root}/candle_responses.parquet")
    found = jobs.candle_response_landing_folders(spark, str(root), lake_dir, files_per_batch=1).collect()
    return {(r["source"], r["landed_on"] and str(r["landed_on"])): (r["responses"], r["late"]) for r in found}


def _files(lake_dir):
    return {str(p) for p in Path(lake_dir, "landing").rglob("*.parquet")}


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_responses_land_once_in_order_of_arrival(spark, tmp_path, lake_dir):
    expected = {("unified", "2024-02-03"): (1, 1), ("vendor", "2024-02-02"): (2, 1), ("", "2024-02-01"): (2, 0),
                (None, "2024-02-01"): (1, 0), ("unified", None): (1, 0)}
    assert _land(spark, tmp_path, FIRST, lake_dir) == expected
    columns = responses(spark, FIRST).columns
    landing = f"{lake_dir}/landing/candle_responses"
    assert _rows(spark.read.schema(responses(spark, FIRST).schema).parquet(landing).select(*columns)) == _rows(responses(spark, FIRST))
    batches = sorted(Path(lake_dir, "arrivals").iterdir(), key=lambda p: int(p.name.split("=")[1]))
    days = [r["landed_on"] for p in batches for r in spark.read.parquet(str(p)).collect()]
    assert len(batches) > 3 and days == sorted(days, key=lambda day: (day is None, day or dt.date.min))

    files = _files(lake_dir)
    assert _land(spark, tmp_path, FIRST, lake_dir) == expected and _files(lake_dir) == files

    expected |= {("", "2024-02-01"): (3, 0), ("unified", "2024-02-03"): (2, 2), ("unified", "2024-01-31"): (1, 0)}
    assert _land(spark, tmp_path, SECOND, lake_dir) == expected
    assert _files(lake_dir) > files and len(_files(lake_dir) - files) == 3


def test_an_empty_table_lands_nothing(spark, tmp_path, lake_dir):
    assert _land(spark, tmp_path, [], lake_dir) == {}
    assert _land(spark, tmp_path, FIRST[:1], lake_dir) == {("unified", "2024-02-03"): (1, 1)}


def test_bounds_of_a_folder(spark, tmp_path, lake_dir):
    _land(spark, tmp_path, FIRST[1:3], lake_dir)
    row = jobs.candle_response_landing_folders(spark, str(tmp_path), lake_dir).first()
    bounds = [row[c].replace(tzinfo=dt.timezone.utc) for c in ("first_fetched", "last_fetched", "first_range_start")]
    assert bounds == [ts("2024-02-02 01:00:00"), ts("2024-02-02 01:00:01"), ts("2024-02-01 00:00:00")]
