"""Read jobs over the stored candle and open-interest tables.

Every job answers for all series at once: per-series results are grouped or
windowed by the series key, never looped over on the Spark driver.  Range
reads filter on ``ts`` and on the derived UTC day, so against a table
partitioned by day the scan is pruned to the days in range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.time import floor_to_grid
from marketlake.functions.timeframes import SECONDS, chunk_days, timeframe_seconds
from marketlake.operators import instruments, trades
from marketlake.operators.bronze import SERIES
from marketlake.operators.joins import small_side
from marketlake.plans import stages
from marketlake.sources import tables


def _utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _ts(text: str):
    return F.lit(_utc(text)).cast("timestamp")


def summarize_candles(silver: DataFrame) -> DataFrame:
    """Per series: bars, time bounds, close statistics, volume and change %.

    All aggregates are partial (map-side) aggregates, so a hot series is
    combined within each task before the shuffle.
    """
    agg = silver.groupBy(*SERIES).agg(
        F.count("*").alias("bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("close").cast("double").alias("min_close"),
        F.max("close").cast("double").alias("max_close"),
        F.min_by("close", "ts").cast("double").alias("first_close"),
        F.max_by("close", "ts").cast("double").alias("last_close"),
        F.sum("volume").cast("double").alias("total_volume"),
        F.avg("volume").cast("double").alias("mean_volume"),
        F.max("volume").cast("double").alias("max_volume"),
    )
    change = F.when(F.col("first_close") != 0, (F.col("last_close") / F.col("first_close") - 1) * 100)
    return agg.withColumn("change_pct", change)


def candle_summary(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Summarise every stored candle series: counts, bounds, closes, volume, change %."""
    return summarize_candles(stages.silver_candles(spark, root, lake_dir))


def _series_range(rows: DataFrame, exchange, canonical, market_type, settlement_currency, timeframe, start, end):
    a, b = _ts(start), _ts(end)
    day = F.col("day") if "day" in rows.columns else F.to_date("ts")
    return rows.filter(
        (F.col("exchange") == exchange) & (F.col("canonical") == canonical) & (F.col("market_type") == market_type)
        & (F.col("settlement_currency") == settlement_currency) & (F.col("timeframe") == timeframe)
        & F.col("ts").between(a, b)
        & day.between(F.to_date(a), F.to_date(b))
    )


def candles_in_range(
    spark: SparkSession, root: str, exchange: str = "binance", canonical: str = "BTC",
    market_type: str = "linear_perpetual", settlement_currency: str = "USDT", timeframe: str = "1h",
    start: str = "2024-02-01 00:00:00", end: str = "2024-02-08 00:00:00",
    lake_dir: str | None = None,
) -> DataFrame:
    """One series' stored bars with start <= ts <= end, oldest first."""
    rows = _series_range(stages.silver_candles(spark, root, lake_dir), exchange, canonical, market_type,
                         settlement_currency, timeframe, start, end)
    return rows.select("ts", "open", "high", "low", "close", "volume").orderBy("ts")


def open_interest_in_range(
    spark: SparkSession, root: str, exchange: str = "binance", canonical: str = "BTC",
    market_type: str = "linear_perpetual", settlement_currency: str = "USDT", timeframe: str = "1h",
    start: str = "2024-02-01 00:00:00", end: str = "2024-02-08 00:00:00",
    lake_dir: str | None = None,
) -> DataFrame:
    rows = _series_range(stages.silver_open_interest(spark, root, lake_dir), exchange, canonical, market_type,
                         settlement_currency, timeframe, start, end)
    return rows.select("ts", "open_interest", "open_interest_value").orderBy("ts")


def latest_rows(rows: DataFrame, n: int, value_cols: list[str]) -> DataFrame:
    """The ``n`` newest rows of every series; rank 1 is the newest.

    ``row_number() <= n`` lets Spark plan a per-partition group limit before
    the window sort, so each task keeps at most ``n`` rows per series.
    """
    w = Window.partitionBy(*SERIES).orderBy(F.col("ts").desc())
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(*SERIES, "ts", "rank", *value_cols)
    )


def latest_candles(spark: SparkSession, root: str, n: int = 100, lake_dir: str | None = None) -> DataFrame:
    """The newest ``n`` stored bars of every candle series, newest first."""
    return latest_rows(stages.silver_candles(spark, root, lake_dir), n, ["close", "volume"])


def latest_open_interest(spark: SparkSession, root: str, n: int = 100, lake_dir: str | None = None) -> DataFrame:
    return latest_rows(stages.silver_open_interest(spark, root, lake_dir), n, ["open_interest"])


def series_counts(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Stored rows of every candle and open-interest series."""
    c = stages.silver_candles(spark, root, lake_dir).groupBy(*SERIES).count().withColumn("data_type", F.lit("ohlcv"))
    o = stages.silver_open_interest(spark, root, lake_dir).groupBy(*SERIES).count().withColumn("data_type", F.lit("open_interest"))
    return c.unionByName(o).select("data_type", *SERIES, F.col("count").alias("rows"))


def table_row_counts(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Labelled row counts of the stored candle and open-interest tables."""
    c = stages.silver_candles(spark, root, lake_dir).agg(F.count("*").alias("rows")).withColumn("table", F.lit("candles"))
    o = stages.silver_open_interest(spark, root, lake_dir).agg(F.count("*").alias("rows")).withColumn("table", F.lit("open_interest"))
    return c.unionByName(o).select("table", "rows")


def candle_body_check(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Stored bars whose open or close lies outside [low, high]."""
    rows = stages.silver_candles(spark, root, lake_dir)
    open_out = ~F.col("open").between(F.col("low"), F.col("high"))
    close_out = ~F.col("close").between(F.col("low"), F.col("high"))
    return rows.filter(open_out | close_out).select(
        *SERIES, "ts", open_out.alias("open_outside"), close_out.alias("close_outside")
    )


def find_gaps(rows: DataFrame, max_minutes: int = 120, max_missing: int = 5) -> DataFrame:
    """Consecutive bars more than ``max_minutes`` apart or with more than
    ``max_missing`` whole bars missing between them.

    Pairs inside a UTC day come from a window over (series, day), whose size a
    day bounds; pairs across days come from a per-(series, day) summary of
    first and last bars, one row per day.  No window ever holds a whole
    series, so a series with most of the rows does not land in one task.
    """
    day_rows = rows.select(*SERIES, "ts").withColumn("day", F.to_date("ts"))
    in_day = Window.partitionBy(*SERIES, "day").orderBy("ts")
    within = day_rows.select(*SERIES, "ts", F.lead("ts").over(in_day).alias("next_ts"))
    days = day_rows.groupBy(*SERIES, "day").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    across_w = Window.partitionBy(*SERIES).orderBy("day")
    across = days.select(
        *SERIES, F.col("last_ts").alias("ts"), F.lead("first_ts").over(across_w).alias("next_ts")
    )
    pairs = within.unionByName(across).filter(F.col("next_ts").isNotNull())
    secs = timeframe_seconds(F.col("timeframe"))
    diff = F.unix_seconds("next_ts") - F.unix_seconds("ts")
    missing = F.floor(diff / secs).cast("bigint") - 1
    return (
        pairs.withColumn("missing", missing)
        .filter((diff > max_minutes * 60) | (F.col("missing") > max_missing))
        .select(*SERIES, F.col("ts").alias("gap_start"), F.col("next_ts").alias("gap_end"), "missing")
    )


def detect_gaps(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Gaps in every stored candle series: over 120 minutes or over 5 bars missing."""
    return find_gaps(stages.silver_candles(spark, root, lake_dir))


def calendar_spine(
    spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-03-31", step_days: int = 1,
    lake_dir: str | None = None,
) -> DataFrame:
    """Per stored series, every day start, start + step, ... end with its bar count (0 included).

    The spine is generated per series with ``sequence``; counts are a grouped
    aggregate joined on (series, day), so no series is expanded on the driver.
    """
    rows = stages.silver_candles(spark, root, lake_dir)
    counts = rows.groupBy(*SERIES, F.to_date("ts").alias("day")).agg(F.count("*").alias("bars"))
    series = rows.select(*SERIES).distinct()
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr(f"interval {int(step_days)} day"))
    spine = series.select(*SERIES, F.explode(days).alias("day"))
    return spine.join(counts, [*SERIES, "day"], "left").select(*SERIES, "day", F.coalesce("bars", F.lit(0)).alias("bars"))


def rollup_bars(rows: DataFrame, from_tf: str, to_tf: str) -> DataFrame:
    """Fine bars to coarse epoch-aligned windows, per source and series.

    Open is the earliest bar's, close the latest's; high and low are extremes;
    volume is summed; ``is_complete`` when the window holds to/from bars.
    """
    per = SECONDS[to_tf] // SECONDS[from_tf]
    keys = ["source", "exchange", "canonical", "market_type", "settlement_currency"]
    return (
        rows.filter(F.col("timeframe") == from_tf)
        .withColumn("window_start", floor_to_grid(F.col("ts"), F.lit(SECONDS[to_tf])))
        .groupBy(*keys, "window_start")
        .agg(
            F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bars"),
        )
        .withColumn("is_complete", F.col("bars") == per)
    )


def rollup_candles(spark: SparkSession, root: str, from_tf: str = "5m", to_tf: str = "1h", lake_dir: str | None = None) -> DataFrame:
    """Roll bronze bars of ``from_tf`` into ``to_tf`` windows per source and series."""
    return rollup_bars(stages.bronze_candles(spark, root, lake_dir), from_tf, to_tf)


def rollup_levels(rows: DataFrame, from_tf: str, to_tf: str) -> DataFrame:
    """The last open-interest level in each coarse window; levels are never summed."""
    keys = ["source", "exchange", "canonical", "market_type", "settlement_currency"]
    return (
        rows.filter(F.col("timeframe") == from_tf)
        .withColumn("window_start", floor_to_grid(F.col("ts"), F.lit(SECONDS[to_tf])))
        .groupBy(*keys, "window_start")
        .agg(
            F.max_by("open_interest", "ts").alias("open_interest"),
            F.max_by("open_interest_value", "ts").alias("open_interest_value"),
            F.count("*").alias("points"),
        )
    )


def rollup_open_interest(spark: SparkSession, root: str, from_tf: str = "1h", to_tf: str = "1d", lake_dir: str | None = None) -> DataFrame:
    """The last bronze level of ``from_tf`` in each ``to_tf`` window per source and series."""
    return rollup_levels(stages.bronze_open_interest(spark, root, lake_dir), from_tf, to_tf)


def trades_to_candles(spark: SparkSession, root: str, timeframe: str = "1m") -> DataFrame:
    """Candles from clean trades per (exchange, symbol, bucket)."""
    return trades.trade_candles(stages.clean_trades(spark, root), SECONDS[timeframe]).select(
        "exchange", "symbol", "bucket", "open", "high", "low", "close", "volume", "quote_volume", "trades"
    )


def compare_sources(rows: DataFrame) -> DataFrame:
    """For bars present in two sources, relative close and volume differences.

    A self-join on the full bar key (series and ts) pairs the sources of one
    bar; each bar has at most one row per source, so pairs stay bounded.
    """
    key = [*SERIES, "ts"]
    unit = F.when(F.col("source") == "aggregator", F.lit("usd")).otherwise(F.lit("base"))
    side = rows.select(*key, "source", "close", "volume", unit.alias("unit"))
    a = side.select(*key, *[F.col(c).alias(f"{c}_a") for c in ("source", "close", "volume", "unit")])
    b = side.select(*key, *[F.col(c).alias(f"{c}_b") for c in ("source", "close", "volume", "unit")])
    pairs = a.join(b, key).filter(F.col("source_a") < F.col("source_b"))
    close_diff = F.when(F.col("close_b") != 0, F.abs(F.col("close_a") - F.col("close_b")) / F.col("close_b"))
    vol_diff = F.when(
        (F.col("unit_a") == F.col("unit_b")) & (F.col("volume_b") != 0),
        F.abs(F.col("volume_a") - F.col("volume_b")) / F.col("volume_b"),
    )
    return pairs.select(
        *key, "source_a", "source_b",
        close_diff.alias("close_diff"), F.coalesce(close_diff > 0.01, F.lit(False)).alias("close_flag"),
        vol_diff.alias("volume_diff"), F.coalesce(vol_diff > 0.05, F.lit(False)).alias("volume_flag"),
    )


def cross_source_tolerance(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Flag close differences over 1% and volume differences over 5% between sources."""
    return compare_sources(stages.bronze_candles(spark, root, lake_dir))


def enrich_with_dimensions(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Every stored bar with its current instrument and venue attributes (left joins)."""
    rows = stages.silver_candles(spark, root, lake_dir)
    dim = stages.listings(spark, root).select(
        *instruments.NATURAL_KEY, "native_symbol", "is_major"
    )
    v = tables.venues(spark, root).select(
        F.col("name").alias("exchange"), F.col("name").alias("venue_name"), F.col("is_active").alias("venue_active")
    )
    out = rows.join(small_side(dim), instruments.NATURAL_KEY, "left").join(small_side(v), "exchange", "left")
    return out.select(*SERIES, "ts", "close", "native_symbol", "is_major", "venue_name", "venue_active")


def filter_tracked_universe(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Stored bars of major active listings on active venues in market types with OI."""
    rows = stages.silver_candles(spark, root, lake_dir).filter(
        F.col("market_type").isin("linear_perpetual", "inverse_perpetual")
    )
    dim = stages.listings(spark, root).filter(F.col("is_major") & F.col("is_active")).select(*instruments.NATURAL_KEY)
    v = tables.venues(spark, root).filter(F.col("is_active")).select(F.col("name").alias("exchange"))
    out = rows.join(small_side(dim), instruments.NATURAL_KEY, "left_semi").join(small_side(v), "exchange", "left_semi")
    return out.select(*SERIES, "ts", "close")


def fill_rates(rows: DataFrame) -> DataFrame:
    """Per series and request chunk from its first bar: stored bars / expected bars.

    Chunks run from the first ts in steps of the timeframe's chunk length, the
    last clipped at the last ts plus one bar.  Bars are assigned to chunks by
    integer division (no range join); empty chunks come from a per-series
    ``sequence``.  The trailing mean covers this and up to nine earlier chunks.
    """
    secs = timeframe_seconds(F.col("timeframe"))
    chunk_s = (chunk_days(F.col("timeframe")) * 86400).cast("bigint")
    bounds = rows.groupBy(*SERIES).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    bounds = bounds.withColumn("secs", secs).withColumn("chunk_s", chunk_s).filter(
        F.col("secs").isNotNull() & F.col("chunk_s").isNotNull()
    )
    bounds = bounds.withColumn("end_s", F.unix_seconds("last_ts") + F.col("secs"))
    n_chunks = F.ceil((F.col("end_s") - F.unix_seconds("first_ts")) / F.col("chunk_s")).cast("int")
    spine = bounds.select(
        *SERIES, "first_ts", "secs", "chunk_s", "end_s",
        F.explode(F.sequence(F.lit(0), F.greatest(n_chunks - 1, F.lit(0)))).alias("k"),
    )
    start_s = F.unix_seconds("first_ts") + F.col("k") * F.col("chunk_s")
    spine = spine.withColumn("start_s", start_s).withColumn("stop_s", F.least(start_s + F.col("chunk_s"), F.col("end_s")))
    b = bounds.select(*SERIES, "first_ts", "chunk_s")
    counted = (
        rows.join(b, SERIES)
        .withColumn("k", ((F.unix_seconds("ts") - F.unix_seconds("first_ts")) / F.col("chunk_s")).cast("int"))
        .groupBy(*SERIES, "k").agg(F.count("*").alias("stored"))
    )
    joined = spine.join(counted, [*SERIES, "k"], "left")
    span = F.col("stop_s") - F.col("start_s")
    expected = F.when(span == 0, F.lit(1.0)).otherwise(span / F.col("secs"))
    fill = F.coalesce(F.col("stored"), F.lit(0)) / expected
    w = Window.partitionBy(*SERIES).orderBy("k").rowsBetween(-9, 0)
    out = joined.withColumn("fill", fill.cast("double")).withColumn("trailing", F.avg("fill").over(w))
    band = F.when(F.col("trailing") >= 0.95, "good").when(F.col("trailing") <= 0.8, "poor").otherwise("fair")
    return out.select(*SERIES, F.timestamp_seconds("start_s").alias("chunk_start"), "fill", "trailing", band.alias("band"))


def trailing_fill_rate(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Per stored series and chunk, the share of expected bars stored, with a trailing band."""
    return fill_rates(stages.silver_candles(spark, root, lake_dir))


def _trades_to_candles_sql() -> str:
    from marketlake.plans.ingest import TRADE_INGEST_SQL

    return f"""
WITH ingested AS ({TRADE_INGEST_SQL}),
bucketed AS (
    SELECT *, make_timestamptz(epoch_us(ts) - epoch_us(ts) % 60000000) AS bucket FROM ingested
)
SELECT exchange, symbol, bucket,
       first(price ORDER BY ts ASC, trade_id ASC) AS open,
       max(price) AS high,
       min(price) AS low,
       first(price ORDER BY ts DESC, trade_id DESC) AS close,
       sum(quantity)::DECIMAL(30, 8) AS volume,
       sum(quote_amount)::DECIMAL(30, 2) AS quote_volume,
       count(*) AS trades
FROM bucketed GROUP BY exchange, symbol, bucket
"""


# Reference SQL (DuckDB) for one-minute ``trades_to_candles`` over the landed ``trade_ticks`` table.
TRADES_TO_CANDLES_SQL = _trades_to_candles_sql()
