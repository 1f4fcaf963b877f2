"""Audit jobs: recent loads, freshness, coverage, lateness, cross-source lag, marks.

Each audit aggregates the facts per series first (partial aggregation), so
the result grows with the number of series, not with the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.time import MAX_MS, MIN_MS, MS_THRESHOLD, parse_time_text
from marketlake.operators import payloads
from marketlake.operators.bronze import SERIES
from marketlake.operators.joins import small_side
from marketlake.plans import stages, universe
from marketlake.plans.ingest import METRIC_COLUMNS, load_bronze_candles, load_bronze_open_interest
from marketlake.session import run_folder
from marketlake.sinks import lake
from marketlake.sources import tables

AS_OF = "2024-04-02 00:00:00"
MARK_SERIES = ["source", "exchange", "canonical", "market_type", "timeframe", "data_type"]


def _utc(text: str) -> Column:
    return F.lit(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def _ingest_audit(rows: DataFrame, as_of: str, lookback_minutes: int, extra: list[Column]) -> DataFrame:
    since = F.timestamp_seconds(F.unix_seconds(_utc(as_of)) - lookback_minutes * 60)
    grouped = rows.filter(F.col("fetched_at") >= since).groupBy("canonical", "timeframe").agg(
        F.count("*").alias("rows"), F.min("ts").alias("earliest"), F.max("ts").alias("latest"), *extra
    )
    return grouped.filter(F.col("rows") > 0).orderBy(F.desc("rows"), "canonical", "timeframe").limit(10)


def ingest_audit_candles(spark: SparkSession, root: str, as_of: str = AS_OF, lookback_minutes: int = 1440,
                         lake_dir: str | None = None) -> DataFrame:
    """Top ten (asset, timeframe) pairs by bronze candle rows of recently fetched responses."""
    return _ingest_audit(stages.bronze_candles(spark, root, lake_dir), as_of, lookback_minutes, [])


def ingest_audit_open_interest(spark: SparkSession, root: str, as_of: str = AS_OF, lookback_minutes: int = 1440,
                               lake_dir: str | None = None) -> DataFrame:
    """Top ten (asset, timeframe) pairs by recent bronze open-interest rows, with mean OI."""
    return _ingest_audit(stages.bronze_open_interest(spark, root, lake_dir), as_of, lookback_minutes,
                         [F.avg("open_interest").alias("avg_open_interest")])


def _bronze_both(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    c = stages.bronze_candles(spark, root, lake_dir).select("source", *SERIES, "ts", "fetched_at").withColumn("data_type", F.lit("ohlcv"))
    o = stages.bronze_open_interest(spark, root, lake_dir).select("source", *SERIES, "ts", "fetched_at").withColumn(
        "data_type", F.lit("open_interest"))
    return c.unionByName(o)


def freshness_audit(spark: SparkSession, root: str, as_of: str = AS_OF, lookback_minutes: int = 60,
                    lake_dir: str | None = None) -> DataFrame:
    """Per data type and timeframe: series, stale and outdated counts, worst freshness in minutes."""
    per_series = _bronze_both(spark, root, lake_dir).groupBy("data_type", *SERIES).agg(
        F.max("ts").alias("latest"), F.max("fetched_at").alias("last_load")
    )
    now = F.unix_seconds(_utc(as_of))
    age = now - F.unix_seconds("latest")
    return per_series.groupBy("data_type", "timeframe").agg(
        F.count("*").alias("series"),
        F.count_if(age > 2 * lookback_minutes * 60).alias("stale"),
        F.count_if(now - F.unix_seconds("last_load") > lookback_minutes * 60).alias("outdated"),
        F.max(F.floor(age / 60)).cast("bigint").alias("max_freshness_minutes"),
    )


def daily_coverage(spark: SparkSession, root: str, start_date: str = "2024-01-01", end_date: str = "2024-03-31",
                   lake_dir: str | None = None) -> DataFrame:
    """Per expected series: share of days in range with bronze rows (any source); low under 90%."""
    a, b = F.lit(start_date).cast("date"), F.lit(end_date).cast("date")
    days = (
        _bronze_both(spark, root, lake_dir).withColumn("day", F.to_date("ts")).filter(F.col("day").between(a, b))
        .groupBy("data_type", *SERIES).agg(F.count_distinct("day").alias("days_found"))
    )
    expected_days = (dt.date.fromisoformat(end_date) - dt.date.fromisoformat(start_date)).days + 1
    out = universe.expected_universe(spark, root).join(days, universe.EXPECTED_KEY, "left")
    found = F.coalesce(F.col("days_found"), F.lit(0)).cast("bigint")
    pct = found / F.lit(expected_days) * 100
    return out.select(
        *universe.EXPECTED_KEY, found.alias("days_found"), F.lit(expected_days).cast("bigint").alias("expected_days"),
        pct.cast("double").alias("coverage_pct"), (found > 0).alias("has_data"), (pct < 90).alias("low"),
    )


def bronze_inventory(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Bronze days and rows per source, data type, asset, exchange, market type and timeframe."""
    rows = _bronze_both(spark, root, lake_dir).withColumn("day", F.to_date("ts"))
    return rows.groupBy("source", "data_type", "canonical", "exchange", "market_type", "timeframe").agg(
        F.count_distinct("day").alias("days"), F.count("*").alias("rows"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
    )


def _responses_both(spark: SparkSession, root: str) -> DataFrame:
    c = tables.candle_responses(spark, root).withColumn("data_type", F.lit("ohlcv"))
    o = tables.oi_responses(spark, root).withColumn("data_type", F.lit("open_interest"))
    return c.unionByName(o)


def response_profile(spark: SparkSession, root: str, recent: int = 100) -> DataFrame:
    """Per landed timeframe, the ``recent`` latest responses: success rate, points and span."""
    w = Window.partitionBy("timeframe").orderBy(F.desc("fetched_at"), F.desc("response_id"))
    latest = _responses_both(spark, root).withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= recent)
    docs = payloads.with_document(latest)
    ok = F.col("response_reason").isNull()
    points = F.when(ok, payloads.point_count(F.col("doc"), F.col("source")))
    span_h = (F.unix_seconds("range_end") - F.unix_seconds("range_start")) / 3600.0
    shaped = docs.select("timeframe", ok.alias("ok"), points.alias("points"), F.when(ok, span_h).alias("span_h"))
    return shaped.groupBy("timeframe").agg(
        F.count("*").alias("total"),
        F.count_if("ok").alias("successes"),
        (F.count_if("ok") / F.count("*") * 100).cast("double").alias("success_pct"),
        F.coalesce(F.avg("points"), F.lit(0.0)).cast("double").alias("mean_points"),
        F.coalesce(F.max("points"), F.lit(0)).cast("bigint").alias("max_points"),
        F.coalesce(F.avg("span_h"), F.lit(0.0)).cast("double").alias("mean_span_hours"),
    )


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lateness of landing after event time, per data type and source.

    Quantiles come from ``percentile_approx`` (rank error well under 1% of
    items); counts and the late share are exact.
    """
    ticks = tables.trade_ticks(spark, root)
    ms = F.when(F.col("ts_ms") <= MS_THRESHOLD, F.col("ts_ms") * 1000).otherwise(F.col("ts_ms"))
    trade_lag = ticks.withColumn("ms", ms).filter(F.col("ms").between(MIN_MS, MAX_MS)).select(
        F.lit("trades").alias("data_type"), F.lit("unified").alias("source"),
        ((F.unix_micros("ingest_ts") - F.col("ms") * 1000) / 1e6).alias("late_s"),
    )
    resp_lag = _responses_both(spark, root).select(
        "data_type", "source", ((F.unix_micros("fetched_at") - F.unix_micros("range_end")) / 1e6).alias("late_s")
    )
    both = trade_lag.unionByName(resp_lag)
    q = F.percentile_approx("late_s", [0.5, 0.9, 0.99], 10000)
    agg = both.groupBy("data_type", "source").agg(
        F.count("*").alias("items"), q.alias("q"), (F.count_if(F.col("late_s") > 3600) / F.count("*")).alias("late_share")
    )
    return agg.select("data_type", "source", "items", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"),
                      F.col("q")[2].alias("p99_s"), F.col("late_share").cast("double").alias("late_share"))


def lag_pairs(bronze_oi: DataFrame) -> DataFrame:
    """Latest stored time of the historical and live sources per series, and their lag."""
    key = ["exchange", "canonical", "market_type", "timeframe"]
    latest = bronze_oi.groupBy(*key, "source").agg(F.max("ts").alias("latest"))
    hist = latest.filter(F.col("source") == "aggregator").select(*key, F.col("latest").alias("historical_ts"))
    live = latest.filter(F.col("source") == "unified").select(*key, F.col("latest").alias("live_ts"))
    pairs = hist.join(live, key)
    lag = (F.unix_micros("historical_ts") - F.unix_micros("live_ts")) / 1000
    pairs = pairs.withColumn("lag_ms", lag.cast("bigint"))
    alert = F.col("lag_ms") > 4 * 3600 * 1000
    warn = F.col("lag_ms") > 2 * 3600 * 1000
    return pairs.select(*key, "historical_ts", "live_ts", "lag_ms", warn.alias("warn"), alert.alias("alert"))


def cross_source_lag(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Historical minus live latest time per series; warn over 2 h, alert over 4 h."""
    return lag_pairs(stages.bronze_open_interest(spark, root, lake_dir))


def lag_summary(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Pairs, alerts and warnings of the lag check, and whether it passes."""
    return lag_pairs(stages.bronze_open_interest(spark, root, lake_dir)).agg(
        F.count("*").alias("pairs"), F.count_if("alert").alias("alerts"),
        F.count_if(F.col("warn") & ~F.col("alert")).alias("warnings"),
    ).withColumn("passed", F.col("alerts") == 0)


def newest_marks(marks: DataFrame) -> DataFrame:
    """The newest checkpoint version per series and source (ties: larger mark id)."""
    return marks.groupBy(*MARK_SERIES).agg(
        F.max_by("last_successful_ms", F.struct("last_updated", "mark_id")).alias("last_successful_ms")
    )


def future_mark_check(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Checkpoints whose newest version claims progress later than ``as_of``."""
    marks = newest_marks(tables.source_marks(spark, root))
    return marks.filter(F.col("last_successful_ms") > F.unix_millis(_utc(as_of))).select(
        *MARK_SERIES, F.timestamp_millis("last_successful_ms").alias("mark")
    )


def source_handoff(spark: SparkSession, root: str) -> DataFrame:
    """Where the live source resumes: its own mark, else the historical mark minus 1 h."""
    marks = newest_marks(tables.source_marks(spark, root))
    key = ["exchange", "canonical", "market_type", "timeframe", "data_type"]
    per = marks.groupBy(*key).agg(
        F.max(F.when(F.col("source") == "unified", F.col("last_successful_ms"))).alias("live"),
        F.max(F.when(F.col("source") == "aggregator", F.col("last_successful_ms"))).alias("hist"),
    )
    start = (
        F.when(F.col("live").isNotNull(), F.timestamp_millis("live"))
        .when(F.col("hist").isNotNull(), F.timestamp_millis(F.greatest(F.col("hist") - 3600 * 1000, F.lit(0))))
    )
    origin = F.when(F.col("live").isNotNull(), "live").when(F.col("hist").isNotNull(), "historical").otherwise("missing")
    return per.select(*key, start.alias("start"), origin.alias("origin"))


def incremental_slice(spark: SparkSession, root: str, cap: int | None = 200, as_of: str = AS_OF,
                      lake_dir: str | None = None) -> DataFrame:
    """Live OI points since each series' checkpoint (or the last 24 h), the ``cap`` earliest per series."""
    rows = stages.bronze_open_interest(spark, root, lake_dir).filter(F.col("source") == "unified")
    marks = newest_marks(tables.source_marks(spark, root)).filter(
        (F.col("source") == "unified") & (F.col("data_type") == "open_interest")
    ).select("exchange", "canonical", "market_type", "timeframe", F.timestamp_millis("last_successful_ms").alias("mark"))
    joined = rows.join(small_side(marks), ["exchange", "canonical", "market_type", "timeframe"], "left")
    since = F.coalesce(F.col("mark"), F.timestamp_seconds(F.unix_seconds(_utc(as_of)) - 86400))
    kept = joined.filter(F.col("ts") >= since)
    if cap is not None:
        w = Window.partitionBy(*SERIES).orderBy("ts")
        kept = kept.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= cap)
    return kept.select(*SERIES, "ts", "open_interest")


def series_marks(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """One progress mark per series and source from committed rows, never moving back.

    The bronze tables are written first; the marks are computed from the
    committed files and merged with the newest landed checkpoints.
    """
    base = lake_dir.rstrip("/") if lake_dir else run_folder(spark, "series_marks")
    key = ["data_type", "source", "exchange", "canonical", "market_type", "timeframe"]
    c = load_bronze_candles(spark, root, base).withColumn("data_type", F.lit("ohlcv"))
    o = load_bronze_open_interest(spark, root, base).withColumn("data_type", F.lit("open_interest"))
    committed = c.select(*key, "ts").unionByName(o.select(*key, "ts"))
    stats = committed.groupBy(*key).agg(F.min("ts").alias("earliest_ts"), F.max("ts").alias("max_ts"),
                                        F.count("*").alias("rows"))
    old = newest_marks(tables.source_marks(spark, root)).select(
        *key, F.timestamp_millis("last_successful_ms").alias("old_mark"))
    out = stats.join(old, key, "full_outer").select(
        *key, "earliest_ts", F.greatest("max_ts", "old_mark").alias("latest_ts"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )
    return lake.overwrite_table(out, f"{base}/marks/series")


def _metric_rows(spark: SparkSession, root: str) -> DataFrame:
    m = tables.asset_metrics(spark, root)
    return m.select(F.upper(F.trim("asset")).alias("asset"), parse_time_text(F.col("time")).alias("ts"), "row_id",
                    *[c for c in METRIC_COLUMNS if c in m.columns])


def metric_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Assets and the metrics each has values for, with counts and time bounds."""
    rows = _metric_rows(spark, root)
    present = [c for c in METRIC_COLUMNS if c in rows.columns]
    long = rows.unpivot(["asset", "ts"], present, "metric", "value").filter(F.col("value").isNotNull())
    return long.groupBy("asset", "metric").agg(
        F.count("*").alias("value_count"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def metric_timeseries(
    spark: SparkSession, root: str, asset: str = "BTC", metrics: tuple[str, ...] = ("PriceUSD", "CapMrktCurUSD"),
    start: str = "2024-01-01 00:00:00", end: str = "2024-03-31 23:59:59",
) -> DataFrame:
    """Chosen metrics of one asset, one row per time in range; a repeated time keeps the larger row id."""
    rows = _metric_rows(spark, root).filter(
        (F.col("asset") == asset.strip().upper()) & F.col("ts").between(_utc(start), _utc(end))
    )
    cols = [F.col(m).cast("double").alias(m) if m in rows.columns else F.lit(None).cast("double").alias(m) for m in metrics]
    shaped = rows.select("ts", "row_id", *cols)
    best = shaped.groupBy("ts").agg(F.max_by(F.struct(*metrics), "row_id").alias("w"))
    return best.select("ts", *[F.col(f"w.{m}").alias(m) for m in metrics]).orderBy("ts")


# Reference SQL (DuckDB) over the landed ``source_marks`` and ``asset_metrics`` tables.
_NEWEST_MARKS_SQL = """
WITH newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source, exchange, canonical, market_type, timeframe, data_type
            ORDER BY last_updated DESC, mark_id DESC) AS rn
        FROM source_marks) WHERE rn = 1
)
"""

FUTURE_MARK_CHECK_SQL = _NEWEST_MARKS_SQL + """
SELECT source, exchange, canonical, market_type, timeframe, data_type, make_timestamptz(last_successful_ms * 1000) AS mark
FROM newest WHERE last_successful_ms > epoch_ms(TIMESTAMPTZ '2024-04-02 00:00:00+00')
"""

SOURCE_HANDOFF_SQL = _NEWEST_MARKS_SQL + """
, per AS (
    SELECT exchange, canonical, market_type, timeframe, data_type,
           max(last_successful_ms) FILTER (WHERE source = 'unified') AS live,
           max(last_successful_ms) FILTER (WHERE source = 'aggregator') AS hist
    FROM newest GROUP BY ALL
)
SELECT exchange, canonical, market_type, timeframe, data_type,
       CASE WHEN live IS NOT NULL THEN make_timestamptz(live * 1000)
            WHEN hist IS NOT NULL THEN make_timestamptz(greatest(hist - 3600000, 0) * 1000) END AS start,
       CASE WHEN live IS NOT NULL THEN 'live' WHEN hist IS NOT NULL THEN 'historical' ELSE 'missing' END AS origin
FROM per
"""

METRIC_CATALOG_SQL = """
WITH parsed AS (
    SELECT upper(trim(asset)) AS asset,
           CASE WHEN regexp_full_match(trim(time), '[0-9]+')
                THEN CASE WHEN trim(time)::DOUBLE > 1e10 THEN make_timestamptz((trim(time)::DOUBLE * 1000)::BIGINT)
                          ELSE make_timestamptz((trim(time)::DOUBLE * 1000000)::BIGINT) END
                ELSE try_cast(trim(time) AS TIMESTAMPTZ) END AS ts,
           PriceUSD, ReferenceRateUSD, CapMrktCurUSD, AdrActCnt, TxCnt, SplyCur, HashRate
    FROM asset_metrics
), long AS (
    UNPIVOT parsed ON PriceUSD, ReferenceRateUSD, CapMrktCurUSD, AdrActCnt, TxCnt, SplyCur, HashRate
    INTO NAME metric VALUE value
)
SELECT asset, metric, count(*) AS value_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM long WHERE value IS NOT NULL GROUP BY asset, metric
"""

# Reference SQL (DuckDB) for ``metric_timeseries`` with its defaults (BTC, PriceUSD and
# CapMrktCurUSD, the first quarter of 2024).
METRIC_TIMESERIES_SQL = """
WITH parsed AS (
    SELECT upper(trim(asset)) AS asset, row_id, PriceUSD, CapMrktCurUSD,
           CASE WHEN regexp_full_match(trim(time), '[0-9]+')
                THEN CASE WHEN trim(time)::DOUBLE > 1e10 THEN make_timestamptz((trim(time)::DOUBLE * 1000)::BIGINT)
                          ELSE make_timestamptz((trim(time)::DOUBLE * 1000000)::BIGINT) END
                ELSE try_cast(trim(time) AS TIMESTAMPTZ) END AS ts
    FROM asset_metrics
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ts ORDER BY row_id DESC) AS rn
    FROM parsed
    WHERE asset = 'BTC'
      AND ts BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-03-31 23:59:59+00'
)
SELECT ts, PriceUSD::DOUBLE AS PriceUSD, CapMrktCurUSD::DOUBLE AS CapMrktCurUSD FROM ranked WHERE rn = 1
"""
