"""Jobs that expose the parsing layer: per-point views, validators and audits.

These read landed responses directly.  Filters on response columns (source,
status, exchange, symbol, timeframe) run before the payload is parsed and are
pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.json import as_list, as_struct, text_number
from marketlake.functions.time import floor_to_grid, parse_time_text
from marketlake.functions.timeframes import (
    aggregator_interval, canonical_timeframe, timeframe_seconds,
)
from marketlake.operators import payloads, trades, validate
from marketlake.operators.providers import PROVIDERS, Provider, is_known, provider_candles
from marketlake.plans import stages
from marketlake.session import run_folder
from marketlake.sources import tables

# Largest epoch ms a Spark timestamp holds (9999-12-31).
_TS_LIMIT_MS = 253402300799000


def _safe_ts(ms: Column) -> Column:
    return F.when(F.abs(ms) < F.lit(_TS_LIMIT_MS), F.timestamp_millis(ms))


def _status_ok(df: DataFrame) -> DataFrame:
    return df.filter(F.col("http_status") == 200)


def harmonize_exchange_candles(spark: SparkSession, root: str) -> DataFrame:
    """Unified candle payloads of every venue as six common fields, time in ms.

    Huobi objects take time from ``id``, else ``timestamp``, and volume from ``vol``; other
    venues take ``timestamp`` and ``volume``.  No validation and no repeat removal: absent
    or non-numeric values are null.
    """
    responses = _status_ok(tables.candle_responses(spark, root)).filter(F.col("source") == "unified")
    pts = payloads.candle_points(responses, payloads.own_candle_text("timestamp"))
    return pts.select("response_id", "pos", "exchange", "time_ms", "open", "high", "low", "close", "volume")


def _has_venue_amount() -> Column:
    """False for Bybit points without an amount."""
    return ~(F.col("exchange").eqNullSafe("bybit") & ~F.col("has_amount"))


def harmonize_exchange_open_interest(spark: SparkSession, root: str) -> DataFrame:
    """Each venue's open-interest dialect as time, amount, value and settlement.

    Bybit points without an amount are dropped; zero is kept.  Bitget points name their own
    settlement; other venues' points fall back to the response's.
    """
    responses = _status_ok(tables.oi_responses(spark, root)).filter(F.col("source") == "unified")
    pts = payloads.oi_points(responses, payloads.own_oi_text(gateio=("t", "timestamp"), others=("timestamp", "ts")))
    settlement = F.coalesce(
        F.when(F.trim("point_settlement") != "", F.col("point_settlement")),
        F.when(~F.col("exchange").eqNullSafe("bitget"), F.col("settlement_currency")),
    )
    return pts.filter(_has_venue_amount()).select(
        "response_id", "pos", "exchange", "time_ms", F.col("open_interest").alias("amount"),
        F.col("open_interest_value").alias("value"), settlement.alias("settlement"),
    )


def _complete() -> Column:
    """Whether a point has a numeric time and five numeric measures, whatever their range."""
    known = F.col("time_ms").isNotNull()
    for measure in payloads.MEASURES:
        known = known & F.col(measure).isNotNull()
    return known


def explode_history_candles(spark: SparkSession, root: str) -> DataFrame:
    """Aggregator candle envelopes flattened to float rows, malformed points skipped.

    A point is skipped when t, o, h, l, c or v is missing or not numeric;
    ``pos`` is its place in the flattened list before skipping.
    """
    responses = _status_ok(tables.candle_responses(spark, root)).filter(F.col("source") == "aggregator")
    return payloads.candle_points(responses, payloads.own_candle_text("timestamp")).filter(_complete()).select(
        "response_id", "pos", "symbol", "exchange", "canonical", "market_type",
        F.col("raw_timeframe").alias("timeframe"), _safe_ts(F.col("time_ms")).alias("ts"),
        "open", "high", "low", "close", "volume",
    )


def explode_history_open_interest(spark: SparkSession, root: str) -> DataFrame:
    """Aggregator open-interest history: the bar close ``c`` (else ``v``) is the level.

    Only payloads in envelope form, a list of items with ``history``, have such bars.
    """
    enveloped = F.col("payload").rlike(r"^\s*\[") & F.col("payload").contains('"history"')
    responses = _status_ok(tables.oi_responses(spark, root)).filter((F.col("source") == "aggregator") & enveloped)
    pts = payloads.oi_points(responses)
    kept = pts.filter(~F.col("is_flat") & F.col("time_ms").isNotNull() & F.col("open_interest").isNotNull())
    settlement = F.coalesce(
        F.col("settlement_currency"),
        F.when(F.col("market_type") == "inverse_perpetual", F.col("canonical")),
        F.lit("USDT"),
    )
    return kept.select(
        "response_id", "pos", "exchange", "canonical", "market_type", settlement.alias("settlement_currency"),
        F.col("raw_timeframe").alias("timeframe"), _safe_ts(F.col("time_ms")).alias("ts"),
        "open_interest", F.col("open_interest").alias("open_interest_value"),
    )


def normalize_aggregator_open_interest(spark: SparkSession, root: str) -> DataFrame:
    """Flat aggregator OI records as decimals; long, short and ratio copied, never derived."""
    pts = payloads.oi_points(_status_ok(tables.oi_responses(spark, root)).filter(F.col("source") == "aggregator"))
    kept = pts.filter(F.col("is_flat") & F.col("time_ms").isNotNull() & F.col("open_interest").isNotNull())
    settlement = F.upper(F.trim("point_settlement"))
    return kept.select(
        "response_id", "pos", _safe_ts(F.col("time_ms")).alias("ts"),
        F.col("open_interest").try_cast("decimal(20,2)").alias("open_interest_usd"),
        F.col("long_oi").try_cast("decimal(20,2)").alias("long_oi_usd"),
        F.col("short_oi").try_cast("decimal(20,2)").alias("short_oi_usd"),
        F.col("long_short_ratio").try_cast("decimal(10,4)").alias("long_short_ratio"),
        F.when(settlement != "", settlement).alias("settlement_currency"),
    )


def _vendor_points(responses: DataFrame) -> DataFrame:
    pts = payloads.candle_points(responses)
    prices = F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull()
    return pts.filter(F.col("time_ms").isNotNull() & prices)


def normalize_vendor_candles(spark: SparkSession, root: str) -> DataFrame:
    """Vendor candles (ISO-text or epoch-second records) as DECIMAL(20,8), volume in base units."""
    pts = _vendor_points(_status_ok(tables.candle_responses(spark, root)).filter(F.col("source") == "vendor"))
    return pts.select(
        "response_id", "pos", _safe_ts(F.col("time_ms")).alias("ts"),
        *[F.col(c).try_cast("decimal(20,8)").alias(c) for c in ("open", "high", "low", "close", "volume")],
        F.lit("base").alias("volume_unit"),
    )


DECIMAL_CANDLE_COLUMNS = [
    "response_id", "pos", "exchange", "canonical", "market_type", "settlement_currency", "timeframe", "ts",
    "open", "high", "low", "close", "volume", "volume_unit",
]


def decimal_candles(points: DataFrame, volume_unit: str) -> DataFrame:
    """Complete candle points as DECIMAL(20,8) records with series columns.

    A double converts to decimal through its shortest decimal text, so the
    landed digits are kept and the eighth place rounds half-up.  A value that
    does not fit DECIMAL(20,8) (10^12 or more) drops the point.
    """
    dec = {m: F.col(m).try_cast("decimal(20,8)") for m in ("open", "high", "low", "close", "volume")}
    fits = F.lit(True)
    for m in dec:
        fits = fits & dec[m].isNotNull()
    return points.filter(F.col("reason").isNull()).withColumns(dec).filter(fits).select(
        *DECIMAL_CANDLE_COLUMNS[:-1], F.lit(volume_unit).alias("volume_unit"),
    )


def normalize_unified_candles(spark: SparkSession, root: str) -> DataFrame:
    """Unified exchange candles (arrays or objects, ms or s epochs) as decimal records.

    Points lacking a time or a measure, with a non-numeric value, or outside
    2010..2100 are left out (``payload_rejects`` lists them); volume is in the
    base asset.  No repeat removal: every landed point is one row.
    """
    responses = _status_ok(stages.candle_responses(spark, root)).filter(F.col("source") == "unified")
    return decimal_candles(payloads.candle_points(responses), "base")


def normalize_aggregator_candles(spark: SparkSession, root: str) -> DataFrame:
    """Aggregator candles (history bars or flat records, text or numeric prices)
    as decimal records; the aggregator reports volume in USD."""
    responses = _status_ok(stages.candle_responses(spark, root)).filter(F.col("source") == "aggregator")
    return decimal_candles(payloads.candle_points(responses), "usd")


def conform_incremental_open_interest(spark: SparkSession, root: str) -> DataFrame:
    """Unified open-interest points in the stored OI shape, ready for an incremental merge.

    Epoch ms become ``ts``; the venue's amount is ``open_interest`` and its
    value field ``open_interest_value`` (kept apart: one is contracts or
    coins, the other a currency value); the venue symbol and raw fields are
    dropped and the series columns added, with settlement filled from the
    listing.  Points without a usable amount are left out.
    """
    responses = _status_ok(stages.oi_responses(spark, root)).filter(F.col("source") == "unified")
    pts = payloads.oi_points(responses).filter(F.col("reason").isNull())
    return pts.select(
        "exchange", "canonical", "market_type", "settlement_currency", "timeframe", "ts",
        "open_interest", "open_interest_value", "response_id", "fetched_at",
    )


def conform_backfill_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed history of both data types as the rows a backfill stores, defaults filled in.

    A candle without volume gets 0; missing prices stay null.  Open interest is the amount,
    else the value, else 0.  Points without a time in 2010..2100 are left out; nothing else
    is validated and repeats stay.  A time in ``ts`` wins over one in ``timestamp``.
    """
    def landed(responses: DataFrame) -> DataFrame:
        return _status_ok(responses).filter(F.col("source").isin("unified", "aggregator"))

    def rows(points: DataFrame, data_type: str, values: dict[str, Column]) -> DataFrame:
        absent = F.lit(None).cast("double")
        return points.filter(F.col("ts").isNotNull()).select(
            F.lit(data_type).alias("data_type"), "response_id", "pos", "exchange", "canonical",
            F.col("raw_timeframe").alias("timeframe"), "ts",
            *[values.get(c, absent).alias(c) for c in (*payloads.MEASURES, "open_interest")],
        )

    candles = payloads.candle_points(
        landed(tables.candle_responses(spark, root)), payloads.own_candle_text("ts", "timestamp"))
    interest = payloads.oi_points(
        landed(tables.oi_responses(spark, root)),
        payloads.own_oi_text(gateio=("t", "ts", "timestamp"), others=("ts", "timestamp"))).filter(_has_venue_amount())
    bars = {m: F.col(m) for m in payloads.MEASURES} | {"volume": F.coalesce("volume", F.lit(0.0))}
    level = {"open_interest": F.coalesce("open_interest", "open_interest_value", F.lit(0.0))}
    return rows(candles, "ohlcv", bars).unionByName(rows(interest, "open_interest", level))


def normalize_mixed_feed(
    spark: SparkSession, root: str, row_function: Callable[[DataFrame], DataFrame] | None = None,
    lake_dir: str | None = None, providers: Mapping[str, Provider] = PROVIDERS,
) -> DataFrame:
    """Normalise a mixed landing table in one pass by each row's provider.

    unified: every point as harmonised; aggregator: strict history points;
    vendor: points with time and all prices; ``providers`` can hold more.  Unknown
    providers (case matters) are written to rejects with reason ``unknown_provider``.
    ``row_function`` is an optional user transform applied to the normalised rows.
    """
    responses = _status_ok(tables.candle_responses(spark, root))
    unknown = responses.filter(~is_known(providers))
    base = lake_dir.rstrip("/") if lake_dir else run_folder(spark, "normalize_mixed_feed")
    unknown.withColumn("reason", F.lit("unknown_provider")).write.mode("append").parquet(f"{base}/rejects/providers")
    out = provider_candles(responses, providers).select(
        "response_id", "pos", "source", _safe_ts(F.col("time_ms")).alias("ts"), *payloads.MEASURES)
    return out.transform(row_function) if row_function is not None else out


def _utc(text: str):
    return F.lit(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def _scan(responses: DataFrame, exchange, market_type, symbol, timeframe) -> DataFrame:
    return responses.filter(
        (F.col("source") == "unified") & (F.col("http_status") == 200) & (F.col("exchange") == exchange)
        & (F.col("market_type") == market_type) & (F.col("symbol") == symbol) & (F.col("timeframe") == timeframe)
    )


def scan_raw_candles(
    spark: SparkSession, root: str, exchange: str = "binance", market_type: str = "linear_perpetual",
    symbol: str = "BTCUSDT", timeframe: str = "1h", start: str = "2024-02-01 00:00:00", limit: int = 1000,
) -> DataFrame:
    """Raw unified candle points of one instrument from ``start``, at most ``limit`` by time.

    A point repeated across responses keeps the latest fetch.  The response
    filter is pushed into the scan, so only that instrument's payloads are parsed.
    """
    pts = payloads.candle_points(_scan(tables.candle_responses(spark, root), exchange, market_type, symbol, timeframe))
    pts = pts.filter(F.col("reason").isNull() & (F.col("ts") >= _utc(start)))
    cols = ["open", "high", "low", "close", "volume"]
    best = pts.groupBy("ts").agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "response_id")).alias("w"))
    return best.select("ts", *[F.col(f"w.{c}").alias(c) for c in cols]).orderBy("ts").limit(limit)


def scan_raw_open_interest(
    spark: SparkSession, root: str, exchange: str = "binance", market_type: str = "linear_perpetual",
    symbol: str = "BTCUSDT", timeframe: str = "1h", start: str = "2024-02-01 00:00:00", limit: int = 500,
) -> DataFrame:
    pts = payloads.oi_points(_scan(tables.oi_responses(spark, root), exchange, market_type, symbol, timeframe))
    pts = pts.filter(F.col("reason").isNull() & (F.col("ts") >= _utc(start)))
    cols = ["open_interest", "open_interest_value"]
    best = pts.groupBy("ts").agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "response_id")).alias("w"))
    return best.select("ts", *[F.col(f"w.{c}").alias(c) for c in cols]).orderBy("ts").limit(limit)


HISTORY_KEYS = ("t", "o", "h", "l", "c", "v")


def scan_history_range(
    spark: SparkSession, root: str, data_type: str = "ohlcv", start: int = 1706745600, end: int = 1709251200,
) -> DataFrame:
    """Aggregator history points of every series with start <= t <= end (epoch seconds).

    Envelopes are concatenated; repeats across responses are kept, each tagged
    with its response and 0-based position.
    """
    table = tables.candle_responses if data_type == "ohlcv" else tables.oi_responses
    responses = _status_ok(table(spark, root)).filter(F.col("source") == "aggregator")
    pts = payloads.exploded_points(
        responses, keep=["response_id", "symbol", "timeframe"],
        convert=lambda p: F.struct(as_struct(p, HISTORY_KEYS).alias("m"), as_list(p).alias("a")),
    )
    t = text_number(F.col("p.m.t")).try_cast("bigint")
    out = pts.select("response_id", "pos", "symbol", "timeframe", t.alias("t"),
                     *[text_number(F.col(f"p.m.{k}")).alias(k) for k in ("o", "h", "l", "c", "v")])
    return out.filter(F.col("t").between(start, end))


def validate_candles(spark: SparkSession, root: str, allow_zero_volume: bool = False) -> DataFrame:
    """Every parsed candle point against the record rules, failures in a fixed order."""
    pts = payloads.candle_points(tables.candle_responses(spark, root))
    return validate.validate_candle_points(pts, allow_zero_volume)


def validate_open_interest(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Every parsed OI point against the record rules, settlement checks included.

    Bybit points without an amount are no open-interest points and give no row.
    """
    return validate.validate_oi_points(stages.oi_points(spark, root).filter((F.col("source") != "unified") | _has_venue_amount()), strict)


def validate_trades(spark: SparkSession, root: str, allow_zero_quantity: bool = False) -> DataFrame:
    """Every landed trade against the trade rules, failures in a fixed order."""
    return trades.validate_ticks(tables.trade_ticks(spark, root), allow_zero_quantity)


def _present(v: Column, key: str) -> Column:
    """The key exists in the object; a JSON null value still counts as present."""
    return F.try_variant_get(v, f"$.{key}", "variant").isNotNull()


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def envelope_error(doc: Column, data_type: Column) -> Column:
    """First structural error of an aggregator payload, null when well formed."""
    items = F.try_variant_get(doc, "$", "array<variant>")
    data = F.try_variant_get(doc, "$.data", "array<variant>")

    def lacks(point: Column, keys: tuple[str, ...]) -> Column:
        ok = F.lit(True)
        for k in keys:
            ok = ok & _present(point, k)
        return ~ok

    def item_error(it: Column) -> Column:
        history = F.try_variant_get(it, "$.history", "array<variant>")
        first = F.try_element_at(history, F.lit(1))
        return (
            F.when(~_is_object(it), F.lit("not_object"))
            .when(~_present(it, "symbol"), F.lit("missing_symbol"))
            .when(history.isNull(), F.lit("missing_history"))
            .when((F.size(history) > 0) & lacks(first, ("t", "o", "h", "l", "c")), F.lit("missing_fields"))
        )

    list_error = F.try_element_at(F.filter(F.transform(items, item_error), lambda e: e.isNotNull()), F.lit(1))
    first_data = F.try_element_at(data, F.lit(1))
    data_keys_candle = ("t", "o", "h", "l", "c", "v")
    data_error = (
        F.when(data.isNull(), F.lit("missing_data"))
        .when((F.size(data) > 0) & (data_type == "ohlcv") & lacks(first_data, data_keys_candle), F.lit("missing_fields"))
        .when((F.size(data) > 0) & (data_type != "ohlcv") & lacks(first_data, ("t", "o")), F.lit("missing_fields"))
    )
    return F.when(doc.isNull(), F.lit("bad_json")).when(items.isNotNull(), list_error).otherwise(data_error)


def validate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Audit every aggregator response with status 200 for a well-formed envelope."""
    out = None
    for data_type, table in (("ohlcv", tables.candle_responses), ("open_interest", tables.oi_responses)):
        r = _status_ok(table(spark, root)).filter(F.col("source") == "aggregator")
        r = r.select("response_id", F.lit(data_type).alias("data_type"), F.try_parse_json("payload").alias("doc"))
        r = r.select("data_type", "response_id", envelope_error(F.col("doc"), F.col("data_type")).alias("error"))
        out = r if out is None else out.unionByName(r)
    return out.select("data_type", "response_id", F.col("error").isNull().alias("valid"), "error")


def truncation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Responses whose point count hits (or nearly hits) the requested limit."""
    out = None
    for data_type, table in (("ohlcv", tables.candle_responses), ("open_interest", tables.oi_responses)):
        r = payloads.with_document(table(spark, root)).filter(F.col("response_reason").isNull())
        r = r.select(
            F.lit(data_type).alias("data_type"), "response_id",
            payloads.point_count(F.col("doc"), F.col("source")).alias("points"), "requested_limit",
        )
        out = r if out is None else out.unionByName(r)
    truncated = F.col("points") >= F.col("requested_limit")
    near = (F.col("points") >= F.col("requested_limit") * 0.95) & ~truncated
    return out.select("data_type", "response_id", "points", "requested_limit",
                      truncated.alias("truncated"), near.alias("near_limit"))


def align_to_timeframe(spark: SparkSession, root: str) -> DataFrame:
    """Snap every parsed bar to its timeframe grid and flag off-grid bars."""
    pts = stages.candle_points(spark, root).filter(F.col("reason").isNull())
    secs = timeframe_seconds(canonical_timeframe(F.col("timeframe")))
    aligned = floor_to_grid(F.col("ts"), secs)
    return pts.select("response_id", "pos", "timeframe", "ts", aligned.alias("aligned"),
                      (aligned != F.col("ts")).alias("off_grid"))


def standardize_timeframes(spark: SparkSession, root: str) -> DataFrame:
    """Every landed timeframe label with canonical form, seconds and aggregator interval."""
    raw = (
        tables.candle_responses(spark, root).select(F.col("timeframe").alias("raw"))
        .unionByName(tables.oi_responses(spark, root).select(F.col("timeframe").alias("raw")))
        .distinct()
    )
    canon = canonical_timeframe(F.col("raw"))
    return raw.select(
        "raw", canon.alias("canonical"), timeframe_seconds(canon).alias("seconds"),
        aggregator_interval(canon).alias("interval"), canon.isNotNull().alias("valid"),
    )


def standardize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Mixed time values (epoch seconds, epoch ms, ISO text) as UTC instants and epoch ms."""
    metrics = tables.asset_metrics(spark, root).select(
        F.lit("metrics").alias("source"), F.col("row_id").alias("id"), F.col("time").alias("raw")
    )
    ticks = tables.trade_ticks(spark, root).select(
        F.lit("trades").alias("source"), F.col("tick_id").alias("id"), F.col("ts_ms").cast("string").alias("raw")
    )
    both = metrics.unionByName(ticks).withColumn("ts", parse_time_text(F.col("raw")))
    return both.select("source", "id", "raw", "ts", F.unix_millis("ts").alias("ms"))


# Reference SQL (DuckDB) over the landed tables, used to check the jobs above.
STANDARDIZE_TIMEFRAMES_SQL = """
WITH raw AS (
    SELECT DISTINCT timeframe AS raw FROM candle_responses
    UNION SELECT DISTINCT timeframe FROM oi_responses
), mapped AS (
    SELECT raw, CASE raw
        WHEN '1m' THEN '1m' WHEN '5m' THEN '5m' WHEN '15m' THEN '15m' WHEN '30m' THEN '30m'
        WHEN '1h' THEN '1h' WHEN '4h' THEN '4h' WHEN '1d' THEN '1d'
        WHEN '1min' THEN '1m' WHEN '5min' THEN '5m' WHEN '15min' THEN '15m' WHEN '30min' THEN '30m'
        WHEN '1hour' THEN '1h' WHEN '4hour' THEN '4h' WHEN 'daily' THEN '1d' END AS canonical
    FROM raw
)
SELECT raw, canonical,
       CASE right(canonical, 1) WHEN 'm' THEN 60 WHEN 'h' THEN 3600 WHEN 'd' THEN 86400 END
           * TRY_CAST(left(canonical, length(canonical) - 1) AS BIGINT) AS seconds,
       CASE canonical WHEN '1m' THEN '1min' WHEN '5m' THEN '5min' WHEN '15m' THEN '15min' WHEN '30m' THEN '30min'
                      WHEN '1h' THEN '1hour' WHEN '4h' THEN '4hour' WHEN '1d' THEN 'daily' END AS interval,
       canonical IS NOT NULL AS valid
FROM mapped
"""

VALIDATE_TRADES_SQL = """
WITH typed AS (
    SELECT tick_id, side, ts_ms,
           CASE WHEN isfinite(TRY_CAST(price AS DOUBLE)) THEN TRY_CAST(price AS DOUBLE) END AS p,
           CASE WHEN isfinite(TRY_CAST(amount AS DOUBLE)) THEN TRY_CAST(amount AS DOUBLE) END AS q
    FROM trade_ticks
), checked AS (
    SELECT tick_id,
           list_filter([CASE WHEN p IS NULL THEN 'null_price' END, CASE WHEN q IS NULL THEN 'null_amount' END,
                        CASE WHEN side IS NULL THEN 'null_side' END, CASE WHEN ts_ms IS NULL THEN 'null_ts_ms' END],
                       lambda x: x IS NOT NULL) AS nulls,
           list_filter([CASE WHEN p <= 0 THEN 'non_positive_price' END, CASE WHEN q < 0 THEN 'negative_quantity' END,
                        CASE WHEN q = 0 THEN 'zero_quantity' END,
                        CASE WHEN side NOT IN ('buy', 'sell') THEN 'bad_side' END,
                        CASE WHEN ts_ms NOT BETWEEN 1262304000000 AND 4102444800000 THEN 'bad_timestamp' END],
                       lambda x: x IS NOT NULL) AS rules
    FROM typed
)
SELECT tick_id, len(CASE WHEN len(nulls) > 0 THEN nulls ELSE rules END) = 0 AS valid,
       CASE WHEN len(nulls) > 0 THEN nulls ELSE rules END AS errors
FROM checked
"""
