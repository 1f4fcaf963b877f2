"""Landed trades: parse, validate, drop replays, and bucket into candles.

A replayed trade lands again under a new ``tick_id`` with a later
``ingest_ts``; the first landing wins.  Replay removal is a hash aggregate on
(exchange, symbol, trade_id), so a hot symbol spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marketlake.functions.time import MAX_MS, MIN_MS, MS_THRESHOLD, floor_to_grid

TRADE_KEY = ["exchange", "symbol", "trade_id"]


def parsed_ticks(ticks: DataFrame) -> DataFrame:
    """Typed fields of every tick plus its rejection errors.

    ``side`` is trimmed and lower-cased; price and amount parse as decimals;
    ``ts_ms`` up to 10^10 is seconds, larger is ms.  ``errors`` is empty for a
    valid tick.
    """
    side = F.lower(F.trim("side"))
    price = F.trim("price").try_cast("decimal(20,8)")
    qty = F.trim("amount").try_cast("decimal(20,8)")
    ms = F.when(F.col("ts_ms") <= MS_THRESHOLD, F.col("ts_ms") * 1000).otherwise(F.col("ts_ms"))
    typed = ticks.select(
        "tick_id", "exchange", "symbol", "trade_id", "ts_ms", "side", "price", "amount", "cost", "ingest_ts",
        side.alias("side_norm"), price.alias("price_dec"), qty.alias("quantity"), ms.alias("ms"),
    )
    errors = F.array_compact(F.array(
        F.when(F.col("price_dec").isNull(), F.lit("bad_price")),
        F.when(F.col("price_dec") <= 0, F.lit("non_positive_price")),
        F.when(F.col("quantity").isNull(), F.lit("bad_amount")),
        F.when(F.col("quantity") <= 0, F.lit("non_positive_quantity")),
        F.when(~F.coalesce(F.col("side_norm").isin("buy", "sell"), F.lit(False)), F.lit("bad_side")),
        F.when(F.col("ms").isNull(), F.lit("missing_time")),
        F.when(~F.col("ms").between(MIN_MS, MAX_MS), F.lit("bad_timestamp")),
    ))
    return typed.withColumn("errors", errors)


def quote_amount(price: Column, qty: Column, cost: Column) -> Column:
    return F.coalesce(cost.try_cast("decimal(20,2)"), F.round(price * qty, 2).try_cast("decimal(20,2)"))


def clean_trades(ticks: DataFrame) -> DataFrame:
    """One row per (exchange, symbol, trade_id) among valid ticks, first landing kept."""
    valid = parsed_ticks(ticks).filter(F.size("errors") == 0)
    cols = ["ts", "price", "quantity", "quote_amount", "side", "tick_id", "ingest_ts"]
    shaped = valid.select(
        *TRADE_KEY,
        F.timestamp_millis("ms").alias("ts"),
        F.col("price_dec").alias("price"),
        "quantity",
        quote_amount(F.col("price_dec"), F.col("quantity"), F.col("cost")).alias("quote_amount"),
        F.col("side_norm").alias("side"),
        "tick_id",
        "ingest_ts",
    )
    return (
        shaped.groupBy(*TRADE_KEY)
        .agg(F.min_by(F.struct(*cols), F.struct("ingest_ts", "tick_id")).alias("w"))
        .select(*TRADE_KEY, *[F.col(f"w.{c}").alias(c) for c in cols])
    )


def rejected_ticks(ticks: DataFrame, counts: Observation | None = None) -> DataFrame:
    """Invalid ticks with their errors.

    ``counts`` takes the number of all ticks (``processed``), of those with every field
    typed (``normalized``) and of valid ones (``valid``) while the rows are computed.
    """
    parsed = parsed_ticks(ticks)
    if counts is not None:
        complete = (
            F.col("price_dec").isNotNull() & F.col("quantity").isNotNull() & F.col("ms").isNotNull()
            & F.coalesce(F.col("side_norm").isin("buy", "sell"), F.lit(False))
        )
        parsed = parsed.observe(
            counts,
            F.count("*").alias("processed"),
            F.count_if(complete).alias("normalized"),
            F.count_if(complete & (F.size("errors") == 0)).alias("valid"),
        )
    return parsed.filter(F.size("errors") > 0).select(
        "tick_id", "exchange", "symbol", "trade_id", "ts_ms", "side", "price", "amount", "cost", "ingest_ts", "errors"
    )


def validate_ticks(ticks: DataFrame, allow_zero_quantity: bool = False) -> DataFrame:
    """The trade record rules, with every failure listed in a fixed order.

    Price and amount parse as numbers ('NaN', empty and non-numeric are null).
    Null fields give only their ``null_<field>`` errors.  Otherwise:
    non_positive_price, negative_quantity, zero_quantity (unless allowed),
    bad_side (exactly 'buy' or 'sell' passes), bad_timestamp (``ts_ms`` read
    as ms outside 2010..2100).
    """
    price = F.col("price").try_cast("double")
    amount = F.col("amount").try_cast("double")
    price = F.when(~F.isnan(price) & (F.abs(price) < F.lit(float("inf"))), price)
    amount = F.when(~F.isnan(amount) & (F.abs(amount) < F.lit(float("inf"))), amount)
    typed = ticks.select("tick_id", price.alias("p"), amount.alias("q"), "side", "ts_ms")
    nulls = F.array_compact(F.array(
        F.when(F.col("p").isNull(), F.lit("null_price")),
        F.when(F.col("q").isNull(), F.lit("null_amount")),
        F.when(F.col("side").isNull(), F.lit("null_side")),
        F.when(F.col("ts_ms").isNull(), F.lit("null_ts_ms")),
    ))
    rules = F.array_compact(F.array(
        F.when(F.col("p") <= 0, F.lit("non_positive_price")),
        F.when(F.col("q") < 0, F.lit("negative_quantity")),
        F.when(F.col("q") == 0, F.lit("zero_quantity")) if not allow_zero_quantity else F.lit(None).cast("string"),
        F.when(~F.col("side").isin("buy", "sell"), F.lit("bad_side")),
        F.when(~F.col("ts_ms").between(MIN_MS, MAX_MS), F.lit("bad_timestamp")),
    ))
    errors = F.when(F.size(nulls) > 0, nulls).otherwise(rules)
    return typed.select("tick_id", (F.size(errors) == 0).alias("valid"), errors.alias("errors"))


def trade_candles(trades: DataFrame, seconds: int) -> DataFrame:
    """Candles per (exchange, symbol, bucket) from clean trades.

    Open is the earliest trade (ties: smallest trade_id as text), close the
    latest (ties: largest trade_id).  Partial aggregation combines map-side
    before the shuffle, so a hot symbol costs one small row per task.
    """
    bucket = floor_to_grid(F.col("ts"), F.lit(seconds))
    return (
        trades.withColumn("bucket", bucket)
        .groupBy("exchange", "symbol", "bucket")
        .agg(
            F.min_by("price", F.struct("ts", "trade_id")).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", F.struct("ts", "trade_id")).alias("close"),
            F.sum("quantity").cast("decimal(30,8)").alias("volume"),
            F.sum("quote_amount").cast("decimal(30,2)").alias("quote_volume"),
            F.count("*").alias("trades"),
        )
    )
