"""Bronze: parsed points per source, one row per series and time, gated by day.

Repeats (a range fetched again later) keep the latest ``fetched_at``, then the
larger ``response_id``, then the later position in the payload.  The gate then drops every (source, series, UTC day)
holding a bad bar.  Both steps are keyed by (source, series, day), so the rows
are shuffled once on that key and the de-duplicating aggregate and the gate
window reuse the same partitioning: one exchange for the whole load.  A day of
one series is bounded in size, so a hot series spreads over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["exchange", "canonical", "market_type", "settlement_currency", "timeframe"]
SOURCE_SERIES = ["source", *SERIES]
DAY_GROUP = [*SOURCE_SERIES, "day"]
CANDLE_MEASURES = ["open", "high", "low", "close", "volume"]
OI_MEASURES = ["open_interest", "open_interest_value", "long_oi", "short_oi", "long_short_ratio"]


def _latest_per_key(points: DataFrame, measures: list[str]) -> DataFrame:
    carried = [*measures, "response_id", "fetched_at", "symbol", "pos"]
    staged = points.filter(F.col("reason").isNull()).withColumn("day", F.to_date("ts")).repartition(*DAY_GROUP)
    # Ties inside one response (a time listed twice) go to the later position.
    winner = F.max_by(F.struct(*carried), F.struct("fetched_at", "response_id", "pos"))
    return staged.groupBy(*DAY_GROUP, "ts").agg(winner.alias("w")).select(
        *DAY_GROUP, "ts", *[F.col(f"w.{c}").alias(c) for c in carried]
    )


def candle_bad_bar():
    prices = [F.col(c) <= 0 for c in ("open", "high", "low", "close")]
    bad = prices[0] | prices[1] | prices[2] | prices[3] | (F.col("volume") < 0) | (F.col("high") < F.col("low"))
    return F.coalesce(bad, F.lit(True))


def oi_bad_point():
    return F.coalesce(F.col("open_interest") < 0, F.lit(True))


def deduplicated_candles(points: DataFrame) -> DataFrame:
    """Complete candle points, one per (source, series, ts), before the gate."""
    return _latest_per_key(points, CANDLE_MEASURES)


def deduplicated_open_interest(points: DataFrame) -> DataFrame:
    return _latest_per_key(points, OI_MEASURES)


def with_verdict(rows: DataFrame, bad) -> DataFrame:
    """Set ``accepted``: whether the row's (source, series, day) has no bad bar."""
    return rows.withColumn("accepted", F.max(bad.cast("int")).over(Window.partitionBy(*DAY_GROUP)) == 0)


def _gate(rows: DataFrame, bad) -> DataFrame:
    return with_verdict(rows, bad).filter("accepted").drop("accepted")


def bronze_candles(points: DataFrame) -> DataFrame:
    """Bronze candle rows: de-duplicated, then whole days with a bad bar dropped."""
    return _gate(deduplicated_candles(points), candle_bad_bar())


def bronze_open_interest(points: DataFrame) -> DataFrame:
    """Bronze open-interest rows: de-duplicated, days with a negative amount dropped."""
    return _gate(deduplicated_open_interest(points), oi_bad_point())


def gate_report(rows: DataFrame, bad) -> DataFrame:
    """One row per (source, series, day): bars, bad bars and the verdict."""
    return rows.groupBy(*DAY_GROUP).agg(
        F.count("*").alias("bars"), F.count_if(bad).alias("bad_bars")
    ).withColumn("accepted", F.col("bad_bars") == 0)
