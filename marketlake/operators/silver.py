"""Silver: one validated row per series and time across all sources, in decimals.

The winner of a key is the row of the latest response (``fetched_at``), then
the preferred source.  De-duplication is a hash aggregate on the full key
(series and ts), so no single series lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.bronze import SERIES

KEY = [*SERIES, "ts"]

# Source preference on equal fetch times, best first.
CANDLE_SOURCE_ORDER = ("unified", "aggregator", "vendor")
OI_SOURCE_ORDER = ("unified", "aggregator")


def source_rank(order: tuple[str, ...], column: str = "source") -> Column:
    """Higher is preferred: the first source of ``order`` ranks highest, unknown ones 0."""
    expr = F.lit(0)
    for i, name in enumerate(order):
        expr = F.when(F.col(column) == name, F.lit(len(order) - i)).otherwise(expr)
    return expr


def _too_large() -> Column:
    large = F.lit(False)
    for c in ("open", "high", "low", "close", "volume"):
        large = large | (F.col(c).isNotNull() & F.col(c).try_cast("decimal(20,8)").isNull())
    return large


def candle_record_valid() -> Column:
    """Record rules: high >= low, no negative price, volume > 0, and all fit DECIMAL(20,8).

    A zero price passes.
    """
    ok = (F.col("high") >= F.col("low")) & (F.col("volume") > 0) & ~_too_large()
    for c in ("open", "high", "low", "close"):
        ok = ok & (F.col(c) >= 0)
    return F.coalesce(ok, F.lit(False))


def candle_record_errors() -> Column:
    return F.array_compact(F.array(
        F.when(F.col("high") < F.col("low"), F.lit("high_below_low")),
        *[F.when(F.col(c) < 0, F.lit(f"negative_{c}")) for c in ("open", "high", "low", "close")],
        F.when(F.col("volume") < 0, F.lit("negative_volume")),
        F.when(F.col("volume") == 0, F.lit("zero_volume")),
        F.when(_too_large(), F.lit("too_large")),
    ))


def oi_record_errors() -> Column:
    return F.array_compact(F.array(
        F.when(~F.coalesce(F.col("open_interest") > 0, F.lit(False)), F.lit("no_open_interest")),
        F.when(F.col("long_oi") < 0, F.lit("negative_long_oi")),
        F.when(F.col("short_oi") < 0, F.lit("negative_short_oi")),
        F.when(F.col("long_short_ratio") <= 0, F.lit("bad_long_short_ratio")),
        F.when(~F.coalesce(F.length("settlement_currency").between(3, 4), F.lit(False)), F.lit("bad_settlement_currency")),
    ))


def oi_record_valid() -> Column:
    """Record rules: OI > 0; long and short not negative; ratio > 0 when present;
    settlement of 3 or 4 characters after upper-casing."""
    ok = (
        (F.col("open_interest") > 0)
        & F.coalesce(F.col("long_oi") >= 0, F.lit(True))
        & F.coalesce(F.col("short_oi") >= 0, F.lit(True))
        & F.coalesce(F.col("long_short_ratio") > 0, F.lit(True))
        & F.length(F.upper("settlement_currency")).between(3, 4)
    )
    return F.coalesce(ok, F.lit(False))


def _winner(rows: DataFrame, columns: list[str], order: tuple[str, ...], earliest: bool = False) -> DataFrame:
    ranked = rows.withColumn("_rank", source_rank(order))
    if earliest:
        pick = F.min_by(F.struct(*columns), F.struct("fetched_at", "response_id", (-F.col("_rank")).alias("r")))
    else:
        pick = F.max_by(F.struct(*columns), F.struct("fetched_at", "_rank", "response_id"))
    return ranked.groupBy(*KEY).agg(pick.alias("w")).select(*KEY, *[F.col(f"w.{c}").alias(c) for c in columns])


DEC8 = "decimal(20,8)"
DEC2 = "decimal(20,2)"
DEC4 = "decimal(10,4)"


def silver_candles(bronze: DataFrame, earliest: bool = False) -> DataFrame:
    """Silver candles from bronze rows of all sources.

    ``earliest`` keeps the first fetched version of each key instead of the
    latest (insert-ignore semantics).  Measures round half-up to 8 places;
    ``volume_unit`` is ``usd`` for aggregator rows, else ``base``.
    """
    valid = bronze.filter(candle_record_valid())
    cols = ["open", "high", "low", "close", "volume", "source", "fetched_at", "response_id"]
    win = _winner(valid, cols, CANDLE_SOURCE_ORDER, earliest=earliest)
    return win.select(
        *KEY,
        *[F.col(c).try_cast(DEC8).alias(c) for c in ("open", "high", "low", "close", "volume")],
        F.when(F.col("source") == "aggregator", F.lit("usd")).otherwise(F.lit("base")).alias("volume_unit"),
        F.col("source").alias("data_source"),
        "fetched_at",
        "response_id",
    )


def silver_open_interest(bronze: DataFrame) -> DataFrame:
    valid = bronze.filter(oi_record_valid())
    cols = [
        "open_interest", "open_interest_value", "long_oi", "short_oi", "long_short_ratio",
        "source", "fetched_at", "response_id",
    ]
    win = _winner(valid, cols, OI_SOURCE_ORDER)
    return win.select(
        *KEY,
        F.col("open_interest").try_cast(DEC8).alias("open_interest"),
        F.col("open_interest_value").try_cast(DEC2).alias("open_interest_value"),
        F.col("long_oi").try_cast(DEC2).alias("long_oi_usd"),
        F.col("short_oi").try_cast(DEC2).alias("short_oi_usd"),
        F.col("long_short_ratio").try_cast(DEC4).alias("long_short_ratio"),
        F.col("source").alias("data_source"),
        "fetched_at",
        "response_id",
    )
