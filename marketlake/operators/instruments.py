"""The instrument dimension: current listings, derived fields and symbol rules.

Listings land with repeats (a listing re-published under a new id with later
``updated_at``) and with settlement missing.  ``current_listings`` reduces
them to one row per natural key; everything else reads from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.joins import small_side

NATURAL_KEY = ["canonical", "exchange", "market_type", "settlement_currency"]


def filled_settlement(settlement: Column, canonical: Column, market_type: Column, quote: Column) -> Column:
    """Settlement as landed, else the base for inverse contracts, else the quote."""
    return F.coalesce(
        settlement,
        F.when(market_type == "inverse_perpetual", canonical),
        quote,
    )


def with_settlement(instruments: DataFrame) -> DataFrame:
    return instruments.withColumn(
        "settlement_currency",
        filled_settlement(F.col("settlement_currency"), F.col("canonical"), F.col("market_type"), F.col("quote_currency")),
    )


def current_listings(instruments: DataFrame) -> DataFrame:
    """One row per (canonical, exchange, market_type, settlement).

    Values come from the latest ``updated_at`` (ties: larger ``instrument_id``);
    ``created_at`` is the key's earliest, ``updated_at`` its latest.
    ``asset_class`` is trimmed and lower-cased.
    """
    rows = with_settlement(instruments).withColumn("asset_class", F.lower(F.trim("asset_class")))
    value_cols = [
        "instrument_id", "native_symbol", "asset_class", "tick_size", "min_lot_size", "is_active",
        "is_major", "quote_currency", "endpoint_symbols", "listing_pos",
    ]
    winner = F.max_by(F.struct(*value_cols), F.struct("updated_at", "instrument_id"))
    return (
        rows.groupBy(*NATURAL_KEY)
        .agg(winner.alias("w"), F.min("created_at").alias("created_at"), F.max("updated_at").alias("updated_at"))
        .select(*NATURAL_KEY, *[F.col(f"w.{c}").alias(c) for c in value_cols], "created_at", "updated_at")
    )


DIMENSION_COLUMNS = [
    "canonical", "exchange", "market_type", "settlement_currency", "native_symbol", "asset_class",
    "tick_size", "min_lot_size", "is_active", "is_major", "created_at", "updated_at",
]


# A listing has its own symbol plus one per endpoint (ohlcv, open_interest, trades, aggregator).
SYMBOLS_PER_LISTING = 5


def settlement_lookups(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settlement lookups for responses that landed without one, built from the dimension.

    ``by_symbol`` maps (exchange, market_type, canonical, symbol) to the
    settlement of the listing whose own or endpoint symbol is that symbol;
    ``by_series`` maps (exchange, market_type, canonical) to the settlement of
    the first listing.  Ties go to the earliest listing position, then the
    smaller id.  Both grow with the universe, not with the landed data.
    """
    rank = F.struct(F.coalesce("listing_pos", F.lit(2**31 - 1)).alias("p"), "instrument_id")
    symbols = listings.select(
        "exchange", "market_type", "canonical", "settlement_currency", rank.alias("rank"),
        F.explode(F.array_distinct(F.concat(F.array("native_symbol"), F.map_values("endpoint_symbols")))).alias("symbol"),
    ).filter(F.col("symbol").isNotNull())
    by_symbol = symbols.groupBy("exchange", "market_type", "canonical", "symbol").agg(
        F.min_by("settlement_currency", "rank").alias("symbol_settlement")
    )
    by_series = listings.groupBy("exchange", "market_type", "canonical").agg(
        F.min_by("settlement_currency", rank).alias("series_settlement")
    )
    return by_symbol, by_series


def fill_response_settlement(responses: DataFrame, listings: DataFrame) -> DataFrame:
    """Fill ``settlement_currency`` of landed responses that lack one.

    Inverse contracts settle in the base.  Others take the settlement of a
    current listing on the same exchange, market type and asset, preferring a
    listing whose own or endpoint symbol equals the landed symbol, then the
    earliest listing position, then the smaller id.  The lookups come from the
    dimension alone and are joined with a checked broadcast.
    """
    by_symbol, by_series = settlement_lookups(listings)
    joined = (
        responses.join(small_side(by_symbol, expansion=SYMBOLS_PER_LISTING), ["exchange", "market_type", "canonical", "symbol"], "left")
        .join(small_side(by_series), ["exchange", "market_type", "canonical"], "left")
    )
    filled = F.coalesce(
        F.col("settlement_currency"),
        F.when(F.col("market_type") == "inverse_perpetual", F.col("canonical")),
        F.col("symbol_settlement"),
        F.col("series_settlement"),
    )
    return joined.withColumn("settlement_currency", filled).drop("symbol_settlement", "series_settlement")


# Linear settlements the aggregator lists per exchange; any other is treated as USDT.
AGGREGATOR_LINEAR_SETTLEMENTS = {"binance": ("USDT", "USDC", "BUSD")}
AGGREGATOR_DEFAULT_LINEAR_SETTLEMENTS = ("USDT", "USDC")


def aggregator_symbol(canonical: Column, exchange: Column, market_type: Column, settlement: Column) -> Column:
    """The aggregator's contract symbol, null where it has no rule."""
    b = F.upper(canonical)
    listed = F.when(exchange == "binance", settlement.isin(*AGGREGATOR_LINEAR_SETTLEMENTS["binance"])).otherwise(
        settlement.isin(*AGGREGATOR_DEFAULT_LINEAR_SETTLEMENTS)
    )
    s = F.when(F.coalesce(listed, F.lit(False)), settlement).otherwise(F.lit("USDT"))
    linear = (
        F.when(exchange == "binance", F.concat(b, s, F.lit("_PERP.A")))
        .when(exchange == "bybit", F.concat(b, s, F.lit(".6")))
        .when(exchange == "gateio", F.concat(b, F.lit("_"), s, F.lit(".Y")))
        .when(exchange == "huobi", F.concat(b, s, F.lit("_PERP.4")))
        .when(exchange == "okx", F.concat(b, s, F.lit("_PERP.3")))
    )
    inverse = (
        F.when(exchange == "binance", F.concat(b, F.lit("USD_PERP.A")))
        .when(exchange == "bybit", F.concat(b, F.lit("USD.6")))
        .when(exchange == "gateio", F.concat(b, F.lit("_USD.Y")))
        .when(exchange == "huobi", F.concat(b, F.lit("USD.4")))
        .when(exchange == "okx", F.concat(b, F.lit("USD.3")))
        .when(exchange == "deribit", F.concat(b, F.lit("-USD.2")))
    )
    return F.when(market_type == "linear_perpetual", linear).when(market_type == "inverse_perpetual", inverse)


def native_symbol(canonical: Column, exchange: Column, market_type: Column, settlement: Column) -> Column:
    """The exchange's own symbol; an exchange without a rule uses Binance's."""
    b = canonical
    s = F.when(market_type == "inverse_perpetual", F.lit("USD")).otherwise(F.coalesce(settlement, F.lit("USDT")))
    spot = market_type == "spot"
    binance = F.when(spot, F.concat(b, F.lit("USDT"))).otherwise(F.concat(b, s))
    return (
        F.when(exchange == "bybit", F.when(market_type == "inverse_perpetual", F.concat(b, F.lit("USD"))).otherwise(F.concat(b, F.lit("USDT"))))
        .when(exchange == "gateio", F.concat(b, F.lit("_"), s))
        .when(exchange == "huobi", F.when(spot, F.concat(F.lower(b), F.lit("usdt"))).otherwise(F.concat(b, F.lit("_"), s)))
        .when(
            exchange == "okx",
            F.when(spot, F.concat(b, F.lit("-USDT")))
            .when(market_type == "inverse_perpetual", F.concat(b, F.lit("-USD-SWAP")))
            .otherwise(F.concat(b, F.lit("-"), s, F.lit("-SWAP"))),
        )
        .when(exchange == "kraken", F.when(spot, F.concat(F.lit("X"), b, F.lit("ZUSD"))).otherwise(F.concat(F.lit("PF_X"), b, F.lit("USD"))))
        .otherwise(binance)
    )


def venue_of(exchange: Column, market_type: Column) -> Column:
    """Binance splits its derivatives into USD-margined and coin-margined venues."""
    return (
        F.when((exchange == "binance") & (market_type == "linear_perpetual"), F.lit("binance_usdm"))
        .when((exchange == "binance") & (market_type == "inverse_perpetual"), F.lit("binance_coinm"))
        .otherwise(exchange)
    )


def derived_fields(instruments: DataFrame) -> DataFrame:
    settlement = filled_settlement(F.col("settlement_currency"), F.col("canonical"), F.col("market_type"), F.col("quote_currency"))
    is_derivative = F.col("market_type") != "spot"
    is_perpetual = F.col("market_type").endswith("_perpetual")
    venue = venue_of(F.col("exchange"), F.col("market_type"))
    pair = F.concat(F.col("canonical"), F.lit("/"), F.col("quote_currency"))
    return instruments.select(
        "instrument_id",
        settlement.alias("settlement"),
        is_derivative.alias("is_derivative"),
        is_perpetual.alias("is_perpetual"),
        venue.alias("venue"),
        F.concat(venue, F.lit(":"), F.col("instrument_id").cast("string")).alias("venue_key"),
        F.when(is_derivative, F.concat(pair, F.lit(":"), settlement)).otherwise(pair).alias("unified"),
        F.when(is_perpetual, F.concat(F.col("canonical"), F.col("quote_currency"), F.lit("_PERP_"), F.upper(venue))).alias("perp_label"),
    )


# Default aggregator contracts of every asset: (exchange, market_type, settlement, or None for the base).
DEFAULT_CONTRACTS = (
    ("binance", "linear_perpetual", "USDT"), ("binance", "inverse_perpetual", None),
    ("bybit", "linear_perpetual", "USDT"), ("bybit", "inverse_perpetual", None),
    ("gateio", "linear_perpetual", "USDT"), ("gateio", "inverse_perpetual", None),
    ("huobi", "linear_perpetual", "USDT"), ("huobi", "inverse_perpetual", None),
    ("binance", "linear_perpetual", "USDC"), ("bybit", "linear_perpetual", "USDC"),
    ("binance", "linear_perpetual", "BUSD"),
)


def expand_contracts(assets: DataFrame) -> DataFrame:
    """Every default contract of each asset, by a generator (no join)."""
    rules = F.array(*[
        F.struct(F.lit(e).alias("exchange"), F.lit(m).alias("market_type"), F.lit(s).cast("string").alias("s"))
        for e, m, s in DEFAULT_CONTRACTS
    ])
    out = assets.select("canonical", F.explode(rules).alias("r")).select(
        "canonical", "r.exchange", "r.market_type",
        F.coalesce(F.col("r.s"), F.col("canonical")).alias("settlement_currency"),
    )
    return out.withColumn(
        "symbol", aggregator_symbol(F.col("canonical"), F.col("exchange"), F.col("market_type"), F.col("settlement_currency"))
    )


# What each source can fetch: asset classes, venues and market types (None: any).
SOURCE_CAPABILITIES = {
    "unified": {"asset_classes": ("crypto",), "venues": None, "active_venues_only": True,
                "market_types": None},
    "aggregator": {"asset_classes": ("crypto",), "venues": ("binance", "bybit", "gateio", "huobi", "okx"),
                   "active_venues_only": False, "market_types": ("linear_perpetual", "inverse_perpetual")},
    "vendor": {"asset_classes": ("crypto",), "venues": None, "active_venues_only": False, "market_types": ("spot",)},
}


def eligible(instruments: DataFrame, venues: DataFrame, source: str) -> DataFrame:
    """Active listings whose asset class, venue and market type the source serves."""
    cap = SOURCE_CAPABILITIES.get(source)
    if cap is None:
        return instruments.filter(F.lit(False))
    base = instruments.filter(
        F.coalesce(F.col("is_active"), F.lit(False))
        & F.lower(F.trim("asset_class")).isin(*cap["asset_classes"])
    )
    if cap["market_types"] is not None:
        base = base.filter(F.col("market_type").isin(*cap["market_types"]))
    if cap["venues"] is not None:
        base = base.filter(F.col("exchange").isin(*cap["venues"]))
    if cap["active_venues_only"]:
        active = venues.filter(F.col("is_active")).select(F.col("name").alias("exchange"))
        base = base.join(small_side(active), "exchange", "left_semi")
    return base
