"""Parse landed candle and open-interest responses into points.

Each response row holds a JSON payload in one of several provider shapes:

* unified (an exchange API): a list of ``[ts, o, h, l, c, v]`` arrays or of
  objects (``timestamp``/``id``, ``open`` ... ``volume``/``vol``); open
  interest as a list of objects in each venue's dialect;
* aggregator: a list of ``{symbol, history: [...]}`` envelopes (an item
  without ``history`` counts as one point itself), or ``{data: [...]}``;
  flat open-interest records also arrive as a plain list;
* vendor: ``{data: [...]}`` with ISO ``time`` or epoch ``timestamp``.

The payload is parsed once per response (``try_parse_json``), the point list
is built with higher-order functions and exploded with its 0-based position.
Every point carries a ``reason``: null when it yields a complete record,
otherwise the first of ``missing_time``, ``bad_time``, ``missing_field`` and
``bad_number``.  Nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.json import as_list, as_struct, elements, first_text, present_text, text_number
from marketlake.functions.time import epoch_to_ms, ms_in_range
from marketlake.functions.timeframes import timeframe_label

RESPONSE_COLUMNS = [
    "response_id", "source", "exchange", "canonical", "symbol", "market_type", "settlement_currency",
    "timeframe", "range_start", "range_end", "requested_limit", "http_status", "fetched_at",
]


def with_document(responses: DataFrame) -> DataFrame:
    """Parse the payload once and classify the response.

    ``response_reason`` is ``http_status`` (status not 200), ``empty_payload``
    (null payload) or ``bad_json`` (does not parse); null for a usable response.
    """
    doc = F.try_parse_json(F.col("payload"))
    out = responses.withColumn("doc", doc)
    reason = (
        F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("http_status"))
        .when(F.col("payload").isNull(), F.lit("empty_payload"))
        .when(F.col("doc").isNull(), F.lit("bad_json"))
    )
    return out.withColumn("response_reason", reason)


def point_list(doc: Column, source: Column) -> Column:
    """The flattened point list of a payload as ``ARRAY<VARIANT>``."""
    items = elements(doc)
    flattened = F.flatten(F.transform(items, lambda it: F.coalesce(elements(it, "$.history"), F.array(it))))
    return F.when(items.isNotNull(), F.when(source == "aggregator", flattened).otherwise(items)).otherwise(
        elements(doc, "$.data")
    )


def point_count(doc: Column, source: Column) -> Column:
    """Points in a parsed payload; 0 when it holds no point list."""
    return F.coalesce(F.size(point_list(doc, source)), F.lit(0))


def exploded_points(responses: DataFrame, keep: list[str] | None = None, convert=None) -> DataFrame:
    """One row per point of every usable response: response columns, ``pos``, ``p``.

    ``keep`` names the response columns to carry; the payload text itself is
    never copied onto points.  Only cheap response columns are filtered here
    (status and a present payload): an unparseable payload yields an empty
    point list, so the JSON is parsed exactly once.  ``convert`` maps each
    point variant to the form consumers read; it runs inside the generator's
    input, once per point, so later filters only read fields of the exploded
    value instead of re-evaluating the conversion.
    """
    cols = keep or RESPONSE_COLUMNS
    usable_responses = responses.filter((F.col("http_status") == 200) & F.col("payload").isNotNull())
    points = point_list(F.try_parse_json(F.col("payload")), F.col("source"))
    if convert is not None:
        points = F.transform(points, convert)
    return usable_responses.select(*cols, F.posexplode(points).alias("pos", "p"))


def _time_ms(t_text: Column, iso_text: Column | None = None) -> Column:
    """Epoch ms from epoch text (seconds or ms by magnitude), else from ISO text."""
    by_epoch = epoch_to_ms(text_number(t_text))
    out = F.when(present_text(t_text), by_epoch)
    if iso_text is not None:
        out = out.when(present_text(iso_text), F.unix_millis(F.try_to_timestamp(F.trim(iso_text))))
    return out


def _pick(*pairs: tuple[Column, Column], default: Column | None = None) -> Column:
    """``CASE WHEN cond THEN value ...`` over (cond, value) pairs."""
    expr = None
    for cond, value in pairs:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if default is None else expr.otherwise(default)


def _reason(has_time: Column, ms: Column, present: list[Column], numeric: list[Column]) -> Column:
    missing = F.lit(False)
    bad = F.lit(False)
    for p_ in present:
        missing = missing | ~p_
    for n_ in numeric:
        bad = bad | n_.isNull()
    return (
        F.when(~has_time, F.lit("missing_time"))
        .when(ms.isNull() | ~ms_in_range(ms), F.lit("bad_time"))
        .when(missing, F.lit("missing_field"))
        .when(bad, F.lit("bad_number"))
    )


POINT_COLUMNS = [c for c in RESPONSE_COLUMNS if c != "timeframe"] + ["raw_timeframe", "timeframe", "pos"]
MEASURES = ["open", "high", "low", "close", "volume"]

# Keys read from candle and open-interest point objects; every value is read as text.
CANDLE_KEYS = ("timestamp", "ts", "id", "t", "time", "open", "high", "low", "close", "volume", "vol",
               "o", "h", "l", "c", "v", "price_open", "price_high", "price_low", "price_close")
OI_KEYS = ("timestamp", "ts", "t", "time", "openInterestAmount", "sumOpenInterest", "openInterest", "v",
           "volume", "size", "open_interest", "c", "openInterestValue", "settlementCurrency", "marginCoin",
           "settlement_currency", "long_oi", "short_oi", "long_short_ratio")


def _text_form(keys: tuple[str, ...]):
    """Point variant to a struct of text fields (objects) and a text list (arrays)."""
    return lambda p: F.struct(as_struct(p, keys).alias("m"), as_list(p).alias("a"))


def _candle_text(q: Column) -> Column:
    """Text of a candle point's time and five measures, by shape.

    Arrays are positional ``[t, o, h, l, c, v]``.  Objects take time from
    ``timestamp`` (Huobi: ``id`` first), else ``id`` or ``t``, and ISO ``time``
    only when no epoch exists.  Prices come from the ``price_*`` family when
    ``price_open`` exists, else from ``open`` ... ``close`` when ``open``
    exists, else ``o`` ... ``c``.  Volume is ``volume`` (Huobi: ``vol`` first), else
    ``vol``, else ``v``.
    """
    m, a = q["m"], q["a"]
    is_array = a.isNotNull()

    def k(name: str) -> Column:
        return m[name]

    def at(i: int) -> Column:
        return F.try_element_at(a, F.lit(i + 1))

    def price(idx: int, name: str, short: str) -> Column:
        return _pick(
            (is_array, at(idx)),
            (k("price_open").isNotNull(), k(f"price_{name}")),
            (k("open").isNotNull(), k(name)),
            default=k(short),
        )

    epoch_obj = F.when(F.col("exchange") == "huobi", first_text(k("id"), k("timestamp"), k("t"))).otherwise(
        first_text(k("timestamp"), k("id"), k("t"))
    )
    volume_obj = F.when(F.col("exchange") == "huobi", first_text(k("vol"), k("volume"), k("v"))).otherwise(
        first_text(k("volume"), k("vol"), k("v"))
    )
    return F.struct(
        F.when(is_array, at(0)).otherwise(epoch_obj).alias("t"),
        F.when(~is_array, k("time")).alias("iso"),
        price(1, "open", "o").alias("open"),
        price(2, "high", "h").alias("high"),
        price(3, "low", "l").alias("low"),
        price(4, "close", "c").alias("close"),
        F.when(is_array, at(5)).otherwise(volume_obj).alias("volume"),
    )


def own_candle_text(*time_keys: str):
    """Like ``_candle_text``, but a point is read by its provider's own keys only.

    Unified arrays are positional; unified objects take time from the first usable of
    ``time_keys`` (Huobi: ``id`` before them) and volume from ``volume`` (Huobi: ``vol``).
    Aggregator points are ``{t, o, h, l, c, v}``.  Vendor points take ISO ``time`` when no
    epoch exists, and the ``price_*`` family when ``price_open`` exists.
    """
    def text(q: Column) -> Column:
        m, a = q["m"], q["a"]
        aggregator, vendor = F.col("source") == "aggregator", F.col("source") == "vendor"
        huobi = (F.col("source") == "unified") & (F.col("exchange") == "huobi")
        is_array = a.isNotNull() & ~aggregator
        times = [m[key] for key in time_keys]

        def pick(place: int, short: str, *others: tuple[Column, Column], default: Column) -> Column:
            return _pick((is_array, F.try_element_at(a, F.lit(place + 1))), (aggregator, m[short]), *others, default=default)

        def price(place: int, name: str) -> Column:
            return pick(place, name[0], (vendor & m["price_open"].isNotNull(), m[f"price_{name}"]), default=m[name])

        return F.struct(
            pick(0, "t", (huobi, first_text(m["id"], *times)), default=first_text(*times)).alias("t"),
            F.when(vendor, m["time"]).alias("iso"),
            *[price(place, name).alias(name) for place, name in enumerate(MEASURES[:4], 1)],
            pick(5, "v", (huobi, m["vol"]), default=m["volume"]).alias("volume"),
        )

    return text


def _candle_typed(v: Column) -> Column:
    return F.struct(
        _time_ms(v["t"], v["iso"]).alias("time_ms"),
        (present_text(v["t"]) | present_text(v["iso"])).alias("has_time"),
        *[text_number(v[m]).alias(m) for m in MEASURES],
        *[present_text(v[m]).alias(f"has_{m}") for m in MEASURES],
    )


def _candle_final(x: Column) -> Column:
    return F.struct(
        x["time_ms"].alias("time_ms"),
        *[x[m].alias(m) for m in MEASURES],
        _reason(x["has_time"], x["time_ms"], [x[f"has_{m}"] for m in MEASURES], [x[m] for m in MEASURES]).alias("reason"),
    )


def _in_stages(points: Column, *stages) -> Column:
    """Convert each point of a list stage by stage: each stage is a separate ``transform``,
    so every intermediate value is computed once per point."""
    for stage in stages:
        points = F.transform(points, stage)
    return points


def _typed_points(responses: DataFrame, points: Column) -> DataFrame:
    """Explode typed points, which are computed inside the generator input."""
    usable_responses = responses.filter((F.col("http_status") == 200) & F.col("payload").isNotNull())
    return usable_responses.select(
        *[c for c in RESPONSE_COLUMNS if c != "timeframe"],
        F.col("timeframe").alias("raw_timeframe"),
        timeframe_label(F.col("timeframe")).alias("timeframe"),
        F.posexplode(points).alias("pos", "p"),
    )


def candle_texts(doc: Column, text=_candle_text) -> Column:
    """The candle points of a parsed payload, each as the text of its time and measures."""
    return _in_stages(point_list(doc, F.col("source")), _text_form(CANDLE_KEYS), text)


def candle_points(responses: DataFrame, text=_candle_text, texts=None) -> DataFrame:
    """Every candle point of every usable response, typed, with its reason.

    Columns: response columns (timeframe relabelled to canonical form, the
    landed text kept as ``raw_timeframe``), ``pos``, ``time_ms``, ``ts`` (null
    outside 2010..2100), the five measures as double, and ``reason``: null
    for a complete point, else the first of ``missing_time``, ``bad_time``,
    ``missing_field`` and ``bad_number``.  ``text`` names the keys a point is read by;
    ``texts`` reads a whole parsed payload instead, in the form of ``candle_texts``.
    """
    doc = F.try_parse_json(F.col("payload"))
    found = texts(doc) if texts else candle_texts(doc, text)
    pts = _typed_points(responses, _in_stages(found, _candle_typed, _candle_final))
    return pts.select(
        *POINT_COLUMNS,
        F.col("p.time_ms").alias("time_ms"),
        F.when(ms_in_range(F.col("p.time_ms")), F.timestamp_millis("p.time_ms")).alias("ts"),
        *[F.col(f"p.{m}").alias(m) for m in MEASURES],
        F.col("p.reason").alias("reason"),
    )


def _oi_text(q: Column) -> Column:
    """Text of an open-interest point's fields in each venue's dialect.

    Time: Gate.io ``t`` first, others ``timestamp``, ``ts``, ``t``, ``time``.
    Amount: Binance ``openInterestAmount``/``sumOpenInterest``; Bybit
    ``openInterest``; Gate.io ``v``/``openInterest``; Huobi
    ``openInterestAmount``/``volume``/``openInterest``; Bitget
    ``size``/``openInterest``; others ``openInterest``.  Aggregator flat
    records carry ``open_interest``; aggregator history bars carry the level as
    ``c``, else ``v``.  Value: ``openInterestValue``; inverse Huobi falls back
    to the amount; aggregator value equals the amount.  The first usable
    (non-null, non-empty) candidate wins; zero is a value.
    """
    m = q["m"]

    def k(name: str) -> Column:
        return m[name]

    exchange = F.col("exchange")
    is_aggregator = F.col("source") == "aggregator"
    is_flat = is_aggregator & k("open_interest").isNotNull()
    unified_amount = _pick(
        (exchange == "binance", first_text(k("openInterestAmount"), k("sumOpenInterest"))),
        (exchange == "bybit", k("openInterest")),
        (exchange == "gateio", first_text(k("v"), k("openInterest"))),
        (exchange == "huobi", first_text(k("openInterestAmount"), k("volume"), k("openInterest"))),
        (exchange == "bitget", first_text(k("size"), k("openInterest"))),
        default=k("openInterest"),
    )
    amount = F.when(is_aggregator, F.when(is_flat, k("open_interest")).otherwise(first_text(k("c"), k("v")))).otherwise(
        unified_amount
    )
    return F.struct(
        F.when(exchange == "gateio", first_text(k("t"), k("timestamp"), k("ts"), k("time")))
        .otherwise(first_text(k("timestamp"), k("ts"), k("t"), k("time"))).alias("t"),
        is_flat.alias("is_flat"),
        is_aggregator.alias("is_aggregator"),
        amount.alias("amount"),
        k("openInterestValue").alias("value_field"),
        _pick(
            (is_aggregator, k("settlement_currency")),
            (exchange == "bitget", first_text(k("marginCoin"), k("settlementCurrency"))),
            default=first_text(k("settlementCurrency")),
        ).alias("settlement"),
        F.when(is_flat, k("long_oi")).alias("long"),
        F.when(is_flat, k("short_oi")).alias("short"),
        F.when(is_flat, k("long_short_ratio")).alias("ratio"),
    )


def own_oi_text(gateio: tuple[str, ...], others: tuple[str, ...]):
    """Like ``_oi_text``, with unified times read from these keys only, in this order."""
    def text(q: Column) -> Column:
        first = lambda keys: first_text(*[q["m"][key] for key in keys])
        time = _pick((F.col("source") == "aggregator", first(("t", "time"))),
                     (F.col("exchange") == "gateio", first(gateio)), default=first(others))
        return _oi_text(q).withField("t", time)

    return text


def _oi_typed(v: Column) -> Column:
    value = _pick(
        (v["is_aggregator"], v["amount"]),
        ((F.col("exchange") == "huobi") & (F.col("market_type") == "inverse_perpetual"),
         first_text(v["value_field"], v["amount"])),
        default=v["value_field"],
    )
    return F.struct(
        _time_ms(v["t"]).alias("time_ms"),
        present_text(v["t"]).alias("has_time"),
        text_number(v["amount"]).alias("open_interest"),
        present_text(v["amount"]).alias("has_amount"),
        text_number(value).alias("open_interest_value"),
        text_number(v["long"]).alias("long_oi"),
        text_number(v["short"]).alias("short_oi"),
        text_number(v["ratio"]).alias("long_short_ratio"),
        v["settlement"].alias("point_settlement"),
        v["is_flat"].alias("is_flat"),
    )


OI_FIELDS = ["open_interest", "has_amount", "open_interest_value", "long_oi", "short_oi", "long_short_ratio",
             "point_settlement", "is_flat"]


def _oi_final(x: Column) -> Column:
    return F.struct(
        x["time_ms"].alias("time_ms"),
        *[x[c].alias(c) for c in OI_FIELDS],
        _reason(x["has_time"], x["time_ms"], [x["has_amount"]], [x["open_interest"]]).alias("reason"),
    )


def oi_points(responses: DataFrame, text=_oi_text) -> DataFrame:
    """Every open-interest point of every usable response, typed, with its reason.

    ``open_interest`` (the amount) is required; value, long, short and ratio
    are optional and null when absent or not numeric.  ``point_settlement`` is
    the point's own settlement field, if any; ``has_amount`` tells an absent
    amount from a non-numeric one.  ``text`` names the keys a point is read by.
    """
    found = point_list(F.try_parse_json(F.col("payload")), F.col("source"))
    pts = _typed_points(responses, _in_stages(found, _text_form(OI_KEYS), text, _oi_typed, _oi_final))
    return pts.select(
        *POINT_COLUMNS,
        F.col("p.time_ms").alias("time_ms"),
        F.when(ms_in_range(F.col("p.time_ms")), F.timestamp_millis("p.time_ms")).alias("ts"),
        *[F.col(f"p.{c}").alias(c) for c in OI_FIELDS],
        F.col("p.reason").alias("reason"),
    )
