"""Timeframe labels: canonical form, length in seconds, aggregator interval.

Lookups are literal maps evaluated JVM-side (``try_element_at`` on a
``create_map``), so relabelling a feed costs no Python.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical timeframes, in order, and the aggregator's interval name for each.
CANONICAL = ("1m", "5m", "15m", "30m", "1h", "4h", "1d")
INTERVALS = ("1min", "5min", "15min", "30min", "1hour", "4hour", "daily")

# Bar length in seconds of each canonical timeframe.
SECONDS = {"1m": 60, "5m": 300, "15m": 900, "30m": 1800, "1h": 3600, "4h": 14400, "1d": 86400}

# Days of history per backfill request chunk, by timeframe.
CHUNK_DAYS = {"1m": 0.6, "5m": 3, "15m": 9, "30m": 18, "1h": 36, "4h": 144, "1d": 855}

# Days back from midnight UTC for a cold-start backfill, by timeframe; others use 3650.
COLD_START_DAYS = {"1m": 30, "5m": 90, "15m": 270, "30m": 540, "1h": 730, "4h": 1460}
COLD_START_DEFAULT_DAYS = 3650


def _map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def canonical_timeframe(raw: Column) -> Column:
    """Canonical label for a canonical or alias label; null for anything else.

    Case and spaces matter: ``1H`` and ``1w`` are unknown.
    """
    lookup = {c: c for c in CANONICAL}
    lookup.update(dict(zip(INTERVALS, CANONICAL)))
    return F.try_element_at(_map(lookup), raw)


def timeframe_label(raw: Column) -> Column:
    """Canonical label where known, otherwise the landed text unchanged."""
    return F.coalesce(canonical_timeframe(raw), raw)


def timeframe_seconds(tf: Column) -> Column:
    """Seconds of a canonical ``<n>m``, ``<n>h`` or ``<n>d`` label, else null."""
    n = F.regexp_extract(tf, r"^([1-9][0-9]*)([mhd])$", 1)
    unit = F.regexp_extract(tf, r"^([1-9][0-9]*)([mhd])$", 2)
    mult = F.when(unit == "m", 60).when(unit == "h", 3600).when(unit == "d", 86400)
    return F.when(n != "", n.cast("bigint") * mult)


def aggregator_interval(tf: Column) -> Column:
    return F.try_element_at(_map(dict(zip(CANONICAL, INTERVALS))), tf)


def chunk_days(tf: Column) -> Column:
    return F.try_element_at(_map({k: float(v) for k, v in CHUNK_DAYS.items()}), tf)


def cold_start_days(tf: Column) -> Column:
    return F.coalesce(F.try_element_at(_map(COLD_START_DAYS), tf), F.lit(COLD_START_DEFAULT_DAYS))
