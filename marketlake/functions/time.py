"""Time column expressions: epoch repair, range checks and grid alignment.

All expressions are built-in Spark functions so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid record times: 2010-01-01 00:00 UTC to 2100-01-01 00:00 UTC, in epoch ms, inclusive.
MIN_MS = 1262304000000
MAX_MS = 4102444800000
# Epoch values above this are milliseconds, the rest seconds (exactly 10^10 is seconds).
MS_THRESHOLD = 10_000_000_000


def epoch_to_ms(value: Column) -> Column:
    """Epoch number (seconds or ms by magnitude) to integral epoch ms.

    Values far outside any plausible range become null instead of overflowing.
    """
    ms = F.when(value > F.lit(MS_THRESHOLD), value).otherwise(value * F.lit(1000))
    return ms.try_cast("bigint")


def ms_in_range(ms: Column) -> Column:
    return ms.between(F.lit(MIN_MS), F.lit(MAX_MS))


def parse_time_text(text: Column) -> Column:
    """Mixed time text to a UTC timestamp.

    Digits only are epoch seconds, or ms above 10^10.  Anything else is parsed
    as ISO-8601: naive times are UTC (the session zone), zoned ones converted.
    Unparseable text gives null.
    """
    trimmed = F.trim(text)
    digits = trimmed.rlike(r"^[0-9]+$")
    epoch = epoch_to_ms(trimmed.try_cast("double"))
    return (
        F.when(digits, F.when(F.abs(epoch) < F.lit(253402300799000), F.timestamp_millis(epoch)))
        .otherwise(F.try_to_timestamp(trimmed))
    )


def floor_to_grid(ts: Column, seconds: Column) -> Column:
    """Floor a timestamp to the epoch-aligned grid of ``seconds``."""
    step = seconds.cast("bigint") * F.lit(1_000_000)
    us = F.unix_micros(ts)
    return F.when(step > 0, F.timestamp_micros(us - F.pmod(us, step)))
