"""Stored tables set side by side: prices with open interest, and sources with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators.bronze import SERIES
from marketlake.operators.joins import null_safe_join
from marketlake.plans import stages

# Closes of two sources may differ by this share.
CLOSE_TOLERANCE = 0.01


def with_latest_level(bars: DataFrame, levels: DataFrame) -> DataFrame:
    """Each bar with the ``level`` of the latest ``ts`` at or before its own, however old.

    Both inputs have the series columns and ``ts``; ``levels`` has ``level``, ``bars`` has
    ``bar``, and each has its own field null in the other.  Levels are carried forward inside
    UTC days, and each day hands its last one to the days after it, so no task holds the bars
    of a whole series.
    """
    empty = lambda df, name: F.lit(None).cast(df.schema[name].dataType).alias(name)
    both = bars.select(*SERIES, "ts", "bar", empty(levels, "level")).unionByName(
        levels.select(*SERIES, "ts", empty(bars, "bar"), "level")).withColumn("day", F.to_date("ts"))
    # Rows of equal ts count as well, so a level of the bar's own time is known to it.
    so_far = Window.partitionBy(*SERIES, "day").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    today = both.withColumn("level", F.last("level", ignorenulls=True).over(so_far)).filter("bar is not null")
    day_ends = both.groupBy(*SERIES, "day").agg(F.max_by("level", F.when(F.col("level").isNotNull(), F.col("ts"))).alias("level"))
    earlier = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    handed = day_ends.select(*SERIES, "day", F.last("level", ignorenulls=True).over(earlier).alias("handed"))
    joined = null_safe_join(today, handed, [*SERIES, "day"], "left")
    return joined.select(*SERIES, "ts", "bar", F.coalesce("level", "handed").alias("level"))


def price_open_interest_panel(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """One row per stored perpetual bar, with the open interest known at its time.

    The level is the series' latest at or before the bar, without an age limit; a bar before
    the first level has none.  With ``lake_dir`` the stored silver tables are read.
    """
    candles = stages.silver_candles(spark, root, lake_dir).filter(
        F.col("market_type").isin("linear_perpetual", "inverse_perpetual"))
    levels = stages.silver_open_interest(spark, root, lake_dir)
    panel = with_latest_level(
        candles.select(*SERIES, "ts", F.struct("close", "volume", "volume_unit").alias("bar")),
        levels.select(*SERIES, "ts", F.struct("open_interest", "open_interest_value", F.col("ts").alias("oi_ts")).alias("level")))
    return panel.select(*SERIES, "ts", "bar.*", "level.*")


def cross_source_reconciliation(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Per series, pair of sources and UTC day: bars both have, bars one lacks, closes that disagree.

    Sources form a pair if both hold bars of the series at any time, so a day that one of them
    lacks entirely appears.  Bars are counted per day before pairs are made.
    """
    rows = stages.bronze_candles(spark, root, lake_dir).withColumn("day", F.to_date("ts"))
    at_once = rows.groupBy(*SERIES, "day", "ts").agg(F.array_sort(F.collect_list(F.struct("source", "close"))).alias("held"))
    # Every two sources that have the bar; a source with itself counts its own bars.
    met = at_once.select(*SERIES, "day", F.explode("held").alias("a"), "held").select(*SERIES, "day", "a", F.explode("held").alias("b"))
    apart = F.abs(F.col("a.close") - F.col("b.close")) / F.col("b.close") > CLOSE_TOLERANCE
    counted = met.filter(F.col("a.source") <= F.col("b.source")).groupBy(
        *SERIES, "day", F.struct(F.col("a.source").alias("a"), F.col("b.source").alias("b")).alias("pair")).agg(
        F.struct(F.count("*").alias("bars"), F.count_if(apart).alias("breaches")).alias("n"))
    daily = counted.groupBy(*SERIES, "day").agg(F.map_from_entries(F.collect_list(F.struct("pair", "n"))).alias("counts"))
    of_day = F.transform(F.map_keys("counts"), lambda pair: pair["a"])
    everyone = daily.groupBy(*SERIES).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(of_day)))).alias("sources"))
    pairs = everyone.select(*SERIES, F.explode("sources").alias("source_a"), "sources").select(
        *SERIES, "source_a", F.explode("sources").alias("source_b")).filter("source_a < source_b")

    def count(a: str, b: str, field: str = "bars"):
        pair = F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
        return F.coalesce(F.try_element_at("counts", pair)[field], F.lit(0))

    out = null_safe_join(daily, pairs, SERIES).withColumn("in_both", count("source_a", "source_b")).select(
        *SERIES, "source_a", "source_b", "day", "in_both",
        (count("source_a", "source_a") - F.col("in_both")).alias("only_a"),
        (count("source_b", "source_b") - F.col("in_both")).alias("only_b"),
        count("source_a", "source_b", "breaches").alias("price_breaches"))
    return out.filter("in_both + only_a + only_b > 0").withColumn("agrees", F.expr("only_a + only_b + price_breaches = 0"))
