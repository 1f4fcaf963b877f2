"""marketlake: a Spark-native engine for crypto market data.

Landed exchange, aggregator and vendor responses are parsed into bronze
candle and open-interest tables, merged into keyed silver tables, and read
back by range, latest-value, summary, rollup and audit jobs.  Every job is a
DataFrame plan over all series at once; nothing loops over series on the
Spark driver.
"""

__all__ = ["session"]
