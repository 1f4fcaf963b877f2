"""Backfill bookkeeping over the load log: chunk states, series status, runs.

The load log is append-only: one row per attempt at one chunk.  The state of
a chunk is its latest attempt (latest ``updated_at``, ties larger
``log_id``), found with a hash aggregate (``max_by``) rather than a sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators import bronze as bronze_ops
from marketlake.operators import payloads
from marketlake.plans import ingest, stages
from marketlake.session import run_folder
from marketlake.sinks import lake
from marketlake.sources import tables

AS_OF = "2024-04-02 00:00:00"
LOAD_SERIES = ["source", "data_type", "exchange", "canonical", "market_type", "settlement_currency", "timeframe"]
BRONZE_SERIES = [column for column in LOAD_SERIES if column != "data_type"]
CHUNK = [*LOAD_SERIES, "chunk_start", "chunk_end"]
FAILING = ("failed", "rate_limited")


def _utc(text: str) -> Column:
    return F.lit(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def _latest(cols: list[str]) -> Column:
    return F.max_by(F.struct(*cols), F.struct("updated_at", "log_id"))


def chunk_states(log: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per chunk (optionally per run too) with its latest attempt."""
    keys = [*(extra_keys or []), *CHUNK]
    return log.groupBy(*keys).agg(
        _latest(["status", "error", "rows_written"]).alias("last"),
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == "completed").alias("completions"),
    )


def load_status(log: DataFrame) -> DataFrame:
    states = chunk_states(log)
    last = F.col("last.status")
    per = states.groupBy(*LOAD_SERIES).agg(
        F.count("*").alias("chunks"),
        F.count_if(last == "completed").alias("succeeded"),
        F.count_if(last.isin(*FAILING)).alias("failed"),
        F.sum(F.when(last == "completed", F.coalesce(F.col("last.rows_written"), F.lit(0))).otherwise(0))
        .cast("bigint").alias("records"),
    )
    status = (
        F.when(F.col("failed") == 0, "completed")
        .when(F.col("succeeded") > 0, "partial")
        .otherwise("failed")
    )
    return per.withColumn("status", status)


def series_load_status(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Per backfill series: chunks, successes, failures, records and status.

    The status table is written (upserted whole) under the lake folder.
    """
    base = lake_dir.rstrip("/") if lake_dir else run_folder(spark, "series_load_status")
    out = load_status(tables.load_log(spark, root))
    return lake.overwrite_table(out, f"{base}/loads/series_status")


def uninitialized_series(spark: SparkSession, root: str) -> DataFrame:
    """Series with chunks that never completed, and how many such chunks."""
    states = chunk_states(tables.load_log(spark, root))
    return (
        states.groupBy(*LOAD_SERIES)
        .agg(F.count_if(F.col("completions") == 0).alias("missing_chunks"))
        .filter(F.col("missing_chunks") > 0)
    )


def current_load_state(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Latest attempt state of each series, first start time, running hours, failing flag."""
    log = tables.load_log(spark, root)
    per = log.groupBy(*LOAD_SERIES).agg(
        _latest(["status", "error"]).alias("last"), F.min("started_at").alias("first_started")
    )
    hours = (F.unix_micros(_utc(as_of)) - F.unix_micros("first_started")) / 3.6e9
    status = F.col("last.status")
    return per.select(
        *LOAD_SERIES, status.alias("status"), F.col("last.error").alias("error"), "first_started",
        F.when(status == "in_progress", hours).cast("double").alias("hours_running"),
        F.coalesce(status.isin(*FAILING), F.lit(False)).alias("failing"),
    )


def load_summary(spark: SparkSession, root: str, threshold: float = 90.0) -> DataFrame:
    """Per run: series succeeded and failed, rows, failed series, success rate and throughput."""
    log = tables.load_log(spark, root)
    states = chunk_states(log, ["run_id"])
    per_series = states.groupBy("run_id", *LOAD_SERIES).agg(
        F.bool_and(F.col("last.status") == "completed").alias("ok")
    )
    label = F.concat_ws(":", "exchange", "canonical", "market_type", "timeframe", "data_type")
    series = per_series.groupBy("run_id").agg(
        F.count_if("ok").alias("series_ok"),
        F.count_if(~F.col("ok")).alias("series_failed"),
        F.array_sort(F.array_distinct(F.collect_list(F.when(~F.col("ok"), label)))).alias("failed_series"),
    )
    rows = log.groupBy("run_id").agg(
        F.sum(F.coalesce("rows_read", F.lit(0))).cast("bigint").alias("rows_read"),
        F.sum(F.coalesce("rows_written", F.lit(0))).cast("bigint").alias("rows_written"),
        F.min("started_at").alias("t0"), F.max("updated_at").alias("t1"),
    )
    out = series.join(rows, "run_id")
    pct = F.round(F.col("series_ok") / (F.col("series_ok") + F.col("series_failed")) * 100, 2)
    seconds = (F.unix_micros("t1") - F.unix_micros("t0")) / 1e6
    return out.select(
        "run_id", "series_ok", "series_failed", "rows_read", "rows_written", "failed_series",
        pct.cast("double").alias("success_pct"), (pct >= threshold).alias("passed"),
        (F.col("rows_written") / F.greatest(seconds, F.lit(0.1))).cast("double").alias("rows_per_sec"),
    )


def initialization_progress(spark: SparkSession, root: str) -> DataFrame:
    """One row: series per status, total records and completion percentage."""
    s = load_status(tables.load_log(spark, root))
    agg = s.agg(
        F.count("*").alias("series"),
        F.count_if(F.col("status") == "completed").alias("completed"),
        F.count_if(F.col("status") == "partial").alias("partial"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("total_records"),
    )
    pct = F.when(F.col("series") > 0, F.round(F.col("completed") / F.col("series") * 100, 2))
    return agg.withColumn("completion_pct", pct.cast("double"))


def pending_chunks(log: DataFrame) -> DataFrame:
    """Chunks without any completed attempt, with attempts and the latest state."""
    states = chunk_states(log).filter(F.col("completions") == 0)
    return states.select(*CHUNK, "attempts", F.col("last.status").alias("last_status"),
                         F.col("last.error").alias("last_error"))


def _chunk_points(points: DataFrame, chunks: DataFrame) -> DataFrame:
    """Assign parsed points to the pending chunks that contain them.

    Chunks are expanded to the UTC days they cover and joined to points on
    (series, day), then filtered to ``chunk_start <= ts < chunk_end``: an
    equi-join on a bucket instead of a range join.
    """
    days = F.sequence(F.to_date("chunk_start"), F.to_date(F.col("chunk_end") - F.expr("INTERVAL 1 MICROSECOND")))
    chunk_days = chunks.select(*CHUNK, F.explode(days).alias("day"))
    pts = points.withColumn("day", F.to_date("ts"))
    series = ["source", "exchange", "canonical", "market_type", "settlement_currency", "timeframe"]
    joined = pts.join(chunk_days, [*series, "day"])
    return joined.filter((F.col("ts") >= F.col("chunk_start")) & (F.col("ts") < F.col("chunk_end")))


def _rows_before(stored: DataFrame, marks: DataFrame, series: list[str]) -> DataFrame:
    """``marks`` with ``before``: how many stored rows of the same series lie before the time ``at``.

    Rows are counted within their day first, then the totals of earlier days are added, so no
    task holds the whole history of a series.  Rows and marks are put together in one table,
    not joined: neither side has to fit into memory, however many chunks the log lists.
    """
    both = marks.withColumn("n", F.lit(0)).unionByName(
        stored.select(*series, F.col("ts").alias("at"), F.lit(1).alias("n")), allowMissingColumns=True
    ).withColumn("day", F.unix_date(F.to_date("at")))
    # A mark comes before a row of the same time, which it doesn't count.
    in_day = Window.partitionBy(*series, "day").orderBy("at", "n")
    counted = both.withColumn("in_day", F.sum("n").over(in_day)).withColumn("last", F.lead("n").over(in_day).isNull())
    earlier = Window.partitionBy(*series).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    total = F.sum(F.when(F.col("last"), F.col("in_day"))).over(earlier)
    return (
        counted.filter("n = 0 or last")
        .withColumn("before", F.col("in_day") + F.coalesce(total, F.lit(0)))
        .filter("n = 0").select(*marks.columns, "before")
    )


def completed_chunk_audit(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Every chunk logged as completed against the rows stored in its time range.

    ``logged_rows`` are those of the latest completed attempt.  The rows stored in a chunk are
    those before its end less those before its start.  Chunks may overlap, and a row counts in
    each chunk that holds it.
    """
    done = tables.load_log(spark, root).filter("status = 'completed' and data_type in ('ohlcv', 'open_interest')")
    logged = done.groupBy(*CHUNK).agg(
        F.coalesce(F.max_by("rows_written", F.struct("updated_at", "log_id")), F.lit(0)).alias("logged_rows"))
    stored = stages.bronze_candles(spark, root, lake_dir).select(F.lit("ohlcv").alias("data_type"), *BRONZE_SERIES, "ts").unionByName(
        stages.bronze_open_interest(spark, root, lake_dir).select(F.lit("open_interest").alias("data_type"), *BRONZE_SERIES, "ts"))
    bounds = F.array(*[F.struct(F.col(c).alias("at"), F.lit(sign).alias("sign")) for c, sign in (("chunk_start", -1), ("chunk_end", 1))])
    marks = logged.select("*", F.inline(bounds))
    inside = F.when(F.col("chunk_start") < F.col("chunk_end"), F.col("sign") * F.col("before"))
    missing = F.greatest(F.col("logged_rows") - F.col("stored_rows"), F.lit(0))
    return _rows_before(stored, marks, LOAD_SERIES).groupBy(*CHUNK).agg(
        F.max("logged_rows").alias("logged_rows"), F.coalesce(F.sum(inside), F.lit(0)).alias("stored_rows"),
    ).withColumn("missing_rows", missing).withColumn("reload", F.col("missing_rows") > 0)


def resumable_backfill(spark: SparkSession, root: str, lake_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Load every chunk not yet completed into daily bronze and log one attempt per chunk.

    Chunks completed in the landed log or in earlier attempts under the lake
    folder are skipped, so a restart resumes where the last run stopped.  A chunk
    is completed once rows of it are stored; one that found none is logged as
    failed and tried again by the next run, when its history may have landed.
    Returns the chunks that were pending when the run began.
    """
    base = lake_dir.rstrip("/") if lake_dir else run_folder(spark, "resumable_backfill")
    log = tables.load_log(spark, root)
    attempts_path = f"{base}/loads/attempts"
    if lake.table_exists(spark, attempts_path):
        log = log.unionByName(spark.read.schema(log.schema).parquet(attempts_path))
    pending = lake.overwrite_table(pending_chunks(log), f"{base}/loads/pending")
    run = run_id or run_folder(spark, "run").rsplit("/", 1)[-1]
    now = F.current_timestamp()
    for data_type, points_of, deduplicate, bad, columns in (
        ("ohlcv", stages.candle_points, bronze_ops.deduplicated_candles, bronze_ops.candle_bad_bar(),
         ingest.BRONZE_CANDLE_COLUMNS),
        ("open_interest", stages.oi_points, bronze_ops.deduplicated_open_interest, bronze_ops.oi_bad_point(),
         ingest.BRONZE_OI_COLUMNS),
    ):
        chunks = pending.filter(F.col("data_type") == data_type)
        pts = _chunk_points(points_of(spark, root).filter(F.col("reason").isNull()).drop("day"), chunks.drop("attempts", "last_status", "last_error"))
        stage = run_folder(spark, f"backfill-{data_type}")
        pts.write.mode("overwrite").parquet(stage)
        staged = spark.read.parquet(stage)
        rows = deduplicate(staged.drop("day", "chunk_start", "chunk_end", "data_type"))
        table = ingest.merge_bronze(spark, rows.select(*columns, "fetched_at", "symbol", "day"), base, data_type, bad)
        read = staged.groupBy(*CHUNK).agg(F.count("*").alias("rows_read"))
        in_chunks = _chunk_points(table.drop("day"), chunks.select(*CHUNK))
        written = in_chunks.groupBy(*CHUNK).agg(F.count("*").alias("rows_written"))
        loaded = F.col("rows_written") > 0
        attempts = chunks.join(read, CHUNK, "left").join(written, CHUNK, "left").select(
            F.abs(F.xxhash64(F.lit(run), *CHUNK)).alias("log_id"), F.lit(run).alias("run_id"),
            *[c for c in LOAD_SERIES], "chunk_start", "chunk_end", F.when(loaded, "completed").otherwise("failed").alias("status"),
            F.when(loaded, None).otherwise("no valid landed rows").alias("error"), now.alias("started_at"), now.alias("updated_at"),
            F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
            F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"),
        )
        attempts.select(*log.columns).write.mode("append").parquet(attempts_path)
    return pending


# Reference SQL (DuckDB) over the landed ``load_log`` table, used to check the jobs above.
_LATEST_CHUNK_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY source, data_type, exchange, canonical, market_type, settlement_currency, timeframe,
                     chunk_start, chunk_end
        ORDER BY updated_at DESC, log_id DESC) AS rn
    FROM load_log
)
"""

SERIES_LOAD_STATUS_SQL = _LATEST_CHUNK_SQL + """
, per AS (
    SELECT source, data_type, exchange, canonical, market_type, settlement_currency, timeframe,
           count(*) AS chunks,
           count(*) FILTER (WHERE status = 'completed') AS succeeded,
           count(*) FILTER (WHERE status IN ('failed', 'rate_limited')) AS failed,
           sum(CASE WHEN status = 'completed' THEN coalesce(rows_written, 0) ELSE 0 END)::BIGINT AS records
    FROM ranked WHERE rn = 1
    GROUP BY ALL
)
SELECT *, CASE WHEN failed = 0 THEN 'completed' WHEN succeeded > 0 THEN 'partial' ELSE 'failed' END AS status
FROM per
"""

UNINITIALIZED_SERIES_SQL = """
WITH chunks AS (
    SELECT source, data_type, exchange, canonical, market_type, settlement_currency, timeframe, chunk_start, chunk_end,
           bool_or(status = 'completed') AS done
    FROM load_log GROUP BY ALL
)
SELECT source, data_type, exchange, canonical, market_type, settlement_currency, timeframe,
       count(*) FILTER (WHERE NOT done) AS missing_chunks
FROM chunks GROUP BY ALL HAVING count(*) FILTER (WHERE NOT done) > 0
"""

CURRENT_LOAD_STATE_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY source, data_type, exchange, canonical, market_type, settlement_currency, timeframe
        ORDER BY updated_at DESC, log_id DESC) AS rn,
        min(started_at) OVER (
        PARTITION BY source, data_type, exchange, canonical, market_type, settlement_currency, timeframe) AS first_started
    FROM load_log
)
SELECT source, data_type, exchange, canonical, market_type, settlement_currency, timeframe, status, error,
       first_started,
       CASE WHEN status = 'in_progress'
            THEN epoch_us(TIMESTAMPTZ '2024-04-02 00:00:00+00') / 3.6e9 - epoch_us(first_started) / 3.6e9 END
           AS hours_running,
       status IN ('failed', 'rate_limited') AS failing
FROM ranked WHERE rn = 1
"""

LOAD_SUMMARY_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, source, data_type, exchange, canonical, market_type, settlement_currency, timeframe,
                     chunk_start, chunk_end
        ORDER BY updated_at DESC, log_id DESC) AS rn
    FROM load_log
), series AS (
    SELECT run_id, exchange || ':' || canonical || ':' || market_type || ':' || timeframe || ':' || data_type AS label,
           bool_and(status = 'completed') AS ok
    FROM ranked WHERE rn = 1
    GROUP BY run_id, source, data_type, exchange, canonical, market_type, settlement_currency, timeframe
), by_run AS (
    SELECT run_id, count(*) FILTER (WHERE ok) AS series_ok, count(*) FILTER (WHERE NOT ok) AS series_failed,
           coalesce(list_sort(list_distinct(list(label) FILTER (WHERE NOT ok))), []) AS failed_series
    FROM series GROUP BY run_id
), rows AS (
    SELECT run_id, sum(coalesce(rows_read, 0))::BIGINT AS rows_read, sum(coalesce(rows_written, 0))::BIGINT AS rows_written,
           (epoch_us(max(updated_at)) - epoch_us(min(started_at))) / 1e6 AS seconds
    FROM load_log GROUP BY run_id
)
SELECT run_id, series_ok, series_failed, rows_read, rows_written, failed_series,
       round(series_ok * 100.0 / (series_ok + series_failed), 2) AS success_pct,
       round(series_ok * 100.0 / (series_ok + series_failed), 2) >= 90 AS passed,
       rows_written / greatest(seconds, 0.1) AS rows_per_sec
FROM by_run JOIN rows USING (run_id)
"""

INITIALIZATION_PROGRESS_SQL = """
WITH s AS (""" + SERIES_LOAD_STATUS_SQL + """)
SELECT count(*) AS series,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'partial') AS partial,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       coalesce(sum(records), 0)::BIGINT AS total_records,
       CASE WHEN count(*) > 0 THEN round(count(*) FILTER (WHERE status = 'completed') * 100.0 / count(*), 2) END
           AS completion_pct
FROM s
"""
