"""Structured Streaming jobs over landed tables.

Every job reads its landed table as a file stream, processes micro-batches
with ``foreachBatch`` into keyed Parquet tables under a lake folder, and keeps
its offsets in a checkpoint folder beside them.  Each batch's write is an
idempotent keyed merge, so a batch replayed after a failure (or a restart
from the checkpoint) converges to the same tables.  ``trigger(availableNow)``
processes everything landed so far and stops; a scheduler can start the
same job again later and it resumes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.timeframes import SECONDS
from marketlake.operators import bronze as bronze_ops
from marketlake.operators import instruments, payloads, trades
from marketlake.operators.bronze import SERIES
from marketlake.operators.joins import null_safe_join, small_side
from marketlake.plans import ingest, stages
from marketlake.plans.audits import newest_marks
from marketlake.plans.reads import rollup_bars
from marketlake.session import run_folder
from marketlake.sinks import lake
from marketlake.sources import tables

AS_OF = "2024-04-02 00:00:00"


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A landed table as a file stream with the batch table's schema.

    The path is given as a glob so it matches a single file as well as a
    folder of files.
    """
    path = tables.table_path(root, name)
    schema = tables.read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path[:-1] + f"[{path[-1]}]")


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _base(spark: SparkSession, lake_dir: str | None, job: str) -> str:
    return lake_dir.rstrip("/") if lake_dir else run_folder(spark, job)


def run_trade_ingest(spark: SparkSession, root: str, base: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the trade-ingest stream until the landed ticks are consumed; return the trade table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.store_trades(batch.sparkSession, batch, base)

    _run(stream_table(spark, root, "trade_ticks", files_per_batch), handle, f"{base}/checkpoints/trade_ingest")
    schema = trades.clean_trades(tables.trade_ticks(spark, root)).withColumn("day", F.to_date("ts")).schema
    return spark.read.schema(schema).parquet(f"{base}/trades")


def stream_trade_ingest(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """The trade-ingest job as a checkpointed stream.

    Each micro-batch is validated, replays inside it collapse to their first
    landing, rejects go to a side table, and only trade keys not yet stored
    are appended to the day-partitioned trade table.  A stop and restart at
    any point gives the same final table.
    """
    base = _base(spark, lake_dir, "stream_trade_ingest")
    return run_trade_ingest(spark, root, base).select(*[c for c in ingest.TRADE_COLUMNS if c != "tick_id"])


CANDLE_KEY = ["exchange", "symbol", "bucket"]
CANDLE_COLUMNS = [*CANDLE_KEY, "open", "high", "low", "close", "volume", "trades"]


def stream_trades_to_candles(spark: SparkSession, root: str, lake_dir: str | None = None,
                             timeframe: str = "1m", watermark_minutes: int = 10,
                             files_per_batch: int | None = None) -> DataFrame:
    """One-minute candles from the trade stream, each appended once when its window closes.

    Ticks are validated as in trade ingest and replays dropped by (exchange, symbol,
    trade_id).  A trade is late if it lies more than ``watermark_minutes`` of event time
    behind the newest trade of earlier batches, and late trades are left out; read in one
    batch, none are.  A window that ends that far behind the newest trade is closed and
    appended to the candle table.  Trades of open windows are carried to the next batch, or the
    next run, and are part of the returned candles, but not of the table.

    The carried trades cover minutes, so a batch costs the same however long the stream ran.
    Spark's own watermark would judge a window by the batch before the last, and never a
    trade inside it.
    """
    base = _base(spark, lake_dir, "stream_trades_to_candles")
    step = SECONDS[timeframe]
    delay_ms = watermark_minutes * 60_000
    path, state_path = f"{base}/candles_{timeframe}", f"{base}/state/open_trades"
    columns = [*trades.TRADE_KEY, "ts", "price", "quantity", "quote_amount"]
    clean = trades.clean_trades(tables.trade_ticks(spark, root)).select(*columns)

    def carried(session: SparkSession) -> tuple[int | None, DataFrame]:
        """The newest trade time seen and the trades of windows that were open then."""
        if not lake.table_exists(session, state_path):
            return None, session.createDataFrame([], clean.schema)
        state = session.read.parquet(state_path).first()
        return state["newest"], session.read.schema(clean.schema).parquet(state["trades"])

    def candles(rows: DataFrame) -> DataFrame:
        return trades.trade_candles(rows, step).select(*CANDLE_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        newest, held = carried(session)
        with lake.staging(session) as staged:
            seen = Observation("trades")
            landed = staged(trades.clean_trades(batch).select(*columns).observe(seen, F.max(F.unix_millis("ts")).alias("latest")))
            latest = seen.get["latest"]
            if latest is None:
                return
            on_time = landed if newest is None else landed.filter(F.unix_millis("ts") >= newest - delay_ms)
            # Landed and carried trades have no replays among themselves, so only carried trades can come again.
            fresh = on_time.join(held, lake.same_values(on_time, held, trades.TRADE_KEY), "left_anti")
            rows = held.unionByName(fresh)
            newest = latest if newest is None else max(latest, newest)
            open_from = (newest - delay_ms) // (step * 1000) * (step * 1000)
            closed = F.col("ts") < F.timestamp_millis(F.lit(open_from))
            lake.append_new_keys(session, candles(rows.filter(closed)).withColumn("day", F.to_date("bucket")), path, CANDLE_KEY, ["day"])
            # One small file names the newest time and its trades together, so a batch that is repeated finds both.
            folder = f"{base}/open_trades/{batch_id}-{uuid.uuid4().hex[:8]}"
            rows.filter(~closed).write.parquet(folder)
            session.createDataFrame([(newest, folder)], "newest long, trades string").coalesce(1).write.mode("overwrite").parquet(state_path)

    _run(stream_table(spark, root, "trade_ticks", files_per_batch), handle, f"{base}/checkpoints/trades_to_candles")
    still_open = candles(carried(spark)[1])
    if not lake.table_exists(spark, path):
        return still_open
    return spark.read.schema(still_open.schema).parquet(path).select(*CANDLE_COLUMNS).unionByName(still_open)


BAR_KEY = ["source", *SERIES, "ts"]
DEDUP_KEY = [*BAR_KEY, "open", "high", "low", "close", "volume"]


def stream_overlap_dedup(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Exact replays of candle points from overlapping polls dropped in a stream.

    Points are parsed as for bronze; a point equal in every field to one
    already kept is dropped, while a corrected bar (same key, other values)
    is kept as a second row.  Each batch anti-joins the stored rows of the
    days it touches, so no distinct point is ever lost to lateness and a
    restart from the checkpoint changes nothing.
    """
    base = _base(spark, lake_dir, "stream_overlap_dedup")
    listings = stages.listings(spark, root)
    path = f"{base}/candle_points"

    def handle(batch: DataFrame, batch_id: int) -> None:
        filled = instruments.fill_response_settlement(batch, listings)
        pts = payloads.candle_points(filled).filter(F.col("reason").isNull())
        rows = pts.select(*DEDUP_KEY).dropDuplicates(DEDUP_KEY).withColumn("day", F.to_date("ts"))
        lake.append_new_keys(batch.sparkSession, rows, path, DEDUP_KEY, ["day"])

    _run(stream_table(spark, root, "candle_responses"), handle, f"{base}/checkpoints/overlap_dedup")
    if not lake.table_exists(spark, path):
        return stages.candle_points(spark, root).select(*DEDUP_KEY).limit(0)
    return spark.read.parquet(path).select(*DEDUP_KEY)


ROLLUP_KEY = ["source", "exchange", "canonical", "market_type", "settlement_currency", "window_start"]


def stream_candle_rollup(spark: SparkSession, root: str, lake_dir: str | None = None,
                         from_tf: str = "5m", to_tf: str = "1h", files_per_batch: int | None = None) -> DataFrame:
    """Streamed 5-minute bars rolled into 1-hour bars, each emitted once when closed.

    Arrived bars are merged into a bar table (latest fetch wins).  A window is
    closed once the stream has seen a bar at or after its end; closed windows
    are rolled up from the gated bars and appended to the output exactly once.
    Each batch reads back only the day partitions it touched and those since
    the previous newest bar (kept in a one-row state file), so the work of a
    batch does not grow with the table.  Windows still open when the landed input
    is consumed are returned with the bars they have, but not stored, so bars that
    land later complete them.  Bars for a window already emitted are left to
    batch repair.
    """
    base = _base(spark, lake_dir, "stream_candle_rollup")
    listings = stages.listings(spark, root)
    bars_path, out_path = f"{base}/bars_{from_tf}", f"{base}/rollup_{to_tf}"
    newest_path = f"{base}/state/newest_bar"
    step = SECONDS[to_tf]

    def recent_windows(session: SparkSession, since_seconds=None, touched_days=()) -> DataFrame:
        """Roll up the windows that may not be emitted yet.

        Windows of a day-dividing timeframe lie inside one UTC day, so only the
        days this batch touched and the days since the previous newest bar can
        hold such windows; other day partitions are never read again.
        """
        bars = session.read.parquet(bars_path)
        if since_seconds is not None:
            recent = F.col("day") >= F.to_date(F.timestamp_seconds(F.lit(since_seconds - step)))
            bars = bars.filter(recent | F.col("day").isin(*touched_days)) if touched_days else bars.filter(recent)
        gated = bars.withColumn(
            "_day_bad", F.max(bronze_ops.candle_bad_bar().cast("int")).over(Window.partitionBy(*bronze_ops.DAY_GROUP))
        ).filter("_day_bad = 0").drop("_day_bad")
        return rollup_bars(gated, from_tf, to_tf).withColumn("day", F.to_date("window_start"))

    def previous_newest(session: SparkSession):
        if not lake.table_exists(session, newest_path):
            return None
        return session.read.parquet(newest_path).first()[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        filled = instruments.fill_response_settlement(batch, listings)
        pts = payloads.candle_points(filled).filter(F.col("timeframe") == from_tf)
        # Parse the batch once: the merge and the frontier both read the staged bars.
        stage = run_folder(session, "rollup-batch")
        bronze_ops.deduplicated_candles(pts).write.parquet(stage)
        rows = session.read.parquet(stage)
        lake.merge_into(session, rows, bars_path, bronze_ops.DAY_GROUP + ["ts"], ["day"],
                        F.struct("fetched_at", "response_id"))
        summary = rows.agg(F.max(F.unix_seconds("ts")).alias("newest"),
                           F.collect_set("day").alias("days")).first()
        prev = previous_newest(session)
        seen = [v for v in (prev, summary["newest"]) if v is not None]
        if not seen:
            return
        newest = max(seen)
        closed = recent_windows(session, prev, summary["days"] or ()).filter(F.unix_seconds("window_start") + step <= newest)
        lake.append_new_keys(session, closed, out_path, ROLLUP_KEY, ["day"])
        session.createDataFrame([(int(newest),)], "newest long").write.mode("overwrite").parquet(newest_path)

    _run(stream_table(spark, root, "candle_responses", files_per_batch), handle, f"{base}/checkpoints/candle_rollup")
    newest = previous_newest(spark)
    if newest is None:
        return rollup_bars(stages.bronze_candles(spark, root).limit(0), from_tf, to_tf)
    columns = [*ROLLUP_KEY, "open", "high", "low", "close", "volume", "bars", "is_complete"]
    still_open = recent_windows(spark, newest).filter(F.unix_seconds("window_start") + step > newest)
    still_open = still_open.select(*columns)
    return spark.read.schema(still_open.schema).parquet(out_path).select(*columns).unionByName(still_open)


def _utc(text: str):
    return F.lit(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)).cast("timestamp")


MARK_KEY = ["source", "exchange", "canonical", "market_type", "timeframe"]


def _run_incremental(spark, root, base, data_type, as_of, files_per_batch, table, to_points, deduplicate, bad, columns) -> DataFrame:
    """Load what landed since each series' mark, and return one row per series with its new mark."""
    started, advanced = f"{base}/marks/start_{data_type}", f"{base}/marks/advanced_{data_type}"
    marks = newest_marks(tables.source_marks(spark, root)).filter(F.col("data_type") == data_type).select(
        *MARK_KEY, F.timestamp_millis("last_successful_ms").alias("old_mark"))
    if lake.table_exists(spark, advanced):
        own = spark.read.parquet(advanced).groupBy(*MARK_KEY).agg(F.min("new_mark").alias("own_mark"))
        marks = marks.join(own, MARK_KEY, "full").select(*MARK_KEY, F.greatest("old_mark", "own_mark").alias("old_mark"))
    marks = lake.overwrite_table(marks, started)
    listings = stages.listings(spark, root)
    since_default = F.timestamp_seconds(F.unix_seconds(_utc(as_of)) - 86400)
    series_path = f"{base}/landed_series/{data_type}"

    def from_start(rows: DataFrame, start: DataFrame) -> DataFrame:
        """Rows at or after their series' start."""
        begun = F.col("ts") >= F.coalesce(F.col("old_mark"), since_default)
        return rows.join(small_side(start), MARK_KEY, "left").filter(begun).drop("old_mark")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        responses = instruments.fill_response_settlement(batch, listings)
        with lake.staging(session) as staged:
            points = staged(to_points(responses))
            parsed = points.filter(F.col("reason").isNull())
            lake.append_new_keys(session, parsed.select("source", *SERIES).distinct(), series_path, ["source", *SERIES], ["source"])
            rows = deduplicate(from_start(parsed, session.read.parquet(started)))
            ingest.merge_bronze(session, rows.select(*columns, "fetched_at", "symbol", "day"), base, data_type, bad)
            rejects = ingest.rejected_responses(responses, data_type).unionByName(ingest.rejected_points(points, data_type))
            lake.append_new_keys(session, rejects, f"{base}/rejects/{data_type}", ["source", "response_id", "pos"], ["source"])

    _run(stream_table(spark, root, table, files_per_batch), handle, f"{base}/checkpoints/incremental_{data_type}")
    no_rows = deduplicate(to_points(instruments.fill_response_settlement(tables.read_table(spark, root, table), listings)))
    series = no_rows.select("source", *SERIES).limit(0)
    loaded = no_rows.select("source", *SERIES, "ts").limit(0)
    if lake.table_exists(spark, series_path):
        series = spark.read.schema(series.schema).parquet(series_path)
        loaded = ingest.stored_bronze(no_rows.select(*columns, "fetched_at", "symbol", "day"), base, data_type)
    # Counted in the table since the start, so a point that landed twice counts once.
    counts = from_start(loaded, marks).groupBy("source", *SERIES).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("rows_loaded"))
    out = null_safe_join(series, counts, ["source", *SERIES], "left").join(marks, MARK_KEY, "left")
    out = out.filter(F.col("rows_loaded").isNotNull() | F.col("old_mark").isNotNull()).select(
        "source", *SERIES, "first_ts", "last_ts", F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.greatest("old_mark", "last_ts").alias("new_mark"))
    with lake.staging(spark) as staged:
        return lake.overwrite_table(staged(out), advanced)


def stream_incremental_open_interest(spark: SparkSession, root: str, lake_dir: str | None = None,
                                     as_of: str = AS_OF, files_per_batch: int | None = None) -> DataFrame:
    """Incremental open-interest ingest from each series' checkpoint.

    A series starts at its newest checkpoint for the same source, landed or
    advanced by an earlier run (one mark serves all settlements, so the least
    advanced one counts), else ``as_of`` minus 24 hours.  Points at or
    after the start are parsed as for bronze and merged into the OI table by
    day; dropped points go to rejects.  The advanced marks (never moved back) are
    written after the stream ends.  A failing series only loses its own points.
    """
    return _run_incremental(
        spark, root, _base(spark, lake_dir, "stream_incremental_open_interest"), "open_interest", as_of, files_per_batch,
        "oi_responses", payloads.oi_points, bronze_ops.deduplicated_open_interest, bronze_ops.oi_bad_point(), ingest.BRONZE_OI_COLUMNS)


def stream_incremental_candles(spark: SparkSession, root: str, lake_dir: str | None = None,
                               as_of: str = "2024-04-01 00:00:00", files_per_batch: int | None = None) -> DataFrame:
    """Incremental candle ingest from each series' checkpoint, by the rules of the open-interest job."""
    return _run_incremental(
        spark, root, _base(spark, lake_dir, "stream_incremental_candles"), "ohlcv", as_of, files_per_batch,
        "candle_responses", payloads.candle_points, bronze_ops.deduplicated_candles, bronze_ops.candle_bad_bar(), ingest.BRONZE_CANDLE_COLUMNS)


LANDING_FOLDER = ["provider", "landed_on"]


def land_responses(responses: DataFrame, path: str) -> DataFrame:
    """Add responses to folders by provider and UTC day of arrival; return the whole landing table.

    Whole rows are compared with those of the same folders, so landing them again adds
    nothing, while equal rows of one landing all stay.  File streams read the oldest files
    first, so days are written one after the other, and responses without a time last.
    """
    spark = responses.sparkSession
    # Read back from folder names, an empty provider is null.
    placed = responses.withColumn("provider", F.when(F.col("source") != "", F.col("source"))).withColumn("landed_on", F.to_date("fetched_at"))
    schema, stored = placed.schema, lake.table_exists(spark, path)
    if stored:
        touched = lake.partition_values(placed, LANDING_FOLDER)
        placed = placed.exceptAll(lake.read_partitions(spark, path, schema, touched, LANDING_FOLDER))
    with lake.staging(spark) as staged:
        new = staged(placed, "landed_on")
        days = [row["landed_on"] for row in lake.partition_values(new, ["landed_on"])]
        if not days and not stored:
            new.write.partitionBy(*LANDING_FOLDER).parquet(path)
        for day in sorted(days, key=lambda day: (day is None, day)):
            new.filter(F.col("landed_on").eqNullSafe(F.lit(day))).write.mode("append").partitionBy(*LANDING_FOLDER).parquet(path)
    return spark.read.schema(schema).parquet(path)


def candle_response_landing_folders(spark: SparkSession, root: str, lake_dir: str | None = None,
                                    files_per_batch: int = 20) -> DataFrame:
    """Land candle responses by day of arrival, and report each folder as a stream meets it.

    Every response is landed as it is, unusable payloads included.  The stream reads new
    files only and adds up its batches' counts, so a later landing costs what it brings;
    a large first landing wants more ``files_per_batch``.
    ``late`` counts responses fetched more than an hour after the end of their range.
    """
    base = _base(spark, lake_dir, "candle_response_landing_folders")
    path, arrivals = f"{base}/landing/candle_responses", f"{base}/arrivals"
    landed = land_responses(tables.candle_responses(spark, root), path)
    late = F.unix_micros("fetched_at") - F.unix_micros("range_end") > 3600 * 1_000_000

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy("source", "landed_on").agg(
            F.count("*").alias("responses"), F.count_if(late).alias("late"), F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"), F.min("range_start").alias("first_range_start"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted(batch).write.mode("overwrite").parquet(f"{arrivals}/batch_id={batch_id}")

    stream = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)
    _run(stream, handle, f"{base}/checkpoints/landing")
    schema = counted(landed).schema
    if not lake.table_exists(spark, arrivals):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(arrivals).groupBy("source", "landed_on").agg(
        *[F.sum(c).alias(c) for c in ("responses", "late")], F.min("first_fetched").alias("first_fetched"),
        F.max("last_fetched").alias("last_fetched"), F.min("first_range_start").alias("first_range_start"))
