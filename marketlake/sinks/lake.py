"""Partitioned Parquet tables with key merges.

Plain Parquet has no MERGE, so a keyed write is:

1. read only the partitions the batch touches, whose values become literal filters
   that the scan prunes by;
2. union them with the batch and keep one row per key by a stated order;
3. stage the result in a folder of this run (a table cannot be overwritten
   while it is being read), then
4. overwrite exactly those partitions with dynamic partition overwrite.

Partitions the batch does not touch are never rewritten, and replaying a batch
converges to the same table.  The stage also cuts the lineage, so a lost
executor recomputes from the staged files rather than from the raw payloads.
This is a single-writer protocol.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.session import run_folder

CLEARING_JOBS = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run created (staging only)."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that writes rows, in folders by a column if asked, and reads them back.

    The files go when the block ends.
    """
    folders = []

    def staged(rows: DataFrame, by: str | None = None) -> DataFrame:
        folders.append(f"{run_folder(spark, 'stage')}-{uuid.uuid4().hex[:6]}")
        (rows.hint("rebalance", by).write.partitionBy(by) if by else rows.write).parquet(folders[-1])
        return spark.read.schema(rows.schema).parquet(folders[-1])

    yield staged
    for folder in folders:
        _remove_own(spark, folder)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str] | None = None) -> None:
    """Overwrite the partitions present in ``df``; others stay as they are.

    Rows are clustered by the partition columns with a rebalance hint, so a
    partition is written as few files, and adaptive execution splits an
    oversized partition over several tasks instead of one.  Files are sorted
    by ``sort_cols`` so Parquet statistics prune within a partition.
    """
    out = df.hint("rebalance", *partition_cols)
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def keep_one_per_key(rows: DataFrame, key_cols: list[str], order: Column, latest: bool = True) -> DataFrame:
    """One row per key: the largest ``order`` when ``latest``, else the smallest."""
    value_cols = [c for c in rows.columns if c not in key_cols]
    pick = F.max_by if latest else F.min_by
    return (
        rows.groupBy(*key_cols)
        .agg(pick(F.struct(*value_cols), order).alias("w"))
        .select(*key_cols, *[F.col(f"w.{c}").alias(c) for c in value_cols])
    )


def merge_into(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    key_cols: list[str],
    partition_cols: list[str],
    order: Column,
    latest: bool = True,
    sort_cols: list[str] | None = None,
    unique_batch: bool = False,
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    announce: Callable[[list[Row]], None] = lambda partitions: None,
) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` by key and return the table.

    ``order`` (an expression over the batch columns) decides which version of
    a key survives: the largest when ``latest``, else the smallest, so
    ``latest=False`` gives insert-if-absent semantics.  Keys must determine
    the partition, so a key's stored version lies in a touched partition.
    ``unique_batch`` states that the batch holds one row per key already, which
    saves the key aggregation when the table is new.  ``finish`` recomputes columns
    that depend on all rows of a partition; it sees stored and new rows together.
    ``announce`` is given the partitions of an existing table before they are rewritten.
    """
    schema = batch.schema
    if not table_exists(spark, path):
        rows = batch.withColumn("_order", order)
        merged = rows if unique_batch else keep_one_per_key(rows, key_cols, F.col("_order"), latest=latest)
        write_partitioned(finish(merged.drop("_order")), path, partition_cols, sort_cols)
        return spark.read.schema(schema).parquet(path)
    with staging(spark) as staged:
        rows = staged(batch)
        touched = partition_values(rows, partition_cols)
        announce(touched)
        stored = read_partitions(spark, path, schema, touched, partition_cols)
        ordered = stored.unionByName(rows).withColumn("_order", order)
        merged = keep_one_per_key(ordered, key_cols, F.col("_order"), latest=latest).drop("_order")
        write_partitioned(staged(finish(merged)), path, partition_cols, sort_cols)
    return spark.read.schema(schema).parquet(path)


def same_values(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition under which nulls equal each other."""
    condition = F.lit(True)
    for column in columns:
        condition = condition & left[column].eqNullSafe(right[column])
    return condition


def partition_values(rows: DataFrame, partition_cols: list[str]) -> list[Row]:
    """The partitions that ``rows`` lie in; there are as many as a batch has days of a table."""
    return rows.select(*partition_cols).distinct().collect()


def within(rows: DataFrame, partitions: list[Row], partition_cols: list[str]) -> DataFrame:
    """``rows`` of the given partitions, null values included.

    The literal filters prune a scan's partitions; the join settles combinations of values.
    """
    condition = F.lit(True)
    for column in partition_cols:
        values = {partition[column] for partition in partitions}
        known = F.col(column).isin([value for value in values if value is not None])
        condition = condition & ((known | F.col(column).isNull()) if None in values else known)
    schema = T.StructType([rows.schema[column] for column in partition_cols])
    touched = rows.sparkSession.createDataFrame([tuple(p[c] for c in partition_cols) for p in partitions], schema)
    pruned = rows.filter(condition)
    return pruned.join(F.broadcast(touched), same_values(pruned, touched, partition_cols), "left_semi")


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, partitions: list[Row], partition_cols: list[str]) -> DataFrame:
    """Stored rows of the given partitions."""
    return within(spark.read.schema(schema).parquet(path), partitions, partition_cols)


def replace_partitions(rows: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str], partitions: list[Row],
                       all_filled: bool = False) -> None:
    """Make ``rows`` the whole content of the given partitions; other files stay as they are.

    A partition that has no rows any more is overwritten with an empty file.  ``all_filled``
    states that each given partition has rows now, which saves reading the table for that.
    """
    spark, schema = rows.sparkSession, rows.schema
    values = lambda found: {tuple(row[c] for c in partition_cols) for row in found}
    with staging(spark) as staged:
        new = staged(rows)
        filled = values(partition_values(new, partition_cols))
        if not all_filled:
            stored = table_exists(spark, path)
            partitions = partition_values(read_partitions(spark, path, schema, partitions, partition_cols), partition_cols) if stored else []
        if filled:
            write_partitioned(new, path, partition_cols, sort_cols)
        names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        nothing = new.drop(*partition_cols).filter(F.lit(False))

        def clear(partition: tuple) -> None:
            folder = "/".join(names.getPartitionPathString(c, None if v is None else str(v)) for c, v in zip(partition_cols, partition))
            nothing.write.mode("overwrite").parquet(f"{path}/{folder}")

        # Each is a job of one short task, so several run at once.
        with ThreadPoolExecutor(CLEARING_JOBS) as pool:
            list(pool.map(clear, values(partitions) - filled))


def delete_rows(spark: SparkSession, path: str, schema: T.StructType, condition: Column, partition_cols: list[str], sort_cols: list[str],
                touched: list[Row]) -> None:
    """Delete the rows that meet ``condition``, rewriting only ``touched``, the partitions that hold some."""
    if touched:
        kept = read_partitions(spark, path, schema, touched, partition_cols).filter(~F.coalesce(condition, F.lit(False)))
        replace_partitions(kept, path, partition_cols, sort_cols, touched, all_filled=True)


def delete_and_add(path: str, rows: DataFrame, partitions: list[Row], partition_cols: list[str]) -> None:
    """Replace what a small unpartitioned table has of the given days by ``rows``."""
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    gone = within(stored, partitions, partition_cols).select(*partition_cols).distinct()
    kept = stored.join(gone, same_values(stored, gone, partition_cols), "left_anti")
    with staging(rows.sparkSession) as staged:
        overwrite_table(staged(kept.unionByName(rows)), path)


def append_new_keys(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    key_cols: list[str],
    partition_cols: list[str],
) -> DataFrame:
    """Append only rows whose key is not stored yet; stored rows never change.

    Keys must determine the partition, so only touched partitions are read.  A new table
    takes the batch as it is, without a staged copy.
    """
    schema = batch.schema

    def append(rows: DataFrame) -> None:
        rows.hint("rebalance", *partition_cols).write.mode("append").partitionBy(*partition_cols).parquet(path)

    if not table_exists(spark, path):
        append(batch)
        return spark.read.schema(schema).parquet(path)
    with staging(spark) as staged:
        new = staged(batch)
        touched = partition_values(new, partition_cols)
        stored_keys = read_partitions(spark, path, schema, touched, partition_cols).select(*key_cols)
        # Staged again, since a table can't take rows while it is being read.
        append(staged(new.join(stored_keys, same_values(new, stored_keys, key_cols), "left_anti")))
    return spark.read.schema(schema).parquet(path)


def replace_table(df: DataFrame, path: str, partition_cols: list[str], sort_cols: list[str]) -> DataFrame:
    """Write a derived table whole, so that partitions without rows disappear."""
    (df.hint("rebalance", *partition_cols).sortWithinPartitions(*partition_cols, *sort_cols)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_cols).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Write a small derived table (marks, reports) whole; return it read back."""
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_partitions(spark: SparkSession, path: str, partitions: list[dict]) -> None:
    """Remove partition folders of a table that this run wrote itself."""
    from urllib.parse import quote

    for spec in partitions:
        sub = "/".join(f"{k}={quote(str(v), safe='')}" for k, v in spec.items())
        _remove_own(spark, f"{path}/{sub}")
