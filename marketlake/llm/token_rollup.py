"""Token totals by source, language and tokenizer version, maintained from changes.

A batch of changes is reduced to signed sums: an insert adds a document and its tokens, a
delete takes them away, and a revision adds the difference to the count it replaces.  The
sums of a batch are stored in the batch's own partition, which a repeated commit replaces,
also by nothing, so replays don't count twice.  Totals are the sum of all batches and never need the
documents again.

Changes of a hot source are summed inside each task before the shuffle.  Null sources and
languages are groups of their own; null counts are 0.  Null and empty texts have no tokens, but
count as documents, and repeated rows count each time.  Without changes there are no totals.
"""

from __future__ import annotations

import os
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.piece_tokens import default_model, read_vocabulary, worker_encoder
from marketlake.session import run_folder
from marketlake.sources.tables import read_table

KEYS = ["source", "lang", "tokenizer"]
STORED = "source string, lang string, tokenizer string, documents long, tokens long"


def deltas(changes: DataFrame) -> DataFrame:
    """Signed documents and tokens per group.

    ``changes`` has the keys, ``change`` (insert, delete or revise), ``tokens`` (of the new
    text, or of the deleted one) and ``tokens_before`` (of the text that a revision replaces).
    A revision that moves a document to other keys is a delete and an insert.
    """
    tokens, before = (F.coalesce(F.col(c), F.lit(0)) for c in ("tokens", "tokens_before"))
    known = F.when(F.col("change").isin("insert", "delete", "revise"), F.col("change")).otherwise(
        F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null")))))
    signed = changes.withColumn("change", known)
    return signed.groupBy(*KEYS).agg(
        F.sum(F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).otherwise(0)).alias("documents"),
        F.sum(F.when(F.col("change") == "insert", tokens).when(F.col("change") == "delete", -tokens)
              .otherwise(tokens - before)).alias("tokens"))


def commit(changes: DataFrame, table: str, batch_id: str) -> None:
    """Store the sums of one batch; committing the same batch again replaces them."""
    deltas(changes).write.mode("overwrite").parquet(f"{table}/batch_id={quote(batch_id, safe='')}")


def totals(spark: SparkSession, table: str) -> DataFrame:
    """Documents and tokens per group over all batches; groups that became empty are left out."""
    found = spark.read.schema(STORED).parquet(table).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return found.where("documents != 0 or tokens != 0")


def with_token_counts(df: DataFrame, model_path: str) -> DataFrame:
    """Replace ``text`` by ``tokens``, the number of its tokens; no more than one text's ids are held."""
    shared = df.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        encoder = worker_encoder(shared.value)
        return pd.Series([len(encoder.encode(text)) for text in texts], dtype="int64")

    return df.withColumn("tokens", counted.asNondeterministic()("text")).drop("text")


def document_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of all documents, loaded as one batch of inserts."""
    model = default_model()
    counted = with_token_counts(read_table(spark, root, "documents").select("source", "lang", "text"), model)
    inserts = counted.select(
        "source", "lang", F.lit(os.path.basename(model)).alias("tokenizer"), F.lit("insert").alias("change"),
        "tokens", F.lit(None).cast("long").alias("tokens_before"))
    table = run_folder(spark, "token-totals")
    commit(inserts, table, "documents")
    return totals(spark, table)
