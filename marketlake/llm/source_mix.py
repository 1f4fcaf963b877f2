"""Mixes sources to target sizes by dependent rounding, with DataFrame operations only.

A source whose target is p times its size takes each document p times on average: the
whole part of p for sure, and one more copy with the fractional part as probability.
Pivotal rounding turns the probabilities into copies.  Two documents that are still
fractional pass mass, measured in words, between each other in a random direction until
one of them is settled.  The words taken from a source thus never drift from its target.

The pairing runs as a tree.  Documents are dealt into small groups within their source,
each group settles all but one document, and the documents left over meet in the next
level's groups.  The last one of a source is rounded to the nearest.  All random choices
are hashes of the documents, so reruns agree, and no task sees more than a group.

Null texts have size 0.  A null source is a source of its own, the last in order.  Rows
with equal ids, sources and sizes get equal numbers of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.stages import staged
from marketlake.operators.joins import small_side
from marketlake.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
GROUP = 64
WORD = r"[^\x20\x09-\x0D]+"
SETTLED = 1e-9


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Target words of each source: shares by weight, with what exceeds the bound shared out again."""
    totals = sizes.groupBy("source").agg(F.sum("words").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = staged(totals.withColumn("weight", weight.cast("double")), "sources")
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        capped = F.col("source_size") * most <= F.col("weight") * level
        row = sources.agg(
            F.count_if(capped).alias("n"), F.sum(F.when(capped, F.col("source_size") * most).otherwise(0)).alias("held"),
            F.sum(F.when(~capped, F.col("weight")).otherwise(0.0)).alias("open")).first()
        if row["n"] == full or not row["open"]:
            break
        full, level = row["n"], (wanted - row["held"]) / row["open"]
    target = F.least(F.col("source_size") * float(most), F.col("weight") * level)
    return sources.withColumn("target", target if wanted else F.lit(0.0)).drop("weight")


def _settle(state: Column, item: Column) -> Column:
    """Pass mass between the open document of ``state`` and ``item`` until one is settled."""
    one = state["open"]
    ratio = item["words"] / one["words"]
    # How far the open document can rise while the item falls, and the other way round.
    reach = F.struct(
        F.least(1 - one["p"], ratio * item["p"]).alias("up"),
        F.least(one["p"], ratio * (1 - item["p"])).alias("down"))
    chance = F.pmod(F.xxhash64(one["key"], item["key"]), F.lit(1 << 30)) / float(1 << 30)

    def moved(r: Column) -> Column:
        by = F.when(chance * (r["up"] + r["down"]) < r["down"], r["up"]).otherwise(-r["down"])
        return let(by, lambda d: F.struct((one["p"] + d).alias("p"), (item["p"] - d / ratio).alias("q")))

    def split(m: Column) -> Column:
        first = one.withField("p", m["p"])
        second = item.withField("p", m["q"])
        first_done = F.least(m["p"], 1 - m["p"]) <= F.least(m["q"], 1 - m["q"])
        done, left = F.when(first_done, first).otherwise(second), F.when(first_done, second).otherwise(first)
        return F.struct(left.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))

    return let(let(reach, moved), split)


def _is_open(item: Column) -> Column:
    return (item["p"] > SETTLED) & (item["p"] < 1 - SETTLED)


def pivotal_copies(items: DataFrame, group: int = GROUP) -> DataFrame:
    """Settle ``p`` of each row to 0 or 1, level by level; ``words`` is what a copy weighs.

    ``source`` and ``n_docs`` (the source's rows) place a row in the tree.
    """
    columns = items.columns
    row = F.struct(F.xxhash64("doc_id", "words").alias("key"), *columns)
    left, most = items, items.agg(F.max("n_docs")).first()[0] or 0
    settled, level, width = [], 0, 1
    while most:
        width *= group
        last = width >= most
        bucket = F.pmod(F.xxhash64("doc_id", F.lit(level)), F.ceil(F.col("n_docs") / width))
        groups = left.groupBy("source", bucket.alias("bucket")).agg(F.sort_array(F.collect_list(row)).alias("rows"))
        start = F.struct(F.col("rows")[0].alias("open"), F.slice("rows", 1, 0).alias("done"))

        def step(state: Column, item: Column) -> Column:
            put = lambda kept, gone: F.struct(kept.alias("open"), F.concat(state["done"], F.array(gone)).alias("done"))
            return (F.when(~_is_open(state["open"]), put(item, state["open"]))
                    .when(~_is_open(item), put(state["open"], item)).otherwise(_settle(state, item)))

        rest = F.slice("rows", 2, F.greatest(F.size("rows") - 1, F.lit(0)))
        folded = groups.select(F.aggregate(rest, start, step).alias("state"))
        out = F.concat(F.transform("state.done", lambda x: F.struct(x.alias("row"), F.lit(True).alias("settled"))),
                       F.array(F.struct(F.col("state.open").alias("row"), F.lit(last).alias("settled"))))
        done = staged(folded.select(F.inline(out)), "mix-level")
        settled.append(done.where("settled").select("row.*"))
        left = done.where("not settled").select(*[f"row.{c}" for c in columns])
        level += 1
        if last:
            break
    every = settled[0] if settled else items.withColumn("key", F.lit(0))
    for part in settled[1:]:
        every = every.unionByName(part)
    return every.select(*[c for c in columns if c != "p"], F.round("p").cast("int").alias("extra"))


def copies(df: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Copies of each document: ``doc_id``, ``source``, ``size``, its source's size and target, ``copies``, ``n_rows``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = staged(
        df.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source", "size")
        .agg(F.count("*").alias("n_rows")).withColumn("words", F.col("size") * F.col("n_rows")), "document-sizes")
    targets = staged(source_targets(sizes, weights, share, most), "source-targets")
    named = targets.withColumnRenamed("source", "name")
    joined = sizes.join(small_side(named), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # A copy of a document without words weighs nothing and needs no rounding.
    items = joined.withColumn("whole", F.floor(rate + SETTLED)).withColumn(
        "p", F.when(F.col("words") > 0, F.greatest(rate - F.col("whole"), F.lit(0.0))).otherwise(0.0))
    return pivotal_copies(items).select(
        "doc_id", "source", "size", "source_size", "target", "n_rows", (F.col("whole") + F.col("extra")).cast("int").alias("copies"))


def mix(df: DataFrame, **options) -> DataFrame:
    """Rows of ``df``, each as often as the mix takes it."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    taken = copies(df, **options).where("copies > 0").select(
        F.col("doc_id").alias("id_"), F.col("source").alias("source_"), F.col("size").alias("size_"), F.col("copies").alias("copies_"))
    same = F.col("doc_id").eqNullSafe(F.col("id_")) & F.col("source").eqNullSafe(F.col("source_")) & (size == F.col("size_"))
    return df.join(taken, same).withColumn("copy_", F.explode(F.sequence(F.lit(1), "copies_"))).select(*df.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document."""
    documents = read_table(spark, root, "documents").select("doc_id", "source", "text")
    found = copies(documents).withColumn("row_", F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int"))))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
