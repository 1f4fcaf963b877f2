"""Exact Jaccard similarity join on word shingles, and the groups that its links form.

The documents and their shingles are a sparse incidence matrix.  Its product with
its own transpose holds the overlap of every pair; this job computes only the part
that can reach the wanted similarity:

1. Tasks hash each text's shingles and send them out in blocks of columns, packed as
   arrays.
2. Columns with a single entry can't add to an overlap.  They are dropped, but they
   count towards a row's size.
3. A pair that reaches the bound must share one of the rarest shingles of each side,
   as many as the row may miss plus one.  Rows whose rarest shingles are all their own
   have no partner and leave.  Documents with equal shingle sets are one row from here on.
4. The rest are compared, with overlaps counted over all shared shingles.  First each
   row meets the smallest row of every rare shingle it has; then only pairs that are
   not yet in one group are compared.  Large groups of near copies thus cost about one
   comparison per member, and no link between two groups is lost.

Shingles are told apart by 48 bits of their hashes, sets by 64.  Null and empty texts have an empty set, link
with nothing and form a group of their own.  Rows with equal ids and different texts
are compared as different documents; a row without an id has no group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import components
from marketlake.llm.stages import staged
from marketlake.llm.words import blocks, shingle_set
from marketlake.sources.tables import read_table

WIDTH = 5
PERCENT = 75
BLOCK_CHARS = 2_000_000
LEAST_BLOCKS = 256
ROWS_PER_BLOCK = 2000

# Matrix entries travel packed: six bytes of each shingle's hash, the number of its document
# within the ``origin`` it was read in, and later the number of documents that have it.
ENTRIES = "block int, origin long, shingles binary, docs binary, counts binary"


def _six_bytes(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _hashes(column: pd.Series) -> np.ndarray:
    packed = np.frombuffer(b"".join(column), np.uint8).reshape(-1, 6)
    out = np.zeros((len(packed), 8), np.uint8)
    out[:, :6] = packed
    return out.view("<u8").ravel()


def hash_set(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set of shingle hashes."""
    mixed = (shingles ^ (shingles >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return int(np.bitwise_xor.reduce(mixed ^ (mixed >> np.uint64(27)), initial=np.uint64(len(shingles))).view(np.int64))


def incidence(df: DataFrame, n_blocks: int, width: int) -> DataFrame:
    """Matrix entries by column block; a row without shingles describes the documents of an origin.

    Its ``docs`` holds the id, set hash and set size of each, and its block number is
    negative, spread like the others.
    """

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        origin = TaskContext.get().partitionId() * 1_000_003
        for batch in batches:
            ids = batch["doc_id"].to_numpy(np.int64)
            for start, block in blocks(batch["text"], BLOCK_CHARS):
                sets = [shingle_set(text, width) for text in block]
                sizes = np.array([len(s) for s in sets], np.int64)
                rows = np.array([hash_set(s) for s in sets], np.int64)
                about = np.stack([ids[start : start + len(block)], rows, sizes], axis=1)
                out = [(-1 - origin % n_blocks, origin, None, about.tobytes(), None)]
                shingles, docs = np.concatenate(sets), np.repeat(np.arange(len(block), dtype=np.uint16), sizes)
                column = (shingles % np.uint64(n_blocks)).astype(np.int64)
                order = np.argsort(column, kind="stable")
                edges = np.searchsorted(column[order], np.arange(n_blocks + 1))
                for k in np.flatnonzero(np.diff(edges)):
                    at = order[edges[k] : edges[k + 1]]
                    out.append((int(k), origin, _six_bytes(shingles[at]), docs[at].tobytes(), None))
                yield pd.DataFrame(out, columns=["block", "origin", "shingles", "docs", "counts"])
                origin += 1

    return df.select("doc_id", "text").mapInPandas(entries, ENTRIES)


def shared_columns(entries: DataFrame) -> DataFrame:
    """Entries of columns that several documents have, with their number; descriptions pass."""

    def counted(group: pd.DataFrame) -> pd.DataFrame:
        if group["block"].iloc[0] < 0:
            return group
        shingles = _hashes(group["shingles"])
        order = np.argsort(shingles)
        edges = np.flatnonzero(np.concatenate(([True], shingles[order][1:] != shingles[order][:-1], [True])))
        counts = np.empty(len(shingles), np.int64)
        counts[order] = np.repeat(np.diff(edges), np.diff(edges))
        out, start = [], 0
        for origin, packed, docs in zip(group["origin"], group["shingles"], group["docs"]):
            end = start + len(packed) // 6
            kept = counts[start:end] > 1
            if kept.any():
                out.append((0, origin, _six_bytes(shingles[start:end][kept]), np.frombuffer(docs, np.uint16)[kept].tobytes(),
                            counts[start:end][kept].tobytes()))
            start = end
        return pd.DataFrame(out, columns=["block", "origin", "shingles", "docs", "counts"])

    return entries.groupBy("block").applyInPandas(counted, ENTRIES)


def candidate_rows(shared: DataFrame, percent: int) -> DataFrame:
    """Every document with its set hash (``row``) and size.

    Those that may have a partner also have their shared shingles and, of these, the rare
    ones that a partner must share.
    """

    def gathered(group: pd.DataFrame) -> pd.DataFrame:
        described = group["shingles"].isna()
        about = np.frombuffer(group.loc[described, "docs"].iloc[0], np.int64).reshape(-1, 3)
        group = group[~described]
        shingles, docs = _hashes(group["shingles"]).view(np.int64), np.frombuffer(b"".join(group["docs"]), np.uint16)
        counts = np.frombuffer(b"".join(group["counts"]), np.int64)
        order = np.lexsort((shingles, counts, docs))
        edges = np.searchsorted(docs[order], np.arange(len(about) + 1))
        out = []
        for i, (doc_id, row, size) in enumerate(about.tolist()):
            own = shingles[order[edges[i] : edges[i + 1]]]
            may_miss = size - -(-size * percent // 100)
            rare = may_miss + 1 - (size - len(own))
            out.append((doc_id, row, size, own, own[:rare]) if size and rare > 0 else (doc_id, row, size, None, None))
        return pd.DataFrame(out, columns=["doc_id", "row", "size", "shingles", "rare"])

    return shared.groupBy("origin").applyInPandas(
        gathered, "doc_id long, row long, size long, shingles array<long>, rare array<long>")


def _linked(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose overlap reaches the bound."""
    side = lambda name: rows.select(F.col("row").alias(name), F.col("size").alias(f"size_{name}"), F.col("shingles").alias(f"in_{name}"))
    overlap = F.size(F.array_intersect("in_a", "in_b"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .withColumn("overlap", overlap)
        .where(F.col("overlap") * 100 >= percent * (F.col("size_a") + F.col("size_b") - F.col("overlap")))
        .select("a", "b")
    )


def links(rows: DataFrame, percent: int) -> DataFrame:
    """Links that connect the same rows as all pairs reaching the bound would."""
    # ``rest``: a row's shared shingles from this one on, in the order that all rows follow.
    entries = rows.select("row", "size", F.size("shingles").alias("shared"), F.posexplode("rare").alias("place", "shingle"))
    entries = entries.withColumn("rest", F.col("shared") - F.col("place")).drop("place")
    # A row with few shingles of its own is the likeliest centre of a group of near copies.
    central = F.max(F.struct(F.col("shared") / F.col("size"), "row"))["row"]
    hubs = entries.groupBy("shingle").agg(central.alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    first = entries.join(hubs, "shingle").where("row != b").select(F.col("row").alias("a"), "b").distinct()
    found = staged(_linked(first, rows, percent), "links")
    groups = components(found)
    labelled = staged(
        entries.join(groups, entries["row"] == groups["node"], "left")
        .select("shingle", "row", "size", "rest", F.coalesce("root", "row").alias("root")), "rare-shingles")
    # In each column, members of the largest group need no comparison among themselves.
    per_group = labelled.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    main = per_group.groupBy("shingle").agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.count("*").alias("groups"))
    mixed = labelled.join(main.where("groups > 1").drop("groups"), "shingle")
    named = lambda df, name: df.select("shingle", *[F.col(c).alias(f"{c}_{name}") for c in df.columns if c != "shingle"])
    others, everyone = named(mixed.where("root != main"), "a"), named(mixed, "b")
    # At the first shingle that a pair shares, its whole overlap still lies ahead of both rows.
    reaches = f"least(rest_a, rest_b) * {100 + percent} >= {percent} * (size_a + size_b)"
    once = "(root_b = main_b or row_a < row_b)"
    second = others.join(everyone, "shingle").where(f"root_a != root_b and {once} and {reaches}")
    pairs = second.select(F.col("row_a").alias("a"), F.col("row_b").alias("b")).distinct()
    return found.unionByName(_linked(pairs, rows, percent))


def group_near_duplicates(df: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``) of each row of ``doc_id`` and ``text``.

    ``component_id`` is the smallest id that links reach, the row's own included.
    """
    n_blocks = max(LEAST_BLOCKS, df.count() // ROWS_PER_BLOCK)
    entries = incidence(df.where("doc_id is not null"), n_blocks, width)
    every = staged(candidate_rows(shared_columns(entries), percent), "shingle-rows")
    members = every.select("doc_id", "row", F.col("size").alias("n_shingles"))
    rows = every.where("rare is not null").select("row", "size", "shingles", "rare").dropDuplicates(["row"])
    groups = components(links(staged(rows, "candidate-rows"), percent))
    least = members.where("n_shingles > 0").groupBy("row").agg(F.min("doc_id").alias("first"))
    rooted = least.join(groups, least["row"] == groups["node"], "left").select("row", "first", F.coalesce("root", "row").alias("root"))
    roots = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(roots, "root").select("row", "component_id")
    grouped = members.join(named, "row", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    nameless = df.where("doc_id is null").select(
        "doc_id", F.lit(None).cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"))
    return grouped.unionByName(nameless)


def keep_first(df: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row of each group, that with the smallest id; rows without an id stay.

    Of repeated rows with the same id and text, one stays.
    """
    groups = group_near_duplicates(df.select("doc_id", "text"), width, percent)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = df.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(df.where("doc_id is null"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group_near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
