"""Compresses vectors to one short code per part, with codebooks learnt from all vectors.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in the codebook of its position.  Components are whole multiples of 1/``SCALE``, so
that every run gives the same codebooks whatever way Spark splits the rows.

The nearest entry is found by equal-average search.  Entries are sorted by the sum of their
components; the squared gap between two sums, over the number of components, never exceeds
the squared distance.  The search starts at the part's own sum and goes outwards until that
bound is above the best distance so far.

Vectors that are null or hold null or non-finite components are left out, and so are those
that differ in length from the vector with the smallest id.  A length that isn't a multiple
of the number of parts is filled up with zeros.  Components beyond ``LARGEST`` / ``SCALE``
count as that bound.  With fewer vectors than entries the codebooks are smaller; without any
there are no rows.  Repeated rows count and are returned each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.stages import staged
from marketlake.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 24


def whole_parts(vectors: list[np.ndarray], parts: int) -> np.ndarray:
    """Vectors as whole numbers, by vector, part and position in the part."""
    stacked = np.stack(vectors).astype(np.float64)
    whole = np.clip(np.floor(stacked * SCALE), -LARGEST, LARGEST).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts))).reshape(len(whole), parts, -1)


def nearest_entries(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest entry; of equally near ones the first."""
    width = rows.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums = entries[order].sum(axis=1)
    own = rows.sum(axis=1)
    # A sum beyond all others ends the search on either side.
    far = np.int64(1 << 40)
    bounded = np.concatenate(([sums[0] - far], sums, [sums[-1] + far]))
    above = np.searchsorted(sums, own) + 1
    below = above - 1
    best = np.full(len(rows), np.iinfo(np.int64).max)
    found = np.zeros(len(rows), np.int64)
    active = np.arange(len(rows))
    while len(active):
        gap_below = own[active] - bounded[below[active]]
        gap_above = bounded[above[active]] - own[active]
        down = gap_below <= gap_above
        gap = np.where(down, gap_below, gap_above)
        at = np.where(down, below[active], above[active])
        # Compared by division, so that the first, unlimited distance can't overflow.
        open_ = (at > 0) & (at <= len(sums)) & (-(-(gap * gap) // width) <= best[active])
        active, at, down = active[open_], at[open_], down[open_]
        entry = order[at - 1]
        distance = ((rows[active] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[active]) | ((distance == best[active]) & (entry < found[active]))
        best[active[better]], found[active[better]] = distance[better], entry[better]
        below[active[down]] -= 1
        above[active[~down]] += 1
    return found, best


def assign(parts: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances of all parts."""
    found = [nearest_entries(parts[:, p], codebooks[p]) for p in range(parts.shape[1])]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def by_id(rows: DataFrame) -> DataFrame:
    return rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding")


def usable(df: DataFrame) -> DataFrame:
    """Rows whose vector has only finite components and the length of the first such vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    first = by_id(rows).select(F.size("embedding")).first()
    return rows.where(F.size("embedding") == first[0]) if first else rows


def _moved(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the mean of the parts assigned to it.

    Tasks sum their own rows; the Spark driver gets one row per codebook component.
    """
    n_parts, n_entries, width = codebooks.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros_like(codebooks), np.zeros((n_parts, n_entries), np.int64)
        for batch in batches:
            if len(batch):
                parts = whole_parts(list(batch["embedding"]), n_parts)
                entries, _ = assign(parts, codebooks)
                for p in range(n_parts):
                    np.add.at(total[p], entries[:, p], parts[:, p])
                    count[p] += np.bincount(entries[:, p], minlength=n_entries)
        used = np.flatnonzero(np.repeat(count.ravel(), width))
        yield pd.DataFrame({"at": used, "total": total.ravel()[used], "n": np.repeat(count.ravel(), width)[used]})

    summed = rows.select("embedding").mapInPandas(sums, "at long, total long, n long").groupBy("at").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
    moved = codebooks.copy()
    moved.ravel()[summed["at"].to_numpy()] = summed["total"].to_numpy() // summed["n"].to_numpy()
    return moved


def learn(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks by part, entry and position, started from the vectors with the smallest ids."""
    first = by_id(rows).limit(entries).collect()
    if not first:
        return None
    started = whole_parts([np.array(r["embedding"]) for r in first], parts)
    codebooks = np.ascontiguousarray(started.transpose(1, 0, 2))
    for _ in range(rounds):
        codebooks = _moved(rows, codebooks)
    return codebooks


def digest(codebooks: np.ndarray) -> str:
    """A digest of all entries, by which two sets of codebooks can be told apart."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(df: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits a part) and ``error``, the squared distance."""
    n_parts = len(codebooks)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                entries, distances = assign(whole_parts(list(batch.pop("embedding")), n_parts), codebooks)
                batch["code"] = [bytes(row).hex() for row in entries.astype(np.uint8)]
                batch["error"] = distances.sum(axis=1)
                yield batch

    # Ids and labels travel as text, since a null among them would turn the others into floating-point numbers.
    rows = df.selectExpr("cast(vec_id as string) vec_id", "cast(label as string) label", "embedding")
    out = rows.mapInPandas(coded, "vec_id string, label string, code string, error long")
    return out.withColumns({"vec_id": F.col("vec_id").cast("long"), "label": F.col("label").cast(df.schema["label"].dataType)})


def compressed_vectors(df: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Codes of all usable rows of ``vec_id``, ``embedding`` and ``label``, and their errors by label."""
    rows = usable(df.select("vec_id", "embedding", "label"))
    codebooks = learn(rows, parts, entries, rounds)
    if codebooks is None:
        schema = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
        return df.sparkSession.createDataFrame([], schema)
    codes = staged(compress(rows, codebooks), "vector-codes")
    # Summed before the join, so that a label of many rows is one row here.
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all stored embeddings."""
    return compressed_vectors(read_table(spark, root, "embeddings"))
