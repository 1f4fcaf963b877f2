"""A quality classifier over document statistics.

Statistics of a text are standardised and mapped through random Fourier features,
which approximate a Gaussian kernel.  Ridge regression on the features is solved
from normal equations that each task sums over its rows.  Isotonic regression
turns the raw scores into probabilities; it is fitted on labelled rows that the
ridge did not see.

Null and empty texts have statistics of zero and are scored like any other.  With
no labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.words import words
from marketlake.session import run_folder
from marketlake.sources.tables import read_table

FEATURES = 192
KERNEL_WIDTH = 3.0
RIDGE = 1.0
CALIBRATION_BINS = 1000
# Tasks that sum normal equations; each sends one matrix of FEATURES x FEATURES.
SOLVER_TASKS = 32
N_STATISTICS = 12


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a text, none of them tied to a language or source."""
    text = text if isinstance(text, str) else ""
    found = words(text)
    n, chars, lines = max(1, len(found)), max(1, len(text)), text.split("\n")
    lowered = text.lower()
    letters = sum(len(word) for word in found)
    # Lower-casing can lengthen a text, so that its characters no longer stand side by side.
    lowered = lowered if len(lowered) == len(text) else map(str.lower, text)
    upper = sum(a != b for a, b in zip(text, lowered)) if text != lowered else 0
    return [
        np.log1p(len(found)),
        letters / n,
        len(set(found)) / n,
        len(set(zip(found, found[1:]))) / n,
        sum(map(text.count, "#*$%&|<>@~^{}[]\\")) / n,
        sum(map(text.count, "!?")) / n,
        sum(map(text.count, ".,;:")) / n,
        sum(map(text.count, "0123456789")) / chars,
        upper / chars,
        (len(lines) - len(set(lines))) / len(lines),
        np.log1p(len(lines)),
        max(map(len, found), default=0) / (letters / n + 5),
    ]


def with_statistics(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its statistics."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(text) for text in texts], dtype=object)

    return df.withColumn("statistics", measured(F.col(text_col))).drop(text_col)


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised statistics, and a constant."""
        rng = np.random.default_rng(7)
        directions = rng.normal(0, 1 / KERNEL_WIDTH, (N_STATISTICS, FEATURES))
        shifts = rng.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((rows - self.mean) / self.scale, -6, 6)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ directions + shifts)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(self.features(rows) @ self.weights, 0, 1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        raw = self.raw(rows)
        return raw if self.steps is None else np.interp(raw, *self.steps)


def isotonic(x: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing rates over sorted ``x`` by pooling neighbours that are out of order.

    Each pool is smoothed with one row at its own raw score, so that a small pool
    never claims certainty.
    """
    pools: list[list[float]] = []
    for at, good, n in zip(x, positives, counts):
        pools.append([at * n, good + at, n + 1.0, n])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([p[0] / p[3] for p in pools]), np.array([p[1] / p[2] for p in pools])


def fit(labelled: DataFrame) -> Model | None:
    """Fit on rows of ``statistics``, ``label`` (0 or 1) and ``calibrates``.

    Only sums of fixed size reach the Spark driver.
    """
    moments = labelled.select(F.posexplode("statistics").alias("i", "x")).groupBy("i").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("scale")).orderBy("i").collect()
    if not moments:
        return None
    model = Model(np.array([r["mean"] for r in moments]), np.array([max(r["scale"], 1e-3) for r in moments]), np.zeros(0))

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, right = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        for batch in batches:
            if len(batch):
                z = model.features(np.stack(batch["statistics"]))
                left += z.T @ z
                right += z.T @ batch["label"].to_numpy(float)
        yield pd.DataFrame({"a": [left.ravel()], "b": [right]})

    sums = labelled.where(~F.col("calibrates")).select("statistics", "label").coalesce(SOLVER_TASKS)
    parts = sums.mapInPandas(equations, "a array<double>, b array<double>").collect()
    left = sum(np.array(p["a"]) for p in parts).reshape(FEATURES + 1, FEATURES + 1)
    penalty = RIDGE * np.eye(FEATURES + 1)
    penalty[-1, -1] = 1e-6
    model.weights = np.linalg.solve(left + penalty, sum(np.array(p["b"]) for p in parts))

    binned = (
        labelled.where("calibrates")
        .select(F.round(_scores(model.raw)("statistics") * CALIBRATION_BINS).cast("int").alias("bin"), "label")
        .groupBy("bin").agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("bin").collect()
    )
    if binned:
        columns = (np.array([float(r[c]) for r in binned]) for c in ("bin", "good", "n"))
        bins, good, n = columns
        model.steps = isotonic(bins / CALIBRATION_BINS, good, n)
    return model


def _scores(function):
    @F.pandas_udf("double")
    def scored(rows: pd.Series) -> pd.Series:
        return pd.Series(function(np.stack(rows)) if len(rows) else [], dtype=float)

    return scored


def predict(measured: DataFrame, model: Model | None) -> DataFrame:
    """Replace ``statistics`` by ``score`` and ``predicted`` (1 from a score of 0.5)."""
    score = F.lit(0.5) if model is None else _scores(model.score)("statistics")
    return measured.withColumn("score", score).drop("statistics").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; two thirds of the labelled ones teach it."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    stage = run_folder(spark, "quality-statistics")
    with_statistics(documents.withColumn("held_out", held_out)).write.parquet(stage)
    measured = spark.read.parquet(stage)
    labels = read_table(spark, root, "labels").where("quality is not null").groupBy("doc_id").agg(
        F.max("quality").alias("label"))
    labelled = measured.where(~F.col("held_out")).join(labels, "doc_id").select(
        "statistics", "label", (F.xxhash64("doc_id") % 5 == 0).alias("calibrates"))
    return predict(measured, fit(labelled))
