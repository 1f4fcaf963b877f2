"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1 that its code point determines.  A
trigram is bound by multiplying its letters' vectors, each rotated by its place;
the trigrams of a text are bundled by adding them up.  A language's prototype
bundles all its training texts, and a text gets the language whose prototype has
the largest cosine with its own vector.

Training adds up trigram counts per language inside each task, so one vector per
task and language is shuffled.  Texts without a letter, and all texts when nothing
was learned, are ``und`` with score 0.  Ties go to the first language by name.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.words import blocks
from marketlake.sources.tables import read_table

DIMENSIONS = 1024
BLOCK_CHARS = 300_000
TRIGRAMS_AT_ONCE = 20_000
_BITS = np.int64(21)
_MASK = np.int64((1 << 21) - 1)


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point itself if it is a letter, else 0."""
    return np.array([code if chr(code).isalpha() else 0 for code in range(sys.maxunicode + 1)], np.int64)


@lru_cache(maxsize=20_000)
def letter_vector(code: int) -> np.ndarray:
    """The random vector of one character; 0 is the gap between words."""
    return np.random.Generator(np.random.Philox(key=code)).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """Bound vectors of trigram codes, one row each."""
    out = None
    for place in range(3):
        codes, at = np.unique((trigrams >> (_BITS * place)) & _MASK, return_inverse=True)
        rows = np.stack([np.roll(letter_vector(int(code)), place) for code in codes])[at]
        out = rows if out is None else out * rows
    return out.astype(np.float32)


def trigram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, trigram code, count) of all letters' trigrams, lower-cased.

    What lies between letters counts as one gap; trigrams never span two texts.
    """
    lowered = [f" {text.lower()} " for text in texts]
    codes = letters()[np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in lowered])
    stays = np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0) | (owner[1:] != owner[:-1])))
    codes, owner = codes[stays], owner[stays]
    if len(codes) < 3:
        return (np.zeros(0, np.int64),) * 3
    trigrams = codes[2:] | (codes[1:-1] << _BITS) | (codes[:-2] << (2 * _BITS))
    inside = (owner[2:] == owner[:-2]) & (trigrams != 0)
    trigrams, owner = trigrams[inside], owner[2:][inside]
    kinds, trigrams = np.unique(trigrams, return_inverse=True)
    pairs, counts = np.unique(owner * max(1, len(kinds)) + trigrams, return_counts=True)
    return pairs // max(1, len(kinds)), kinds[pairs % max(1, len(kinds))], counts


def bundle(rows: np.ndarray, trigrams: np.ndarray, counts: np.ndarray, n_rows: int) -> np.ndarray:
    """Add up trigram vectors per row."""
    out = np.zeros((n_rows, DIMENSIONS), np.float32)
    kinds, at = np.unique(trigrams, return_inverse=True)
    for start in range(0, len(kinds), TRIGRAMS_AT_ONCE):
        part = kinds[start : start + TRIGRAMS_AT_ONCE]
        inside = (at >= start) & (at < start + len(part))
        table = np.zeros((n_rows, len(part)), np.float32)
        table[rows[inside], at[inside] - start] = counts[inside]
        out += table @ trigram_vectors(part)
    return out


def fit(texts: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Prototype vectors per language from all rows with a language.

    The result has one vector per language, whatever the number of rows.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                for _, block in blocks(group["text"], BLOCK_CHARS * 4):
                    _, trigrams, counts = trigram_counts(block)
                    kinds, at = np.unique(trigrams, return_inverse=True)
                    total = bundle(np.zeros(len(kinds), np.int64), kinds, np.bincount(at, counts), 1)[0]
                    sums[lang] = sums.get(lang, 0) + total.astype(np.float64)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": total})

    rows = (
        texts.where(F.col(lang_col).isNotNull())
        .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
        .mapInPandas(partial, "lang string, place int, value double")
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda x: x["value"]).alias("v"))
        .orderBy("lang")
        .collect()
    )
    return {row["lang"]: np.array(row["v"]) for row in rows if np.any(row["v"])}


def predict(df: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, at least 0) to every row."""
    names = sorted(prototypes)
    table = np.stack([prototypes[name] / np.linalg.norm(prototypes[name]) for name in names]) if names else None

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        langs, scores = np.full(len(texts), "und", dtype=object), np.zeros(len(texts))
        for start, block in blocks(texts if names else [], BLOCK_CHARS):
            rows, trigrams, counts = trigram_counts(block)
            vectors = bundle(rows, trigrams, counts, len(block))
            norms = np.linalg.norm(vectors, axis=1)
            cosines = (vectors @ table.T) / np.maximum(norms, 1e-9)[:, None]
            known = np.bincount(rows, minlength=len(block)) > 0
            best = cosines.argmax(axis=1)
            place = start + np.flatnonzero(known)
            langs[place] = np.array(names, dtype=object)[best[known]]
            scores[place] = np.clip(cosines.max(axis=1)[known], 0, 1)
        return pd.DataFrame({"lang_pred": langs, "score": scores})

    rest = df.drop("lang_pred", "score", "guess_")
    return rest.withColumn("guess_", guess(F.col(text_col))).select(*rest.columns, "guess_.lang_pred", "guess_.score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    marked = documents.withColumn("held_out", held_out)
    prototypes = fit(marked.where(~F.col("held_out")))
    return predict(marked.drop("lang"), prototypes).select("doc_id", "held_out", "lang_pred", "score")
