"""Quality rules on repeated text, found with a suffix array over each document's words.

Suffixes are ranked by prefix doubling: the classes of suffixes that share their
first 1, 2, 4, ... words.  The common prefix of neighbours in suffix order then
gives the longest-common-prefix intervals, whose members are the maximal repeated
substrings.  The union of their spans is the covered part of a document, and the
longest of them its longest repeat; both are limited as fractions of its words.

Any long text repeats short phrases by chance, but seldom soon.  A repeat of fewer
than ``WINDOW`` words therefore counts as covered only if it recurs within ``NEARBY``
words, the fewer the shorter it is.

Many documents share one array, with ranks that never match across documents, so
short texts cost no more per word than long ones.  A null or empty text has no
words and is rejected as too short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.words import WHITE_SPACE, blocks, words
from marketlake.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Length of a short repeat, and the most words between the starts of two occurrences.
NEARBY = {3: 50, 4: 100, 5: 200, 6: 400, 7: 800}
MIN_WORDS = 20
MAX_WINDOW_PERCENT = 30
MAX_COVERED = 0.3
LEAST_COVERED = 10  # fewer covered words are one phrase said twice in a short text
MAX_LONGEST = 0.2
BLOCK_CHARS = 1_000_000

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_fraction double, longest_repeat long, base_failed boolean, kept boolean"
)


def longest_repeats(tokens: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each position, the words from there that occur again in the same document.

    ``tokens`` are word numbers of consecutive documents, ``owner`` the document of each.
    """
    n = len(tokens)
    if n == 0:
        return np.zeros(0, np.int64)
    _, group = np.unique(owner.astype(np.int64) * (int(tokens.max()) + 1) + tokens, return_inverse=True)
    levels, width = [], 1
    while True:
        counts = np.bincount(group)
        active = np.flatnonzero(counts[group] > 1)
        levels.append(group)
        if len(active) == 0:
            break
        # Suffixes that are unique by now keep their rank; the others are split by what follows.
        after = active + width
        inside = after < n
        inside[inside] = owner[after[inside]] == owner[active[inside]]
        follows = np.where(inside, group[np.minimum(after, n - 1)] + 1, 0)
        first = np.concatenate(([0], np.cumsum(counts)[:-1]))  # ranks leave room for the members of a class
        order = np.lexsort((follows, group[active]))
        a, f = group[active][order], follows[order]
        new = np.concatenate(([True], (a[1:] != a[:-1]) | (f[1:] != f[:-1])))
        start = np.concatenate(([True], a[1:] != a[:-1]))
        at = np.arange(len(a))
        place = first[a] + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(start, at, 0))
        ranked = first[group]
        ranked[active[order]] = place
        group, width = ranked, width * 2
    suffixes = np.argsort(group, kind="stable")
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(n - 1, np.int64)
    open_ = np.arange(n - 1)
    for level in range(len(levels) - 1, -1, -1):
        ranks = levels[level]
        i, j = left[open_] + common[open_], right[open_] + common[open_]
        same = (i < n) & (j < n)
        same[same] = ranks[i[same]] == ranks[j[same]]
        common[open_[same]] += 1 << level
    longest = np.zeros(n, np.int64)
    longest[left] = common
    np.maximum.at(longest, right, common)
    return longest


def _covered(longest: np.ndarray, at_least: int, length: int | None = None) -> np.ndarray:
    """Which words lie in a repeat of ``at_least`` words (or in its first ``length``)."""
    starts = np.flatnonzero(longest >= at_least)
    edge = np.zeros(len(longest) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + (longest[starts] if length is None else length), -1)
    return np.cumsum(edge[:-1]) > 0


def covering_repeats(tokens: np.ndarray, owner: np.ndarray, longest: np.ndarray) -> np.ndarray:
    """For each position, the length of the repeat from there that counts as covered, or 0."""
    lengths = np.where(longest >= WINDOW, longest, 0)
    for length, reach in NEARBY.items():
        at = np.flatnonzero(longest >= length)
        keys = [owner[at], *(tokens[at + i] for i in range(length))]
        order = np.lexsort(keys)  # equal runs of words stay in the order of their places
        near = np.diff(at[order]) <= reach
        for key in keys:
            near &= key[order][1:] == key[order][:-1]
        for side in (order[1:], order[:-1]):
            lengths[at[side[near]]] = np.maximum(lengths[at[side[near]]], length)
    return lengths


def measure(texts, max_covered: float = MAX_COVERED, max_longest: float = MAX_LONGEST) -> pd.DataFrame:
    """Measures and verdict of each text, in order."""
    parts = []
    for _, block in blocks(texts, BLOCK_CHARS):
        split = [words(text) for text in block]
        n_words = np.array([len(w) for w in split], np.int64)
        owner = np.repeat(np.arange(len(block)), n_words)
        tokens = pd.factorize(np.array([w for s in split for w in s], dtype=object))[0]
        longest = longest_repeats(tokens, owner)
        per_text = lambda flags: np.bincount(owner, weights=flags, minlength=len(block)).astype(np.int64)
        repeat_words = per_text(_covered(longest, WINDOW, WINDOW))
        covered_words = per_text(_covered(covering_repeats(tokens, owner, longest), 1))
        covered = covered_words / np.maximum(n_words, 1)
        longest_repeat = np.zeros(len(block), np.int64)
        np.maximum.at(longest_repeat, owner, longest)
        lines = [[x for x in text.split("\n") if x.strip(WHITE_SPACE)] for text in block]
        failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_WINDOW_PERCENT * n_words)
        long_repeat = (longest_repeat >= WINDOW) & (longest_repeat > max_longest * n_words)
        parts.append(pd.DataFrame({
            "n_words": n_words,
            "word_chars": [len(text) - sum(map(text.count, WHITE_SPACE)) for text in block],
            "n_symbols": [sum(map(text.count, SYMBOLS)) for text in block],
            "n_dup_lines": [len(x) - len(set(x)) for x in lines],
            "n_repeat_words": repeat_words,
            "covered_fraction": covered,
            "longest_repeat": longest_repeat,
            "base_failed": failed,
            "kept": ~failed & ((covered <= max_covered) | (covered_words < LEAST_COVERED)) & ~long_repeat,
        }))
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()


def judge(df: DataFrame, text_col: str = "text", **limits: float) -> DataFrame:
    """Add the repetition measures and ``kept`` to every row; rows and other columns stay."""
    taken = [name.split()[0] for name in MEASURES.split(", ")]
    rest = df.drop(*taken)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields] + [MEASURES])

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.concat([batch.reset_index(drop=True), measure(batch[text_col], **limits)], axis=1)

    return rest.mapInPandas(judged, schema)


def keep_documents(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Only the rows that pass, with their own columns.

    The verdict is a Python function of the text alone, so other columns, whatever
    their types, never leave the JVM.
    """
    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        return measure(texts)["kept"] if len(texts) else pd.Series([], dtype=bool)

    return df.where(passes(F.col(text_col)))


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return judge(documents).drop("text")
