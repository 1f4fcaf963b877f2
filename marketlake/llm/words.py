"""Words and word shingles of whole texts, as numpy arrays inside tasks.

A word is a run of characters other than ASCII white space.  Hashes are 64-bit
and depend only on the characters, so they agree across tasks and runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Odd multipliers that make a window's hash depend on the order of its words.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def words(text: str | None) -> list[str]:
    """The words of ``text``; none for a null."""
    return WORD.findall(text) if text else []


def word_hashes(items: list[str]) -> np.ndarray:
    """One 64-bit hash per word."""
    if not items:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(items, dtype=object), categorize=False)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` words; a shorter, non-empty text is one window."""
    if len(hashes) == 0:
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    mixed = np.zeros(count, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + count]) * _STEP
        mixed ^= mixed >> np.uint64(32)
    return (mixed * _MIX) ^ (mixed >> np.uint64(29))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased ``width``-word shingles of a text."""
    return np.unique(window_hashes(word_hashes(words((text or "").translate(ASCII_LOWER))), width))


def blocks(texts: Iterable[str | None], most_chars: int, most_texts: int = 50_000) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole texts up to about ``most_chars`` characters, with their first position.

    Nulls become empty texts.  A text longer than the bound is a block of its own.
    """
    start, size, held = 0, 0, []
    for text in texts:
        text = text if isinstance(text, str) else ""
        if held and (size + len(text) > most_chars or len(held) == most_texts):
            yield start, held
            start, size, held = start + len(held), 0, []
        held.append(text)
        size += len(text)
    if held:
        yield start, held
