"""Removes passages that occur in more than one place, keeping the earliest.

Texts are cut at line breaks, at sentence ends, between equal words and after words whose
hash meets a fixed rule.  The words themselves decide most cuts, so all copies of a passage are cut alike,
also when they start or end inside a sentence.  From each cut, the shortest stretches of
at least ``MIN_WORDS`` words to a later and from an earlier cut are looked up by digest,
which ignores case and white space.  The occurrence in the document with the smallest id,
and there the first, is kept; the words of all others go.  Shorter phrases that recur by
chance stay, and so do a passage's few words before its first and after its last cut.

Texts are dealt to shelves of some thousand documents.  A shelf sends each digest once, with the
smallest id that has it, and gets back those that repeat.  However common a passage is, it is
thus one entry per shelf.  The shelf then cuts its texts again and marks what has to go, so
places never leave it.

Results keep offsets into the original texts.  Null and empty texts have no stretches.
Rows with equal ids count as one document; rows without an id are left alone.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.words import WHITE_SPACE, blocks
from marketlake.sources.tables import read_table

MIN_WORDS = 10
BLOCK_CHARS = 2_000_000
CUT_AFTER = np.uint64(4)  # one distinct word in so many ends a unit
STOPS = ".!?"
# A word also ends after its full stops, so that text glued to a sentence end is told apart.
PIECE = re.compile(r"[^\x20\x09-\x0D.!?]*[.!?]+|[^\x20\x09-\x0D.!?]+")
SHELF_ROWS = 4000
# Digests are sent in packets of about this size at least.
PACKET = 20
# Odd, so that it has an inverse and equal stretches get equal digests wherever they start.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.ones(1, np.uint64), np.full(n, base, np.uint64)), dtype=np.uint64)


def _stretches(cuts: np.ndarray, min_words: int) -> np.ndarray:
    """Rows of first and end word: the shortest long enough from each cut, and up to each cut."""
    later = np.searchsorted(cuts, cuts + min_words)
    earlier = np.searchsorted(cuts, cuts - min_words, side="right") - 1
    onward, back = later < len(cuts), earlier >= 0
    return np.concatenate([
        np.stack([cuts[onward], cuts[later[onward]]], axis=1), np.stack([cuts[earlier[back]], cuts[back]], axis=1)])


def text_stretches(texts: list[str], min_words: int = MIN_WORDS) -> dict[str, np.ndarray]:
    """Stretches of each text (``at``): first and end word, first and end character, and digest."""
    joined = "\n".join(texts)
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    blank, stop = np.isin(chars, [ord(c) for c in WHITE_SPACE]), np.isin(chars, [ord(c) for c in STOPS])
    parted = blank[:-1] | blank[1:] | (stop[:-1] & ~stop[1:])  # between neighbouring characters
    starts = np.flatnonzero(np.append(True, parted)[: len(chars)] & ~blank)
    ends = np.flatnonzero(np.append(parted, True)[: len(chars)] & ~blank) + 1
    n = len(starts)
    hashes = pd.util.hash_array(np.array(PIECE.findall(joined.lower()), dtype=object)) if n else np.zeros(0, np.uint64)
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    edges = np.searchsorted(starts, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(edges))
    # A word said over and over may never meet the rule, so it is cut each time.
    again = np.append(False, hashes[1:] == hashes[:-1])[:n]
    decided = np.flatnonzero(stop[ends - 1] | again | (hashes % CUT_AFTER == 0)) + 1
    breaks = np.searchsorted(starts, np.flatnonzero(chars == ord("\n")))
    # Line breaks add stretches, but never replace those that a copy with other breaks has.
    every = np.unique(np.concatenate([decided, edges, breaks]))
    pairs = np.concatenate([_stretches(decided, min_words), _stretches(every, min_words)])
    first, end = pairs[owner[pairs[:, 0]] == owner[pairs[:, 1] - 1]].T if n else np.zeros((2, 0), np.int64)
    keys = np.sort(first * (n + 1) + end)
    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
    first, end = keys // (n + 1), keys % (n + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(BASE, n)[:n], dtype=np.uint64)))
    digest = (sums[end] - sums[first]) * _powers(INVERSE, n)[first]
    at = owner[first]
    return {"at": at, "first": first - edges[at], "last": end - edges[at],
            "start": starts[first] - offsets[at], "end": ends[end - 1] - offsets[at], "digest": digest}


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end of the last."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True]))) if len(values) else np.zeros(1, np.int64)


def _stored(ids: np.ndarray) -> tuple[int, bytes]:
    """Ids as a smallest one and distances from it, in as few bytes as these need."""
    least = int(ids.min())
    apart = (ids - least).astype(np.uint64)
    return least, apart.astype(np.min_scalar_type(int(apart.max()))).tobytes()


def _restored(least: int, packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(packed, f"<u{len(packed) // n}").astype(np.int64) + least


def shelf_digests(shelf: int, docs: pd.DataFrame, n_blocks: int, min_words: int) -> pd.DataFrame:
    """A shelf's digests by block, with the smallest id that has each and whether it occurs again."""
    docs = docs.sort_values("doc_id")
    ids, found = docs["doc_id"].to_numpy(np.int64), []
    for start, block in blocks(docs["text"], BLOCK_CHARS):
        stretches = text_stretches(block, min_words)
        found.append((stretches["digest"], ids[start + stretches["at"]]))
    digests, owners = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(digests, kind="stable")
    runs = _runs(digests[order])
    again, first = np.diff(runs) > 1, order[runs[:-1]]
    digests, owners = digests[first], owners[first]
    # Blocks are ranges of digests, so each is one slice.
    edges = np.searchsorted((digests >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32), np.arange(n_blocks + 1))
    rows = [(k, shelf, digests[a:b].tobytes(), *_stored(owners[a:b]), np.packbits(again[a:b]).tobytes())
            for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    return pd.DataFrame(rows, columns=["block", "shelf", "digests", "least", "ids", "again"])


def repeated_digests(block: pd.DataFrame) -> pd.DataFrame:
    """For each shelf, the digests that some document of it has to give up, and the ids that keep them."""
    parts = [np.frombuffer(packed, np.uint64) for packed in block["digests"]]
    sizes = [len(part) for part in parts]
    digests = np.concatenate(parts)
    ids = np.concatenate([_restored(*row) for row in zip(block["least"], block["ids"], sizes)])
    again = np.concatenate([np.unpackbits(np.frombuffer(bits, np.uint8), count=n) for bits, n in zip(block["again"], sizes)])
    order = np.argsort(digests)
    runs = _runs(digests[order])
    kept_in = np.empty(len(digests), np.int64)
    kept_in[order] = np.repeat(np.minimum.reduceat(ids[order], runs[:-1]), np.diff(runs))
    gone = (again > 0) | (ids != kept_in)
    rows, start = [], 0
    for shelf, part in zip(block["shelf"], parts):
        own = gone[start : start + len(part)]
        if own.any():
            rows.append((shelf, part[own].tobytes(), *_stored(kept_in[start : start + len(part)][own])))
        start += len(part)
    return pd.DataFrame(rows, columns=["shelf", "digests", "least", "ids"])


def shelf_spans(docs: pd.DataFrame, found: pd.DataFrame, min_words: int) -> pd.DataFrame:
    """Spans that the documents of a shelf give up."""
    columns = ["doc_id", "start", "end", "n_words", "kept_in"]
    if not len(found) or not len(docs):
        return pd.DataFrame([], columns=columns)
    parts = [np.frombuffer(packed, np.uint64) for packed in found["digests"]]
    known = np.concatenate(parts)
    kept_in = np.concatenate([_restored(*row) for row in zip(found["least"], found["ids"], map(len, parts))])
    order = np.argsort(known)
    known, kept_in = known[order], kept_in[order]
    ids, gone = docs["doc_id"].to_numpy(np.int64), []
    for start, block in blocks(docs["text"], BLOCK_CHARS):
        rows = text_stretches(block, min_words)
        place = np.minimum(np.searchsorted(known, rows["digest"]), len(known) - 1)
        hit = known[place] == rows["digest"]
        rows = pd.DataFrame({name: values[hit] for name, values in rows.items()})
        rows["kept_in"], rows["doc_id"] = kept_in[place[hit]], ids[start + rows["at"]]
        # The first occurrence in the document that keeps a passage stays; others that don't overlap it go.
        again = rows["first"] >= rows.groupby(["at", "digest"])["last"].transform("first")
        gone.append(rows[again | (rows["doc_id"] != rows["kept_in"])])
    rows = pd.concat(gone).sort_values(["doc_id", "first", "last"])
    before = rows.groupby("doc_id")["last"].cummax().groupby(rows["doc_id"]).shift(fill_value=-1)
    spans = rows.groupby((rows["first"] > before).cumsum().to_numpy())
    out = spans.agg(doc_id=("doc_id", "first"), start=("start", "min"), end=("end", "max"), first=("first", "min"), last=("last", "max"))
    out["n_words"] = out["last"] - out["first"]
    out["kept_in"] = spans["kept_in"].unique().map(sorted)
    return out[columns]


def repeated_spans(df: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Spans to remove: ``doc_id``, offsets, words, and the documents that keep the passage."""
    named = df.where("doc_id is not null").select("doc_id", "text")
    n_rows = named.count()
    # Shelves grow slowly with the table, or their packets to each block would become too small.
    shelf_rows = max(SHELF_ROWS, math.isqrt(n_rows) // 10)
    n_shelves = n_rows // shelf_rows + 1
    n_blocks = min(n_shelves, shelf_rows * 250 // PACKET)
    shelves = named.withColumn("shelf", F.pmod(F.xxhash64("doc_id"), F.lit(n_shelves))).groupBy("shelf")

    def sent(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        return shelf_digests(key[0], docs, n_blocks, min_words)

    def marked(docs: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        return shelf_spans(docs, found, min_words)

    digests = shelves.applyInPandas(sent, "block long, shelf long, digests binary, least long, ids binary, again binary")
    repeated = digests.groupBy("block").applyInPandas(repeated_digests, "shelf long, digests binary, least long, ids binary")
    return shelves.cogroup(repeated.groupBy("shelf")).applyInPandas(
        marked, "doc_id long, start int, end int, n_words long, kept_in array<long>")


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without its spans; lines that they leave blank go too, other blank lines stay."""
    parts, cuts, at, size = [], [], 0, 0
    for start, end in sorted(spans):
        parts.append(text[at:start])
        size += len(parts[-1])
        cuts.append(size)
        at = max(at, end)
    lines, begin = [], 0
    for line in "".join([*parts, text[at:]]).split("\n"):
        cut = bisect_left(cuts, begin)
        begin += len(line) + 1
        if line.strip() or cut == len(cuts) or cuts[cut] >= begin:
            lines.append(line)
    return "\n".join(lines).strip()


def remove_repeats(df: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every row with its text cleaned; ``n_chars``, where there is one, follows."""
    spans = repeated_spans(df, min_words).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans_"))

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([
            None if f is None or t is None else without(t, [(s["start"], s["end"]) for s in f]) for t, f in zip(texts, found)], dtype=object)

    # One join, since it moves whole texts; only those that change are sent to Python.
    changed = F.col("spans_").isNotNull() & F.col("text").isNotNull()
    joined = df.join(spans, "doc_id", "left").withColumn("cleaned_", cleaned(F.when(changed, F.col("text")), "spans_"))
    new = {"text": F.when(changed, F.col("cleaned_")).otherwise(F.col("text"))}
    if "n_chars" in df.columns:
        n_chars = F.char_length("cleaned_").cast(df.schema["n_chars"].dataType)
        new["n_chars"] = F.when(changed, n_chars).otherwise(F.col("n_chars"))
    return joined.withColumns(new).select(*df.columns)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of all documents that their first occurrence makes redundant."""
    return repeated_spans(read_table(spark, root, "documents").select("doc_id", "text"))
