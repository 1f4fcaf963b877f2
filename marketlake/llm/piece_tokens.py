"""SentencePiece BPE encoding and decoding of text columns.

Every prefix of a piece of text has exactly one last token in its BPE encoding.
The encoder therefore fills a table of last tokens from left to right: an
automaton over the vocabulary lists the tokens that end at a position, and the
one that is compatible with the last token before it is stored.  Two tokens are
compatible when merging their joined characters gives back the same two tokens.
Following the table backwards from the end gives the ids.  The work is linear in
the text, whatever its length.

No vocabulary entry crosses from a letter to anything but a letter, or into a space,
so a text is cut there and repeated words are encoded once per worker.  Characters without an entry
of their own become their UTF-8 byte tokens.

Null texts encode to no ids, as empty ones do; null ids decode to an empty text.
"""

from __future__ import annotations

import codecs
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.sources.tables import read_table

SPACE = "▁"
LETTER, OTHER = r"[^\W\d_²]", rf"(?:(?!{SPACE})[\W\d_²])"
# The first form is a case of the second that matches faster.
CHUNK = re.compile(f"{SPACE}?{LETTER}+|{SPACE}*{OTHER}*{LETTER}+|{SPACE}*{OTHER}+|{SPACE}+")
CROSSING = re.compile(rf"[^{SPACE}]{SPACE}|{LETTER}{OTHER}")
# Entries kept per worker before a cache starts anew.
CACHE_ENTRIES = 400_000
# Texts whose ids and decoded text a worker holds at a time.
ROWS_HELD = 500


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary.

    Scores and ids of the pieces that merges make, the id of each byte, the bytes
    that each id stands for, and the ids of pieces that start with a space.
    """

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    surfaces: np.ndarray
    spaced: frozenset[int]


def default_model() -> str:
    """The 32,000-piece BPE model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_vocabulary(model_path: str) -> Vocabulary:
    """Read the piece table of a SentencePiece BPE model with byte fallback.

    The table is as large as the vocabulary, never as the data.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    scores, ids, byte_ids, surfaces = {}, {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[3:-1], 16)
            byte_ids[value] = i
            surfaces.append(bytes([value]))
        elif model.is_control(i):
            surfaces.append(b"")
        elif model.is_unknown(i):
            surfaces.append(" ⁇ ".encode())
        else:
            scores[piece] = model.get_score(i)
            ids[piece] = i
            surfaces.append(piece.replace(SPACE, " ").encode())
    if any(CROSSING.search(piece) for piece in scores):
        raise ValueError("a piece crosses the end of a word, where texts are cut")
    spaced = frozenset(ids[piece] for piece in scores if piece.startswith(SPACE))
    return Vocabulary(scores, ids, byte_ids, np.array(surfaces, dtype=object), spaced)


def merge(chars: str, scores: dict[str, float]) -> list[str]:
    """BPE by its definition: join the best-scored pair, the leftmost first, until none is left."""
    parts = list(chars)
    while len(parts) > 1:
        best, at = None, -1
        for i in range(len(parts) - 1):
            score = scores.get(parts[i] + parts[i + 1])
            if score is not None and (best is None or score > best):
                best, at = score, i
        if at < 0:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class ChunkIds(dict):
    """Ids of chunks as packed 32-bit integers, found by ``find`` when first asked for."""

    def __init__(self, find: Callable[[str], list[int]]):
        super().__init__()
        self.find = find

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self.find(chunk), np.int32).tobytes()
        if len(chunk) <= 64:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[chunk] = ids
        return ids


class Encoder:
    """Encodes texts with one vocabulary; lives in a Python worker.

    ``follows[a][b]`` remembers whether token ``b`` may come right after token ``a``;
    the empty token stands for the start of a chunk.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.chunks = ChunkIds(self.chunk_ids)
        self.follows: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.pairs = 0
        self.automaton = ahocorasick.Automaton()
        for piece in vocabulary.scores:
            if len(piece) > 1:
                self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()

    def fits(self, before: str, token: str) -> bool:
        """Whether merging the joined characters gives back the two tokens."""
        self.pairs += 1
        found = merge(before + token, self.vocabulary.scores)
        return found == ([before, token] if before else [token])

    def tokens(self, chunk: str) -> list[str]:
        """Tokens of a chunk, from the table of each prefix's last token.

        Where no longer token fits, the last token of a prefix is its last character.
        """
        if self.pairs >= CACHE_ENTRIES:
            self.follows.clear()
            self.pairs = 0
        size, done = len(chunk), 0
        last, after = [""] * (size + 1), [self.follows[""]] * (size + 1)
        for end, (token, length) in self.automaton.iter(chunk):
            if end < done:
                continue
            while done < end:
                last[done + 1] = chunk[done]
                done += 1
                after[done] = self.follows[last[done]]
            start = end + 1 - length
            fits = after[start].get(token)
            if fits is None:
                fits = after[start][token] = self.fits(last[start], token)
            if fits:
                done = end + 1
                last[done] = token
                after[done] = self.follows[token]
        last[done + 1 :] = chunk[done:]
        found = []
        while size:
            found.append(last[size])
            size -= len(last[size])
        return found[::-1]

    def chunk_ids(self, chunk: str) -> list[int]:
        ids, byte_ids, found = self.vocabulary.ids, self.vocabulary.byte_ids, []
        for token in self.tokens(chunk):
            if token in ids:
                found.append(ids[token])
            else:
                found.extend(byte_ids[b] for b in token.encode())
        return found

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        marked = SPACE + text.replace(" ", SPACE)
        return np.frombuffer(b"".join(map(self.chunks.__getitem__, CHUNK.findall(marked))), np.int32)


_held: list[Encoder] = []


def worker_encoder(vocabulary: Vocabulary) -> Encoder:
    """The worker's encoder, built once per vocabulary and kept between batches."""
    if not _held or _held[0].vocabulary is not vocabulary:
        _held[:] = [Encoder(vocabulary)]
    return _held[0]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``ROWS_HELD`` at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_HELD):
            yield batch.slice(start, ROWS_HELD)


def _each_byte(error: UnicodeError):
    return "�" * (error.end - error.start), error.end


codecs.register_error("marketlake-each-byte", _each_byte)


def decode_ids(ids: Sequence[int] | np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of ids: joined surfaces without the space put before the first word.

    Bytes that aren't UTF-8 become one replacement character each.
    """
    parts = vocabulary.surfaces[np.asarray(ids, np.int32)].tolist()
    joined = b"".join(parts)
    first = next((i for i, part in zip(ids, parts) if part), None)
    if first in vocabulary.spaced:
        joined = joined[1:]
    return joined.decode("utf-8", "marketlake-each-byte")


def encode(df: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add ``ids_col``, the token ids of each whole text (null: none); a column of that name is replaced.

    Workers hold the ids of a few hundred texts at a time.
    """
    shared = df.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))
    others = [c for c in df.columns if c != ids_col]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for part in slices(batches):
            ids = [encoder.encode(text.as_py()) for text in part.column(text_col)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), pa.array(ids, pa.list_(pa.int32()))], [*others, ids_col])

    return df.mapInArrow(coded, T.StructType([df.schema[c] for c in others]).add(ids_col, T.ArrayType(T.IntegerType())))


def decode(df: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``, the text that each row's ids stand for (null: empty)."""
    shared = df.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))

    @F.pandas_udf(T.StringType())
    def text_of(ids: pd.Series) -> pd.Series:
        vocabulary = shared.value
        return pd.Series(["" if row is None else decode_ids(row, vocabulary) for row in ids], dtype=object)

    return df.withColumn(text_col, text_of(F.col(ids_col)))


def round_trip(df: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` by ``ids`` and ``decoded``, the results of ``encode`` and ``decode``.

    One Python worker per task does both, a few hundred texts at a time.
    """
    shared = df.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))
    others = [c for c in df.columns if c not in (text_col, "ids", "decoded")]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for part in slices(batches):
            ids = [encoder.encode(text.as_py()) for text in part.column(text_col)]
            decoded = [decode_ids(row, shared.value) for row in ids]
            columns = [*(part.column(c) for c in others), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*others, "ids", "decoded"])

    schema = T.StructType([df.schema[c] for c in others]).add("ids", T.ArrayType(T.IntegerType())).add("decoded", T.StringType())
    return df.mapInArrow(coded, schema)


def token_digests(df: DataFrame, model_path: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them."""
    return round_trip(df, model_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; one row of digests per document."""
    return token_digests(read_table(spark, root, "documents").select("doc_id", "text"), default_model())
