"""Repeated passages against a plain reading of the rules, and the whole corpus pipeline.

All texts here are made up for the tests.
"""

import random
import re

import pandas as pd
import pytest

import corpus_pipeline
from marketlake.llm import passage_dedup


def cut_at(pieces, breaks):
    """Cuts that words decide, and those with line breaks and text ends added."""
    hashes = pd.util.hash_array(pd.array([p.lower() for p, _, _ in pieces], dtype=object).to_numpy()) if pieces else []
    decided = {
        i + 1 for i, (piece, _, _) in enumerate(pieces)
        if piece[-1] in ".!?" or hashes[i] % 4 == 0 or (i and pieces[i - 1][0].lower() == piece.lower())}
    return decided, decided | {0, len(pieces)} | breaks


def stretches(text, shortest):
    """(first word, end word) of every stretch, and the words of the text with their offsets."""
    pieces = [(m[0], *m.span()) for m in re.finditer(r"[^\s.!?]*[.!?]+|[^\s.!?]+", text or "")]
    breaks = {sum(start < at for _, start, _ in pieces) for at, c in enumerate(text or "") if c == "\n"}
    found = set()
    for cuts in cut_at(pieces, breaks):
        for cut in cuts:
            found |= {(cut, min(c for c in cuts if c >= cut + shortest))} if any(c >= cut + shortest for c in cuts) else set()
            found |= {(max(c for c in cuts if c <= cut - shortest), cut)} if any(c <= cut - shortest for c in cuts) else set()
    return sorted(found), pieces


def removed(documents, shortest):
    """Words to remove from each document, by looking up every stretch's words."""
    read = {doc: stretches(text, shortest) for doc, text in sorted(documents)}
    keeper = {}
    for doc, (found, pieces) in read.items():
        for first, end in found:
            keeper.setdefault(tuple(p.lower() for p, _, _ in pieces[first:end]), (doc, end))
    gone = {}
    for doc, (found, pieces) in read.items():
        for first, end in found:
            kept_in, kept_end = keeper[tuple(p.lower() for p, _, _ in pieces[first:end])]
            if kept_in != doc or first >= kept_end:
                gone.setdefault(doc, set()).update(range(first, end))
    return gone, read


@pytest.mark.parametrize("shelf_rows", [4000, 7])
def test_spans_equal_looking_up_every_stretch(spark, monkeypatch, shelf_rows):
    monkeypatch.setattr(passage_dedup, "SHELF_ROWS", shelf_rows)
    r = random.Random(8)
    vocabulary = [f"w{i}" for i in range(500)] + ["end.", "No!"]
    words = lambda n: [r.choice(vocabulary) for _ in range(n)]
    passages = [words(r.randint(12, 40)) for _ in range(6)]
    texts = [None, "", "a b c"]
    for _ in range(80):
        parts = [words(r.randint(0, 25)), *(r.choice(passages) + words(r.randint(0, 9)) for _ in range(r.randint(0, 3)))]
        texts.append("".join(word + r.choice("    \n") for part in parts for word in part))
    ids = r.sample(range(-50, 10**12), len(texts))
    expected, read = removed(list(zip(ids, texts)), 10)
    found = {}
    spans = passage_dedup.repeated_spans(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(5))
    for row in spans.collect():
        pieces = read[row["doc_id"]][1]
        span = [i for i, (_, start, end) in enumerate(pieces) if start >= row["start"] and end <= row["end"]]
        assert len(span) == row["n_words"] and row["kept_in"] == sorted(set(row["kept_in"])) and max(row["kept_in"]) <= row["doc_id"]
        found.setdefault(row["doc_id"], set()).update(span)
    assert found == expected and len(found) > 30


def test_pipeline_keeps_clean_documents_and_cuts_copies(spark, data_dir, tmp_path):
    r = random.Random(9)
    sentence = lambda: " ".join("".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(12)).capitalize() + "."
    clean = [" ".join(sentence() for _ in range(8)) for _ in range(40)]
    shared = " ".join(sentence() for _ in range(6))
    texts = [*clean, clean[0], clean[1] + " More.", "short", None, "again and again " * 60, f"{sentence()} {shared}", f"{sentence()} {shared}"]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality rules", "n-gram Jaccard join", "substring dedup", "mixing sources to target weights", "SentencePiece encoding"]
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept.append({row["doc_id"]: row["text"] for row in docs.collect()})
    assert set(kept[0]) == {*range(42), 45, 46}
    assert set(kept[1]) == {*range(40), 45, 46}
    assert all(kept[2][i] == clean[i] for i in range(40))
    assert shared in kept[2][45] and len(kept[2][46]) < 0.4 * len(texts[46])
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row["doc_id"] for row in result} <= set(kept[2]) and all(len(row["ids"]) for row in result)
