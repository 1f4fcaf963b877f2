"""Ranked search, vector codes and toxicity against brute force and held-out texts.

All texts and vectors here are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlake.llm import ranked_search, toxicity, vector_codes

TERM = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def ranking(documents, items, top):
    """Scores of every pair, sorted."""
    fold = lambda text: "".join(c.lower() if c.isascii() else c for c in text or "")
    counts = [(doc, Counter(TERM.findall(fold(text)))) for doc, text in documents]
    n_documents, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        scored = []
        for doc, found in counts:
            length = 100 - 25 + 25 * sum(found.values()) * n_documents // max(1, n_terms)
            scored.append((-sum(
                n * math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[t] + 1)))
                * (10**9 * found[t] // (1000 * found[t] + 12 * length)) for t, n in Counter(TERM.findall(fold(text))).items()), doc))
        best = sorted(s for s in scored if s[0] < 0)[:top]
        out += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(best)]
    return sorted(out)


@pytest.fixture(scope="module")
def library():
    r = random.Random(3)
    vocabulary = [f"Wörd{i}" for i in range(60)] + ["ÄB", "äb", "x2"]
    texts = [" ".join(r.choice(vocabulary[: r.randint(2, 63)]) for _ in range(r.randint(0, 40))) for _ in range(900)]
    return [*enumerate([*texts, texts[0], texts[0], None, "", "?!", "x2 " * 4000])]


@pytest.mark.parametrize("query_terms", [20_000, 5])
def test_ranking_equals_scoring_every_pair(spark, library, query_terms):
    r = random.Random(4)
    items = [(i, " ".join(r.choice(library[j][1].split() or ["none"]) for j in range(i, i + 8))) for i in range(12)]
    items += [(50, None), (51, "never seen"), (52, "x2 X2 wörd1"), (52, "x2 X2 wörd1")]
    documents = spark.createDataFrame([(*row, "kept") for row in library], "doc_id long, text string, score string")
    found = ranked_search.rank(documents, spark.createDataFrame(items, "item_id long, text string"), 20, query_terms)
    assert sorted(map(tuple, found.collect())) == ranking(library, items, 20)


def test_ranking_without_documents_or_queries(spark, library):
    schema = "doc_id long, text string"
    documents, none = spark.createDataFrame(library[:5], schema), spark.createDataFrame([], schema)
    items = documents.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.rank(none, items).collect() == []
    assert ranked_search.rank(documents, none.withColumnRenamed("doc_id", "item_id")).collect() == []


def test_balls_are_left_out_without_losing_results():
    """Texts of two kinds: a query of one kind has no need to look at most of the other."""
    r = np.random.default_rng(1)
    kinds = np.repeat([0, 50], 2000)
    columns = np.concatenate([k + r.choice(50, 6, replace=False) for k in kinds])
    values = r.integers(1, 1000, len(columns))
    tree = ranked_search.Tree(np.arange(4000), np.full(4000, 6), columns.copy(), values.copy(), 100)
    query, counts = np.arange(5), np.ones(5, np.int64)
    best = []
    assert tree.search(query, counts, best, 20) < 0.6 * (tree.first_leaf + 1)
    scores = np.bincount(np.repeat(np.arange(4000), 6), values * (columns < 5), 4000).astype(int)
    assert sorted(best, reverse=True) == sorted(((s, -i) for i, s in enumerate(scores.tolist())), reverse=True)[:20]


def codes(vectors, labels, parts, entries, rounds):
    """Codebooks and codes by comparing every part with every entry."""
    whole = np.floor(np.array(vectors) * 256).astype(int).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    nearest = lambda: ((whole[:, :, None] - books[None]) ** 2).sum(-1)
    for _ in range(rounds):
        near = nearest().argmin(2)
        for p in range(parts):
            for e in range(len(books[p])):
                if (near[:, p] == e).any():
                    books[p, e] = whole[near[:, p] == e, p].sum(0) // (near[:, p] == e).sum()
    found = nearest()
    errors = found.min(2).sum(1)
    by_label = {label: sum(e for e, other in zip(errors, labels) if other == label) for label in set(labels)}
    return [("".join(f"{e:02x}" for e in row), error, by_label[label]) for row, error, label in zip(found.argmin(2), errors, labels)], books


def test_codes_equal_comparing_every_entry(spark):
    r = np.random.default_rng(2)
    vectors = np.round(r.normal(0, 0.02, (500, 12)), 2)  # rounded, so that many entries are equally near
    labels = [None if i % 7 == 0 else i % 3 for i in range(500)]
    rows = [(i, v.tolist(), label, "kept") for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(600, None, 1, ""), (601, [], 1, ""), (602, [None] * 12, 1, ""), (603, [math.nan] * 12, 1, ""), (604, [math.inf] * 12, 1, ""), (605, [1.0], 1, "")]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int, code string").repartition(5)
    expected, books = codes(vectors, labels, 4, 30, 2)
    found = vector_codes.compressed_vectors(table, parts=4, entries=30).orderBy("vec_id").collect()
    assert [(f["vec_id"], f["code"], f["error"], f["label_error"]) for f in found] == [(i, *e) for i, e in enumerate(expected)]
    assert {f["codebooks_sha256"] for f in found} == {vector_codes.digest(books)}
    assert vector_codes.compressed_vectors(table.where("vec_id >= 600 and vec_id < 605")).collect() == []
    few = vector_codes.compressed_vectors(table.where("vec_id < 3").unionByName(table.where("vec_id = 0"))).collect()
    assert len(few) == 4 and {f["error"] for f in few} == {0}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
        row = new
    return row[-1]


def test_misspelled_terms_are_those_within_the_allowed_edits():
    r = random.Random(6)
    word = lambda: "".join(r.choice("abc") for _ in range(r.randint(1, 10)))
    terms = {term: toxicity.allowed_edits(term) for term in (word() for _ in range(15))}
    matcher = toxicity.Matcher(terms, ["bcab"])
    for text in [word() for _ in range(3000)]:
        near = min((d for term, most in terms.items() if (d := edits(text, term)) <= most), default=None)
        found = matcher.find(text)
        assert (found and found[0]) == (0 if text.startswith("bcab") else near)


def test_quotations_and_reports_are_told_from_abuse():
    scorer = toxicity.Scorer(toxicity.Model({"dimwit": 1}, ["numbsk"]))
    assert scorer.hits("You dimwit!") == [("dimwit", False, False)]
    assert scorer.hits("You dimwitt, you numbskulls") == [("dimwit", True, False), ("numbskulls", False, False)]
    assert scorer.hits('They wrote "what a dimwit" there') == [("dimwit", False, True)]
    assert scorer.hits("the word dimwit is old") == [("dimwit", False, True)]
    assert scorer.hits('An open " mark\nYou dimwit') == [("dimwit", False, False)]
    assert scorer.score("the word dimwit") < 0.5 < scorer.score("You dimwit") and scorer.score(None) == scorer.score("") == 0


def test_toxicity_of_unseen_texts(spark):
    r = random.Random(7)
    filler = [f"{a}{b}" for a in "bdfglmnp" for b in ("ana", "elo", "iri", "omu", "usa")]
    insults = ["dimwitted", "blockhead", "nincompoop"]

    def text(abusive):
        words = [r.choice(filler) for _ in range(r.randint(5, 60))]
        for _ in range(abusive * r.randint(1, 3)):
            words.insert(r.randint(0, len(words)), r.choice(insults))
        return " ".join(words)

    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    rows += [("copied words of one text " + insults[0], 1)] * 50 + [(None, 0), ("", 0)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    assert set(model.terms) == set(insults)
    unseen = [(text(i % 2), i % 2) for i in range(200)] + [("you blokhead", 1), ("one text of copied words", 0), (None, 0), ("", 0), ("ana " * 50_000, 0)]
    scored = toxicity.score(spark.createDataFrame(unseen, "text string, label int"), model).toPandas()
    assert (scored["predicted"] == scored["label"]).all() and scored["score"].between(0, 1).all()


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "text string, label int")
    scored = toxicity.score(spark.createDataFrame([("a",), (None,)], "text string"), toxicity.fit(none))
    assert [tuple(row) for row in scored.collect()] == [(0.0, 0), (0.0, 0)]


def test_labelled_sample_is_bounded_and_ignores_repeats(spark):
    documents = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    labels = spark.createDataFrame([(i % 50, i % 2, None) for i in range(100)] + [(7, None, None)], "doc_id long, toxic int, text string")
    assert toxicity.labelled_sample(documents, labels).count() == 50
    assert toxicity.labelled_sample(documents, labels, 10).count() == 10
    assert pd.Series(toxicity.labelled_sample(documents, labels).columns).tolist() == ["text", "label"]
