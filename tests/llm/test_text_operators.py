"""Text operators against brute force, exact round trips and the tokenizer's own library.

All texts here are made up for the tests.
"""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import (
    components,
    jaccard_join,
    language_id,
    license_scan,
    minhash,
    passage_dedup,
    piece_tokens,
    quality_model,
    repetition,
    source_mix,
    token_rollup,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string"
ODD = [None, "", "  \n\t", "a", "word " * 3000, "x" * 5000, "é你好😀 \x00 ▁", "a\n\na\n\na"]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and long texts, a repeated row, and a column named like a result."""
    rows = [(i, text, "en", "s", 1, "kept") for i, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[3], (None, None, None, None, None, None), (None, "b", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def corpus():
    """Documents with near copies, shared passages, and words from a small vocabulary."""
    r = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [[r.choice(vocabulary) for _ in range(r.randint(3, 90))] for _ in range(12)]
    passage = [r.choice(vocabulary) for _ in range(30)]
    texts = [None, "", "one two", "One two"]
    for _ in range(300):
        found = list(r.choice(base))
        for _ in range(r.randint(0, 4)):
            found[r.randrange(len(found))] = r.choice(vocabulary)
        texts.append(" ".join(found[: r.randint(1, len(found))] + passage if r.random() < 0.3 else found))
    return texts


def shingles(text):
    found = (text or "").lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_encoding_equals_the_library(spark, odd):
    from sentencepiece import SentencePieceProcessor

    model = piece_tokens.default_model()
    library = SentencePieceProcessor(model_file=model)
    r = random.Random(1)
    texts = ["".join(r.choice("aabcdeethin  ▁\n\t0é你好ß😀\x00!<s>'") for _ in range(r.randint(0, 60))) for _ in range(2000)]
    encoder = piece_tokens.Encoder(piece_tokens.read_vocabulary(model))
    for text in [*texts, *ODD[1:]]:
        ids = library.encode(text)
        assert encoder.encode(text).tolist() == ids
        assert piece_tokens.decode_ids(ids, encoder.vocabulary) == library.decode(ids)
    ids_only = piece_tokens.encode(odd.where("doc_id is not null").select("doc_id", "text"), model)
    for row in piece_tokens.decode(ids_only, model).collect():
        assert row["ids"] == library.encode(ODD[row["doc_id"]] or "")
        assert row["decoded"] == library.decode(row["ids"])
    for row in piece_tokens.token_digests(odd.select("doc_id", "text"), model).where("doc_id is not null").collect():
        ids = library.encode(ODD[row["doc_id"]] or "")
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_repeats_equal_brute_force(odd):
    r = random.Random(3)
    for _ in range(100):
        docs = [[r.randrange(r.choice([1, 2, 3, 9])) for _ in range(r.randint(0, 25))] for _ in range(5)]
        expected = []
        for d in docs:
            for i in range(len(d)):
                common = [next((k for k in range(len(d)) if max(i, j) + k >= len(d) or d[i + k] != d[j + k]), len(d)) for j in range(len(d)) if j != i]
                expected.append(max(common, default=0))
        tokens = np.array([x for d in docs for x in d], np.int64)
        assert repetition.longest_repeats(tokens, np.repeat(np.arange(5), [len(d) for d in docs])).tolist() == expected
    rows = repetition.judge(odd).collect()
    assert len(rows) == odd.count() and {r["ids"] for r in rows} == {"kept", None}
    assert all(r["base_failed"] and not r["kept"] for r in rows)
    assert repetition.keep_documents(odd).count() == 0


def test_short_repeats_count_when_they_are_close():
    r = random.Random(4)
    stuttered = " ".join(" ".join([f"w{i}"] * 5) for i in range(12))
    phrases = [" ".join(f"p{i}{k}" for k in range(5)) for i in range(15)]
    shuffled = " ".join(r.choice(phrases) for _ in range(60))
    long_clean = " ".join(f"v{r.randrange(60)}" for _ in range(60_000))
    said_twice = " ".join([*"abcd", *(f"x{i}" for i in range(14)), *"abcd"])
    found = repetition.measure([stuttered, shuffled, long_clean, said_twice])
    assert found["kept"].tolist() == [False, False, True, True]
    assert found["covered_fraction"][0] == 1 and found["n_repeat_words"][0] == 0


def test_groups_equal_brute_force(spark, corpus):
    sets = [shingles(text) for text in corpus]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    df = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string")
    found = jaccard_join.group_near_duplicates(df).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == [
        (i, len(s), group[i]) for i, s in enumerate(sets)]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r["node"]: r["root"] for r in components.components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_fingerprints_estimate_likeness(spark, corpus):
    df = spark.createDataFrame([(3 * i, text) for i, text in enumerate(corpus)], "doc_id long, text string")
    rows = sorted(minhash.edited_fingerprints(df).collect())
    texts = [text or "" for text in corpus]
    for text, after, row in zip(texts, texts[1:] + texts[:1], rows):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for estimate, other in ((row["near_edited"], edited), (row["near_next"], after)):
            a, b = shingles(text), shingles(other)
            assert abs(estimate - (len(a & b) / len(a | b) if a | b else 1)) < 0.2


def test_mix_stays_near_targets(spark):
    r = random.Random(2)
    rows = [(i, " ".join(["w"] * r.randint(0, 60)), r.choice(["a", "a", "a", "b", "c", None])) for i in range(1500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = source_mix.copies(df)
    totals = found.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    for row in totals.collect():
        assert abs(row["taken"] - row["target"]) <= 60
    assert found.where("copies > 2").count() == 0 and found.count() == 1500
    assert sorted(found.collect(), key=str) == sorted(source_mix.copies(df).collect(), key=str)


def test_repeated_passages_go_and_the_first_stays(spark):
    passage = "This long passage of made up words stands in several of these documents. It has two sentences and the second one is a good deal longer than ten words."
    rows = [(1, f"First own line.\n{passage}"), (2, f"Another start {passage} And an own end."), (3, "Nothing is shared here."), (4, None)]
    cleaned = dict(passage_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert cleaned[1] == rows[0][1] and cleaned[3] == rows[2][1] and cleaned[4] is None
    assert "two sentences" not in cleaned[2] and cleaned[2].startswith("Another start") and cleaned[2].endswith("And an own end.")


def test_passages_inside_sentences_go(spark):
    r = random.Random(8)
    own = lambda n: " ".join(f"o{r.randrange(10**9)}" for _ in range(n))
    passage = [f"p{i}" for i in range(60)]
    wrapped = "\n".join(" ".join(passage[i : i + 7]) for i in range(0, 60, 7))
    rows = [(1, f"{own(9)} {' '.join(passage)} {own(9)}."), (2, f"{own(5)} {wrapped} {own(12)}."), (3, " ".join([f"q{i}" for i in range(25)] * 20)), (4, "so " * 500)]
    cleaned = dict(passage_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    left = cleaned[2].split()
    assert cleaned[1] == rows[0][1] and sum(word.startswith("o") for word in left) == 17
    assert sum(word in passage for word in left) < 15
    assert 25 <= len(cleaned[3].split()) < 60 and 10 <= len(cleaned[4].split()) < 30


def test_paragraph_breaks_away_from_removed_passages_stay():
    text = "One.\n\nTwo.\ngone\nThree gone.\n\nFour."
    spans = [(text.index("gone"), text.index("gone") + 4), (text.rindex("gone"), text.rindex("gone") + 4)]
    assert passage_dedup.without(text, spans) == "One.\n\nTwo.\nThree .\n\nFour."


def test_license_notices_are_found_with_their_spans(spark):
    text = "Some words. This work is licensed under the GNU General Public License, version 3. More words."
    rows = [(1, text), (2, "No notice at all in this one."), (3, None), (None, "Released under the MIT License.")]
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(1, "GPL-3.0"), (None, "MIT")}
    match = next(r for r in found if r["doc_id"] == 1)
    assert match["coverage"] == 1 and text[match["start"] : match["end"]] == match["matched"]


def test_licenses_that_differ_in_a_word_are_told_apart():
    index = license_scan.Index(license_scan.TEMPLATES, {})
    for text, expected in {
        "Licensed under the Apache License.": ["Apache"],
        "Licensed under the Apache License, Version 2.0": ["Apache-2.0"],
        "Licensed under the BSD License.": ["BSD"],
        "Licensed under the Made-up License.": [],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
    }.items():
        for before in ("", "Some ", "Of this work: ", "A few more words. "):
            assert [match[0] for match in index.scan(before + text, license_scan.MIN_COVERAGE)] == expected, before + text


def test_license_texts_are_found_whole_in_part_and_edited():
    texts = license_scan.license_texts()
    index = license_scan.Index(license_scan.TEMPLATES, texts)
    before, after = "Words before it stay out. ", " So do those after it."

    def scanned(text):
        return [(name, before + text + after == before + matched + after, coverage)
                for name, coverage, _, _, matched in index.scan(before + text + after, license_scan.MIN_COVERAGE)]

    for name, text in texts.items():
        words = text.split()
        assert [found[0] for found in scanned(" ".join(words))] == [name]
        assert scanned(" ".join(words))[0][2] > 0.99
    for name in ("MIT", "GPL-3.0", "Unlicense", "MPL-2.0"):
        words = texts[name].split()
        opening, rest = " ".join(words[:80]), " ".join(words[len(words) // 2 :])
        assert [found[:2] for found in scanned(opening)] == [(name, True)]
        assert [found[0] for found in scanned(rest)] == [name]
        edited = [word if i % 30 else f"{word} really" for i, word in enumerate(words)]
        assert [found[0] for found in scanned(" ".join(edited))] == [name]
    assert scanned("the terms of this License " * 500) == []


def test_token_totals_follow_changes_and_replays(spark, lake_dir):
    schema = "source string, lang string, tokenizer string, change string, tokens long, tokens_before long"
    first = spark.createDataFrame([("a", "en", "t", "insert", 5, None), ("a", "en", "t", "insert", 7, None), (None, "en", "t", "insert", 1, None)], schema)
    second = spark.createDataFrame([("a", "en", "t", "revise", 9, 5), (None, "en", "t", "delete", 1, None)], schema)
    for batch, changes in (("1", first), ("2", second), ("2", second), ("1", first)):
        token_rollup.commit(changes, f"{lake_dir}/totals", batch)
    found = token_rollup.totals(spark, f"{lake_dir}/totals").collect()
    assert [(r["source"], r["documents"], r["tokens"]) for r in found] == [("a", 2, 16)]


def test_an_empty_recommit_and_an_empty_table_leave_no_tokens(spark, lake_dir, tmp_path):
    schema = "source string, lang string, tokenizer string, change string, tokens long, tokens_before long"
    changes = spark.createDataFrame([("a", "en", "t", "insert", 5, None)], schema)
    for rows, expected in ((changes, 1), (changes.limit(0), 0), (changes, 1)):
        token_rollup.commit(rows, f"{lake_dir}/totals", "day 1/2")
        assert token_rollup.totals(spark, f"{lake_dir}/totals").count() == expected
    texts = [None, "", "Some words here.", "Some words here."]
    for name, rows in (("none", []), ("some", texts)):
        spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(rows)], "doc_id long, text string, lang string, source string").write.parquet(
            f"{tmp_path}/{name}/documents.parquet")
    assert token_rollup.document_token_totals(spark, f"{tmp_path}/none").count() == 0
    from sentencepiece import SentencePieceProcessor

    n = len(SentencePieceProcessor(model_file=piece_tokens.default_model()).encode(texts[2]))
    assert [(r["documents"], r["tokens"]) for r in token_rollup.document_token_totals(spark, f"{tmp_path}/some").collect()] == [(4, 2 * n)]


def test_languages_and_quality_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    guessed = language_id.document_languages(spark, root).where("held_out").join(documents, "doc_id")
    assert guessed.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = quality_model.document_quality(spark, root).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_capitals_count_when_lower_case_is_longer():
    assert quality_model.statistics("İABc")[8] == 0.75 and quality_model.statistics("XABc")[8] == 0.75


def test_odd_and_empty_tables(spark, odd):
    model = piece_tokens.default_model()
    for df in (odd, odd.limit(0)):
        n = df.count()
        assert piece_tokens.encode(df, model).count() == n
        assert jaccard_join.group_near_duplicates(df).count() == n
        assert minhash.edited_fingerprints(df).count() == n
        assert source_mix.mix(df).columns == df.columns
        assert passage_dedup.remove_repeats(df).count() == n
        prototypes = language_id.fit(df)
        assert language_id.predict(df, prototypes).count() == n
        assert quality_model.predict(quality_model.with_statistics(df), None).count() == n
        assert license_scan.scan(df).count() == 0
