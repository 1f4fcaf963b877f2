"""Scores how likely a text is abusive, by terms that labelled texts teach.

1. Terms stand in many different contexts of abusive texts and in hardly any other text.
   Counting contexts instead of texts keeps copies of one text from making its words terms.
   A beginning that many such words share is a stem and stands for all its forms.
2. The terms form a trie.  It is read together with a Levenshtein automaton, which allows
   more edits in longer terms, so misspelled terms are found as well.  The states that both
   are in at once are kept as they are met, and most words end the search after a few letters.
   A term that other texts' words resemble has to be spelled exactly.
3. Each term found is judged by its context: whether it stands in quotation marks or near a
   word of reporting, and whether it is misspelled.  Labelled texts tell how often each case is
   abuse.  A text scores as its worst term does.

Null and empty texts, and texts without terms, score as labelled texts without terms do.
Without labelled texts there are no terms, and every score is 0.  Repeated rows are scored alike.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.stages import staged
from marketlake.sources.tables import read_table

WORD = re.compile(r"[^\W_]+")
TOKEN = re.compile(r"[^\W_]+|[\"“”„«»\n]")
REPORTING = frozenset("called calling calls named quote quoted quotes said saying says term word words wrote".split())
WINDOW = 5

# Labelled texts to learn from, at most.
SAMPLE_ROWS = 100_000
# A term stands in so many contexts, and in this share of the abusive texts.
LEAST_CONTEXTS = 4
LEAST_SHARE = 0.002
LEAST_PRECISION = 0.9
STEM_LENGTHS = range(4, 9)
LEAST_FORMS = 3
MOST_STATES = 200_000
# How often a term is abuse, as (misspelled, reported), before any text is seen; worth PRIOR_ROWS texts.
PRIOR = {(False, False): 0.9, (True, False): 0.7, (False, True): 0.2, (True, True): 0.1}
PRIOR_ROWS = 5


def allowed_edits(term: str) -> int:
    """Edits by which a word may differ from ``term``: none up to 4 letters, 2 from 9."""
    return min(2, (len(term) - 1) // 4)


class Matcher:
    """Terms and stems as a trie, read together with a Levenshtein automaton."""

    def __init__(self, terms: dict[str, int], stems: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.reach = [0]  # edits allowed in any term from here on
        self.ends, self.stem_ends = {}, set()
        for term, edits in terms.items():
            self.ends[self._add(term, edits)] = (term, edits)
        for stem in stems:
            self.stem_ends.add(self._add(stem, 0))
        self._forget()

    def _add(self, term: str, edits: int) -> int:
        node = 0
        self.reach[0] = max(self.reach[0], edits)
        for letter in term:
            if letter not in self.children[node]:
                self.children[node][letter] = len(self.children)
                self.children.append({})
                self.reach.append(0)
            node = self.children[node][letter]
            self.reach[node] = max(self.reach[node], edits)
        return node

    def _forget(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.states: list[dict[int, int]] = []
        self.moves: list[dict[str, int]] = []
        self.results: list[tuple[int, str] | None] = []
        self.start = self._number({0: 0})

    def _number(self, state: dict[int, int]) -> int:
        """The number of a state: the trie nodes that may have been reached, with the fewest edits."""
        waiting = list(state)
        while waiting:  # letters of a term may be missing from the word
            node = waiting.pop()
            for child in self.children[node].values():
                edits = state[node] + 1
                if edits <= self.reach[child] and edits < state.get(child, 99):
                    state[child] = edits
                    waiting.append(child)
        key = frozenset(state.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            ended = ((edits, *self.ends[node]) for node, edits in state.items() if node in self.ends)
            self.results.append(min(((edits, term) for edits, term, most in ended if edits <= most), default=None))
        return self.numbers[key]

    def _move(self, number: int, letter: str) -> int:
        """The state after ``letter``: -1 if no term is near any more, -2 past a stem."""
        after: dict[int, int] = {}
        for node, edits in self.states[number].items():
            if edits < self.reach[node]:  # a letter too many
                after[node] = min(edits + 1, after.get(node, 99))
            for own, child in self.children[node].items():
                cost = edits + (own != letter)
                if cost <= self.reach[child]:
                    after[child] = min(cost, after.get(child, 99))
        if any(edits == 0 and node in self.stem_ends for node, edits in after.items()):
            return -2
        return self._number(after) if after else -1

    def find(self, word: str) -> tuple[int, str] | None:
        """The term nearest to ``word``, after the edits between them; None if it is near none."""
        state = self.start
        for letter in word:
            after = self.moves[state].get(letter)
            if after is None:
                after = self.moves[state][letter] = self._move(state, letter)
            if after < 0:
                return (0, word) if after == -2 else None
            state = after
        found = self.results[state]
        if len(self.states) > MOST_STATES:
            self._forget()
        return found


@dataclass
class Model:
    """What labelled texts teach."""

    terms: dict[str, int] = field(default_factory=dict)  # with the edits allowed
    stems: list[str] = field(default_factory=list)
    rates: dict[tuple[bool, bool], float] = field(default_factory=lambda: dict(PRIOR))
    without: float = 0.0


class Scorer:
    def __init__(self, model: Model):
        self.model, self.matcher = model, Matcher(model.terms, model.stems)

    def hits(self, text: str | None) -> list[tuple[str, bool, bool]]:
        """Terms in a whole text, whether each is misspelled, and whether it is reported."""
        lowered = text.lower() if isinstance(text, str) else ""
        near = {word: found for word in set(WORD.findall(lowered)) if (found := self.matcher.find(word))}
        if not near:
            return []
        found, opened, last_report = [], None, -WINDOW - 1
        for at, token in enumerate(TOKEN.findall(lowered)):
            if token == "\n":
                opened = None
            elif not token[0].isalnum():
                if opened is None:
                    opened = len(found)
                else:  # a closing mark makes all terms since the opening one quotations
                    found[opened:] = [(term, misspelled, True) for term, misspelled, _ in found[opened:]]
                    opened = None
            elif token in near:
                edits, term = near[token]
                found.append((term, edits > 0, at - last_report <= WINDOW))
            elif token in REPORTING:
                last_report = at
        return found

    def score(self, text: str | None) -> float:
        return max((self.model.rates[misspelled, reported] for _, misspelled, reported in self.hits(text)), default=self.model.without)


def _contexts(abusive: DataFrame) -> DataFrame:
    """Number of different contexts of each word: the words before and after it."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = set()
            for text in batch["text"]:
                words = ["", *WORD.findall((text or "").lower()), ""]
                seen.update(zip(words[1:-1], words, words[2:]))
            yield pd.DataFrame(list(seen), columns=["word", "before", "after"])

    return abusive.select("text").mapInPandas(found, "word string, before string, after string").distinct().groupBy("word").agg(
        F.count("*").alias("contexts"))


def _texts_with(labelled: DataFrame, terms: set[str], stems: set[str]) -> dict[tuple[str, bool, int], int]:
    """How many texts of each label hold each term and each stem (marked); "" counts all texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                words = set(WORD.findall((text or "").lower()))
                begun = {word[:n] for word in words for n in STEM_LENGTHS if n < len(word)}
                counts.update((term, False, label) for term in words & terms)
                counts.update((stem, True, label) for stem in begun & stems)
                counts["", False, label] += 1
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["term", "stem", "label", "n"])

    rows = labelled.mapInPandas(counted, "term string, stem boolean, label int, n long").groupBy("term", "stem", "label").agg(
        F.sum("n").alias("n")).collect()
    return {(r["term"], r["stem"], r["label"]): r["n"] for r in rows}


def telling(abusive: int, others: int) -> bool:
    """Whether what so many texts of each kind hold marks abuse."""
    return abusive >= LEAST_PRECISION * (abusive + others)


def learn_terms(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """Terms and stems that tell abusive texts (``label`` 1) from others.

    The share of abusive texts that a term needs bounds what reaches the Spark driver.
    """
    words = staged(_contexts(labelled.where("label = 1")), "term-contexts")
    least = max(LEAST_CONTEXTS, int(LEAST_SHARE * labelled.where("label = 1").count()))
    beginnings = words.select("contexts", F.explode(F.expr(
        f"filter(transform(sequence({STEM_LENGTHS[0]}, {STEM_LENGTHS[-1]}), n -> if(n < length(word), left(word, n), null)), s -> s is not null)"
    )).alias("word")).groupBy("word").agg(F.sum("contexts").alias("contexts"), F.count("*").alias("forms"))
    terms = {r["word"] for r in words.where(F.col("contexts") >= least).collect()}
    stems = {r["word"] for r in beginnings.where((F.col("contexts") >= least) & (F.col("forms") >= LEAST_FORMS)).collect()}
    texts = _texts_with(labelled, terms, stems)

    def tells(term: str, stem: bool) -> bool:
        abusive, others = texts.get((term, stem, 1), 0), texts.get((term, stem, 0), 0)
        return abusive >= LEAST_CONTEXTS and telling(abusive, others)

    def covered(term: str) -> bool:
        return any(term[:n] in kept for n in STEM_LENGTHS if n < len(term))

    kept: set[str] = set()
    for stem in sorted(stems, key=len):
        if tells(stem, True) and not covered(stem):
            kept.add(stem)
    return sorted(t for t in terms if tells(t, False) and not covered(t)), sorted(kept)


def fit(labelled: DataFrame) -> Model:
    """Learn from rows of ``text`` and ``label`` (1 for abuse, else 0)."""
    terms, stems = learn_terms(labelled)
    first = Model({term: allowed_edits(term) for term in terms}, stems)

    def cases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer, counts = Scorer(first), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                hits = {(term if misspelled else None, misspelled, reported) for term, misspelled, reported in scorer.hits(text)}
                counts.update((*hit, label) for hit in hits or {(None, None, None)})
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["term", "misspelled", "reported", "label", "n"])

    schema = "term string, misspelled boolean, reported boolean, label int, n long"
    rows = labelled.mapInPandas(cases, schema).groupBy("term", "misspelled", "reported", "label").agg(F.sum("n").alias("n")).collect()
    resembling: Counter = Counter()
    for r in rows:
        resembling[r["term"], r["label"]] += r["n"]
    exact = {term for term, _ in resembling if resembling[term, 0] and not telling(resembling[term, 1], resembling[term, 0])} - {None}
    seen: Counter = Counter()
    for r in rows:
        if r["term"] not in exact:
            seen[r["misspelled"], r["reported"], r["label"]] += r["n"]
    rates = {
        case: (seen[*case, 1] + PRIOR_ROWS * prior) / (seen[*case, 0] + seen[*case, 1] + PRIOR_ROWS) for case, prior in PRIOR.items()}
    without = seen[None, None, 1] / max(1, seen[None, None, 0] + seen[None, None, 1])
    # Texts without a term are never called abusive, however few terms could be learnt.
    return Model({t: 0 if t in exact else edits for t, edits in first.terms.items()}, stems, rates, min(without, 0.49))


def score(df: DataFrame, model: Model) -> DataFrame:
    """Replace ``text`` by ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5)."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(map(Scorer(model).score, texts), dtype=float)

    out = df.withColumn("score", scored.asNondeterministic()(F.col("text"))).drop("text")
    return out.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def labelled_sample(documents: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts and labels of up to ``most_rows`` labelled documents, picked by hashed id."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    return documents.join(F.broadcast(sample), "doc_id").select("text", "label")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; four fifths of the labelled ones teach it."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    taught = read_table(spark, root, "labels").where(~held_out())
    model = fit(staged(labelled_sample(documents, taught), "labelled-texts"))
    return score(documents.withColumn("held_out", held_out()), model)
