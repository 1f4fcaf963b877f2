"""Ranks documents for queries by weighted terms, exactly, with ball trees.

A document is a sparse vector over the queries' terms.  Its entries grow with a term's
count, shrink with the document's length and weigh rare terms more; its score for a query
is the inner product with the query's own term counts, in whole numbers.

Each task arranges blocks of documents in ball trees.  A ball has a centroid and a radius,
and no document in it scores more than the centroid's score plus the query's norm times the
radius.  Since most of that radius lies along terms that a query doesn't have, a ball also has
a radius for each term alone; the lower of the two bounds holds.  A query visits the balls with
the highest bound first and stops when no bound reaches the last of its best documents so
far, which it keeps from block to block.  Bounds are rounded up; documents in the visited
leaves are scored exactly.

Queries are read in blocks of bounded vocabulary, each of which passes over all documents.
Null and empty texts have no terms, so they neither find nor are found.  Equal scores rank
by document id.  Repeated documents and repeated queries count each time; documents without
an id are counted, but not returned.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.stages import staged
from marketlake.llm.words import blocks
from marketlake.sources.tables import read_table

# Of a text in UTF-8, digits, letters and all bytes beyond ASCII belong to terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
TOP = 20
LEAF = 64
BLOCK_CHARS = 4_000_000
QUERY_TERMS = 20_000
MERGE_GROUPS = 64
RESULT = "item_id long, rank int, doc_id long, score long"


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in UTF-8, with only A-Z lower-cased."""
    return text.encode().translate(TERM_BYTES).split() if text else []


def term_counts(df: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms), and the numbers and counts of terms in the vocabulary."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, block in blocks(batch["text"], BLOCK_CHARS):
                rows = []
                for text in block:
                    found = terms(text)
                    known = {vocabulary[term]: n for term, n in Counter(found).items() if term in vocabulary}
                    rows.append((len(found), list(known), list(known.values())))
                out = pd.DataFrame(rows, columns=["n", "terms", "counts"])
                out.insert(0, "doc_id", batch["doc_id"].to_numpy()[start : start + len(block)])
                yield out

    # Ids travel as text, since a null among them would turn the others into floating-point numbers.
    rows = df.selectExpr("cast(doc_id as string) doc_id", "text").mapInPandas(
        counted, "doc_id string, n long, terms array<int>, counts array<long>")
    return rows.withColumn("doc_id", rows["doc_id"].cast("long"))


class Tree:
    """A ball tree over sparse rows, of which each has at least one entry.

    Rows lie in the order of the leaves; node k has the children 2k+1 and 2k+2.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int):
        self.ids, self.sizes, self.columns, self.values, self.width = ids, sizes, columns, values, width
        self.edges = np.concatenate(([0], np.cumsum(sizes)))
        self.first_leaf = 2 ** max(0, math.ceil(math.log2(len(ids) / LEAF))) - 1
        n_nodes = 2 * self.first_leaf + 1
        self.centroids, self.radii = np.zeros((n_nodes, width)), np.zeros(n_nodes)
        self.largest = np.zeros((n_nodes, width))  # the centroid and the radius of each term alone
        self.spans = [(0, len(ids))] * n_nodes
        for node in range(n_nodes):
            self._place(node)

    def _place(self, node: int) -> None:
        """Measure a ball and deal its rows to its children."""
        start, end = self.spans[node]
        at = slice(self.edges[start], self.edges[end])
        columns, values = self.columns[at], self.values[at].astype(np.float64)
        starts = self.edges[start:end] - self.edges[start]

        def product(vector: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values * vector[columns], starts)

        def dense(row: int) -> np.ndarray:
            own = slice(starts[row], starts[row] + self.sizes[start + row])
            return np.bincount(columns[own], values[own], self.width)

        centroid = np.bincount(columns, values, self.width) / (end - start)
        norms, centre = np.add.reduceat(values * values, starts), centroid @ centroid
        squares = norms - 2 * product(centroid) + centre
        self.centroids[node] = centroid
        np.maximum.at(self.largest[node], columns, values)
        # Differences of large squares lose digits; the margin covers more than is lost.
        self.radii[node] = math.sqrt(max(0.0, squares.max()) + 1e-10 * (norms.max() + centre))
        if node >= self.first_leaf:
            return
        # Rows are dealt by their place between two rows that lie far apart.
        one = dense(int(squares.argmax()))
        other = dense(int((norms - 2 * product(one)).argmax()))
        order = np.argsort(product(other - one), kind="stable")
        sizes = self.sizes[start:end][order]
        places = np.concatenate(([0], np.cumsum(sizes)))
        moved = np.repeat(starts[order] - places[:-1], sizes) + np.arange(len(columns))
        self.columns[at], self.values[at] = columns[moved], self.values[at][moved]
        self.ids[start:end], self.sizes[start:end] = self.ids[start:end][order], sizes
        self.edges[start : end + 1] = self.edges[start] + places
        middle = (start + end) // 2
        self.spans[2 * node + 1], self.spans[2 * node + 2] = (start, middle), (middle, end)

    def search(self, columns: np.ndarray, counts: np.ndarray, best: list[tuple[int, int]], top: int) -> int:
        """Update ``best``, a heap of (score, -id), and return how many leaves were scored."""
        bounds = self.centroids[:, columns] @ counts + math.sqrt(float(counts @ counts)) * self.radii
        bounds = np.minimum(bounds, self.largest[:, columns] @ counts) * (1 + 1e-9) + 1
        weights = np.zeros(self.width, np.int64)
        weights[columns] = counts
        waiting, visited = [(-bounds[0], 0)], 0
        while waiting:
            bound, node = heapq.heappop(waiting)
            if len(best) == top and -bound < best[0][0]:
                break
            if node < self.first_leaf:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            visited += 1
            start, end = self.spans[node]
            at = slice(self.edges[start], self.edges[end])
            scores = np.add.reduceat(self.values[at] * weights[self.columns[at]], self.edges[start:end] - self.edges[start])
            least = best[0][0] if len(best) == top else 1
            for i in np.flatnonzero(scores >= least):
                found = (int(scores[i]), -int(self.ids[start + i]))
                if len(best) < top:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return visited


def tree_of(batch: pd.DataFrame, weights: np.ndarray, n_documents: int, n_terms: int) -> Tree | None:
    """A tree over the weighted term vectors of a batch of ``term_counts``."""
    sizes = batch["terms"].map(len).to_numpy(np.int64)
    batch, sizes = batch[sizes > 0], sizes[sizes > 0]
    if not len(batch):
        return None
    columns = np.concatenate(batch["terms"].to_list()).astype(np.int64)
    counts = np.concatenate(batch["counts"].to_list()).astype(np.int64)
    lengths = 75 + 25 * batch["n"].to_numpy(np.int64) * n_documents // n_terms
    values = weights[columns] * (1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(lengths, sizes)))
    return Tree(batch["doc_id"].to_numpy(np.int64).copy(), sizes, columns, values, len(weights))


def query_blocks(items: Iterable[tuple[int, str | None]], most_terms: int) -> Iterator[list[tuple[int, Counter]]]:
    """Queries with their term counts, in blocks of about ``most_terms`` terms."""
    held, size = [], 0
    for item_id, text in items:
        counts = Counter(terms(text))
        if counts:
            held.append((item_id, counts))
            size += len(counts)
        if size >= most_terms:
            yield held
            held, size = [], 0
    if held:
        yield held


def _best(rows: DataFrame, groups: list[str], top: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id"))
    return rows.withColumn("rank", place).where(F.col("rank") <= top)


def rank_block(documents: DataFrame, queries: list[tuple[int, Counter]], top: int) -> DataFrame:
    """The best documents of each of a block of queries."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(counts for _, counts in queries))))}
    counted = staged(term_counts(documents, vocabulary), "term-counts")
    n_documents, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([
        math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    vectors = [(np.array([vocabulary[t] for t in counts]), np.array(list(counts.values()), np.int64)) for _, counts in queries]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, int]]] = [[] for _ in vectors]
        for batch in batches:
            tree = tree_of(batch, weights, n_documents, n_terms)
            if tree is not None:
                for found, (columns, counts) in zip(best, vectors):
                    tree.search(columns, counts, found, top)
        rows = [(query, -doc, score) for query, found in enumerate(best) for score, doc in found]
        yield pd.DataFrame(rows, columns=["query", "doc_id", "score"])

    found = counted.where("doc_id is not null and size(terms) > 0").mapInPandas(search, "query int, doc_id long, score long")
    # Merged in two steps, so that no task gets the results of all others at once.
    part = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS)))
    ranked = _best(_best(part, ["query", "part"], top), ["query"], top)
    ids = documents.sparkSession.createDataFrame(
        [(i, item_id) for i, (item_id, _) in enumerate(queries)], "query int, item_id long")
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def rank(documents: DataFrame, items: DataFrame, top: int = TOP, query_terms: int = QUERY_TERMS) -> DataFrame:
    """The ``top`` best of ``documents`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``)."""
    documents = documents.select("doc_id", "text")
    queries = ((r["item_id"], r["text"]) for r in items.select("item_id", "text").toLocalIterator())
    ranked = [rank_block(documents, block, top) for block in query_blocks(queries, query_terms)]
    return reduce(DataFrame.unionByName, ranked, documents.sparkSession.createDataFrame([], RESULT))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return rank(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
