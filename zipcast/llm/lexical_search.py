"""The best documents for each query text, by the words they share.

Documents are first reduced to their query terms. Sorted from frequent to rare
terms, such vectors share prefixes like the paths of an FP-tree. Every node of
the tree holds the highest count of each term and the lowest length factor
below it, which together bound the scores there. A depth-first search per query
opens the most promising nodes first and skips those that can't reach the
results found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from zipcast.llm.decontaminate import split_words
from zipcast.llm.graph import stored
from zipcast.llm.words import scan_texts

TREE_POSTINGS, TREE_DOCUMENTS = 3_000_000, 50_000  # a tree is closed when it has so many
PATH_TERMS = 24  # documents that agree in so many terms share a leaf
LEAF_DOCUMENTS = 64
BOUND_CELLS = 25_000_000  # with more terms, leaves are larger, so that all bounds fit into memory
MERGE_GROUPS = 64  # results are merged within so many groups per query first


def term_vectors(documents: DataFrame, vocabulary: list[bytes], key: str, text: str) -> DataFrame:
    """key, n_terms (all terms with repeats), and the documents' terms in the vocabulary with their counts."""

    def reader():
        number = {term: i for i, term in enumerate(vocabulary)}.get

        def read(value: bytes | None) -> tuple:
            words = split_words(value)
            counts = Counter(map(number, words))
            counts.pop(None, None)
            return len(words), list(counts), list(counts.values())

        return read

    return scan_texts(documents, [key], text, "n_terms long, terms array<int>, counts array<int>", reader, "binary")


@dataclass
class Corpus:
    """What scores depend on besides the document: whole-corpus figures."""

    documents: int  # with at least one term
    terms: int  # of all documents, with repeats
    weights: np.ndarray  # by term
    ranks: np.ndarray  # by term: 1 for the term that most documents hold

    def length_factor(self, n_terms: list[int]) -> np.ndarray:
        return np.array([50 + 50 * n * self.documents // self.terms for n in n_terms], np.int64)


def corpus_of(vectors: DataFrame, size: int) -> Corpus:
    with_terms = vectors.where("n_terms > 0")
    documents, terms = with_terms.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = np.zeros(size, np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()]
    ranks = np.empty(size, np.int64)
    ranks[np.argsort(-held, kind="stable")] = np.arange(1, size + 1)
    return Corpus(documents, terms, np.array(weights, np.int64), ranks)


def term_scores(weights: np.ndarray, counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Grows with the count and falls with the length factor, so extremes of both bound it."""
    counts = counts.astype(np.int64)
    return weights * (1_000_000_000 * counts // (1000 * counts + 20 * factors))


class TermTree:
    """Documents by the common prefixes of their frequency-ordered terms.

    Sorted by these terms, each node is a range of documents. `documents` gives
    their places in the input, the other arrays the terms and counts one after another.
    """

    def __init__(self, corpus: Corpus, n_terms: list[int], sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        ranks, owner = corpus.ranks[terms], np.repeat(np.arange(len(sizes)), sizes)
        by_rank = np.lexsort((ranks, owner))
        terms, counts, ranks, starts = terms[by_rank], counts[by_rank], ranks[by_rank], np.cumsum(sizes) - sizes
        place = np.arange(len(terms)) - starts[owner]
        paths = np.zeros((len(sizes), PATH_TERMS), np.int64)
        near = place < PATH_TERMS
        paths[owner[near], place[near]] = ranks[near]
        self.documents = np.lexsort(paths.T[::-1])
        self.paths = paths[self.documents]
        self.sizes = sizes[self.documents]
        self.starts = np.cumsum(self.sizes) - self.sizes
        moved = np.repeat(starts[self.documents] - self.starts, self.sizes) + np.arange(len(terms))
        self.terms, self.counts = terms[moved], counts[moved]
        self.factors = corpus.length_factor([n_terms[d] for d in self.documents])
        self.leaf = max(LEAF_DOCUMENTS, len(sizes) * len(corpus.weights) // BOUND_CELLS)
        self.ranges: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self.grow(0, len(sizes), 0)
        self.set_bounds(len(corpus.weights))

    def grow(self, start: int, end: int, depth: int) -> int:
        """Adds the node of these documents and all below it; returns its number."""
        node, below = len(self.ranges), []
        self.ranges.append((start, end))
        self.children.append(below)
        while depth < PATH_TERMS and self.paths[start, depth] == self.paths[end - 1, depth] > 0:
            depth += 1  # all share this term, as they are sorted
        if end - start > self.leaf and depth < PATH_TERMS:
            column = self.paths[start:end, depth]
            branches = [*(np.flatnonzero(column[1:] != column[:-1]) + 1 + start).tolist(), end]
            if len(branches) > 1:
                first = last = start
                for branch in branches:  # small neighbouring branches share a leaf
                    if branch - first > self.leaf and last > first:
                        below.append(self.grow(first, last, depth))
                        first = last
                    last = branch
                below.append(self.grow(first, end, depth))
        return node

    def set_bounds(self, size: int) -> None:
        """Per node, the highest count of each term and the lowest length factor below it."""
        self.highest = np.zeros((len(self.ranges), size), np.int32)
        self.lowest = np.array([self.factors[start:end].min() for start, end in self.ranges])
        for node, (start, end) in reversed(list(enumerate(self.ranges))):  # children come after their parent
            if self.children[node]:
                self.highest[node] = self.highest[self.children[node]].max(axis=0)
            else:
                held = slice(self.starts[start], self.starts[end - 1] + self.sizes[end - 1])
                np.maximum.at(self.highest[node], self.terms[held], self.counts[held])

    def scores(self, start: int, end: int, weights: np.ndarray) -> np.ndarray:
        """Exact scores of a range of documents; `weights` is 0 for terms that the query lacks."""
        first, last = self.starts[start], self.starts[end - 1] + self.sizes[end - 1]
        own = weights[self.terms[first:last]]
        hits = np.flatnonzero(own)
        owner = np.repeat(np.arange(end - start), self.sizes[start:end])[hits]
        totals = np.zeros(end - start, np.int64)
        np.add.at(totals, owner, term_scores(own[hits], self.counts[first:last][hits], self.factors[start:end][owner]))
        return totals

    def search(self, query: np.ndarray, corpus: Corpus, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents with the `top` highest scores of at least `least`, and these. Equal ones go by input order."""
        weights = np.zeros(len(corpus.weights), np.int64)
        weights[query] = corpus.weights[query]
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        waiting = [(least, 0)]  # the highest score that a node may hold, and the node
        while waiting:
            bound, node = waiting.pop()
            if bound < least:
                continue
            if children := self.children[node]:
                highest = self.highest[np.ix_(children, query)]
                bounds = term_scores(weights[query], highest, self.lowest[children][:, None]).sum(axis=1)
                for k in np.argsort(bounds, kind="stable"):  # the best is opened next
                    if bounds[k] >= least:
                        waiting.append((bounds[k], children[k]))
                continue
            start, end = self.ranges[node]
            own = self.scores(start, end, weights)
            good = np.flatnonzero(own >= least)
            if len(good):
                found, scores = np.append(found, self.documents[start + good]), np.append(scores, own[good])
                best = np.lexsort((found, -scores))[:top]
                found, scores = found[best], scores[best]
                if len(scores) == top:
                    least = max(least, scores[-1])
        return found, scores


def best_of_trees(vectors: DataFrame, corpus: Corpus, queries: dict, top: int, key: str, item: T.StructField) -> DataFrame:
    """For each query (its id and terms), the best documents of every tree."""
    schema = T.StructType([item, vectors.schema[key], T.StructField("score", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        into = to_arrow_schema(schema)
        least = dict.fromkeys(queries, 1)  # what an earlier tree of the task has beaten can be left out

        def results(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            rows = rows.take(pc.sort_indices(rows.column(0))).combine_chunks()  # so that ties go by key
            keys, n_terms, terms, counts = (c.combine_chunks() for c in rows.columns)
            sizes = pc.list_value_length(terms).to_numpy().astype(np.int64)
            tree = TermTree(corpus, n_terms.to_pylist(), sizes, pc.list_flatten(terms).to_numpy(), pc.list_flatten(counts).to_numpy())
            for name, query in queries.items():
                found, scores = tree.search(query, corpus, top, least[name])
                if len(scores) == top:
                    least[name] = scores[-1]
                cells = [pa.array([name] * len(found), into.types[0]), keys.take(pa.array(found)), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(cells, into.names)

        held, postings, documents = [], 0, 0
        for batch in batches:
            held.append(batch)
            postings, documents = postings + len(pc.list_flatten(batch.column(2))), documents + batch.num_rows
            if postings >= TREE_POSTINGS or documents >= TREE_DOCUMENTS:
                yield from results(pa.Table.from_batches(held))
                held, postings, documents = [], 0, 0
        if documents:
            yield from results(pa.Table.from_batches(held))

    return vectors.select(key, "n_terms", "terms", "counts").where(F.size("terms") > 0).mapInArrow(run, schema)


def ranked(found: DataFrame, top: int, item: str, key: str) -> DataFrame:
    """The `top` rows of each query with their rank, merged in two steps so that no task gets all of a query."""
    order = F.col("score").desc(), F.col(key).asc_nulls_last()
    rows = found.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS)
    for keys in ([item, "_group"], [item]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        rows = rows.withColumn("rank", rank).where(F.col("rank") <= top)
    return rows.select(item, "rank", key, "score")


def search_documents(
    documents: DataFrame,
    queries: DataFrame,
    top: int = 50,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    block_bytes: int = 1_000_000,
) -> DataFrame:
    """The `top` documents for each query text: item, rank (from 1), key and score.

    Terms are runs of letters, digits and everything beyond ASCII, with A-Z
    lower-cased. A document scores, for each distinct query term that it holds,
    the term's weight (higher the fewer documents hold it) times a saturating
    share of its count, lower in documents longer than the average. All is
    whole-number arithmetic, so scores are equal on every run. Ties go to the
    smaller key, null keys last. Documents without a shared term are left out,
    as are null and empty texts and queries. Repeated document rows are ranked
    each; query rows that share an id are one query. Other columns are ignored.

    Queries are searched in blocks of about `block_bytes` of text, each in one
    pass over the documents.
    """
    texts = queries.select(item, F.col(item_text).cast("string").cast("binary").alias("text")).where(
        F.col(item).isNotNull() & F.col("text").isNotNull())
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + total // block_bytes
    parts = []
    for block in range(blocks):
        terms: dict = {}
        for name, value in texts.where(F.pmod(F.xxhash64(item), F.lit(blocks)) == block).collect():
            terms.setdefault(name, set()).update(split_words(bytes(value)))
        vocabulary = sorted(set().union(*terms.values()))
        number = {term: i for i, term in enumerate(vocabulary)}
        wanted = {name: np.array(sorted(map(number.get, own)), np.int64) for name, own in terms.items() if own}
        vectors = stored(term_vectors(documents, vocabulary, key, text), "term_vectors")
        found = best_of_trees(vectors, corpus_of(vectors, len(vocabulary)), wanted, top, key, texts.schema[item])
        best = ranked(found, top, item, key)
        parts.append(best if blocks == 1 else stored(best, "ranked"))
    return reduce(DataFrame.unionAll, parts)
