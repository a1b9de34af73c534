"""Exact top documents for many queries by a lexical score.

A document is a vector of impacts, one for each query term that it holds, and its score is the
inner product with the query's term weights. Tasks take their vectors longest first, in buckets of
similar length. By the Cauchy-Schwarz inequality a bucket of vectors too short to beat a query's
best results so far ends its search; inside a bucket, the query's heaviest terms alone bound each
score, and only documents that may still get in are scored in full, in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.hashing import text_chunks, word_hashes
from feedlake.llm.storage import read
from feedlake.session import run_dir

#: Documents returned for a query.
BEST = 20
#: Characters of queries that are searched for in one pass over the documents.
BLOCK_CHARACTERS = 1 << 20
#: Vectors in a bucket.
BUCKET = 512
#: Share of a query's squared length that its heaviest terms make up before the rest is bounded.
HEAVY_SHARE = 0.7
#: Allowance for rounding in bounds, which are the only figures that are not whole numbers.
ROUNDING = 1 + 1e-9

_VECTORS = "doc_id long, n long, terms array<int>, counts array<int>"


def _term_bytes() -> np.ndarray:
    """Bytes of terms stay, all others become spaces."""
    table = np.full(256, ord(" "), np.uint8)
    for a, b in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        table[a : b + 1] = np.arange(a, b + 1)
    return table


_TERM_BYTES = _term_bytes()


def term_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of rows: the first row, the hash of every term, and each row's first term (one more entry at the end).

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z are lower-cased.
    """
    for low, _, data, offsets in text_chunks(texts):
        yield low, *word_hashes(_TERM_BYTES[data], offsets, fold_case=True)


class Queries:
    """A block of queries: their `ids`, their distinct terms, and how often each query holds each."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        self.ids, self.terms = ids, [Counter[int]() for _ in ids]
        for low, hashes, first in term_hashes(pa.array(texts, pa.string())):
            for i in range(len(first) - 1):
                self.terms[low + i].update(hashes[first[i] : first[i + 1]].tolist())
        self.vocabulary = np.array(sorted(set().union(*self.terms)), np.uint64)

    def weighted(self, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each query's terms, as places in the vocabulary, and their weights times their number; heaviest first."""
        out = []
        for counts in self.terms:
            terms = np.searchsorted(self.vocabulary, np.array(list(counts), np.uint64))
            values = weights[terms] * np.array(list(counts.values()), np.int64)
            order = np.argsort(-values, kind="stable")
            out.append((terms[order][values[order] > 0], values[order][values[order] > 0]))
        return out


def _count_terms(vocabulary: np.ndarray, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ids = batch.column("doc_id")
    for low, hashes, first in term_hashes(batch.column("text")):
        rows = len(first) - 1
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[at] == hashes
        owner = np.repeat(np.arange(rows), np.diff(first))
        pairs, counts = np.unique(owner[known] * len(vocabulary) + at[known], return_counts=True)
        ends = np.searchsorted(pairs, np.arange(rows + 1) * len(vocabulary)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, pa.array((x).astype(np.int32))) for x in (pairs % len(vocabulary), counts)]
        yield pa.RecordBatch.from_arrays([ids.slice(low, rows), pa.array(np.diff(first)), *lists], ["doc_id", "n", "terms", "counts"])


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For each document the number of its terms, and which of the vocabulary's it holds how often."""
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_terms(held.value, batch)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, _VECTORS)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A list column's values, and the number of them in each row."""
    return column.flatten().to_numpy().astype(np.int64), np.diff(column.offsets.to_numpy())


def document_counts(vectors: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of the vocabulary's `size` terms occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch.column("terms"))[0], minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])

    counts = np.zeros(size, np.int64)
    for term, n in vectors.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return counts


def impacts(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight, in millionths: less for every further occurrence."""
    return (1_000_000_000 * counts) // (1000 * counts + 12 * damping)


def damping(lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """How strongly repeated terms are damped in documents of so many terms, in hundredths; 100 at the mean length."""
    return 100 - 25 + (25 * lengths * documents) // terms


class Search:
    """The best documents of several queries among those given so far."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], size: int, best: int) -> None:
        self.queries, self.size, self.best = queries, size, best
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]  # scores and ids, best first
        self.heavy, self.length, self.rest = [], [], []
        for _, values in queries:
            squares = np.cumsum(values.astype(float) ** 2)
            n = int(np.searchsorted(squares, HEAVY_SHARE * squares[-1])) + 1 if len(values) else 0
            self.heavy.append(n)
            self.length.append(math.sqrt(squares[-1]) if n else 0.0)
            self.rest.append(math.sqrt(max(squares[-1] - squares[n - 1], 0.0)) if n else 0.0)

    def _least(self, query: int) -> int:
        """The score that a document needs to get in."""
        scores = self.found[query][0]
        return int(scores[-1]) if len(scores) == self.best else 1

    def add(self, ids: np.ndarray, terms: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> None:
        """Search documents given by their vectors: terms and impacts one after another, `sizes` of them for each."""
        owner = np.repeat(np.arange(len(ids)), sizes)
        squares = np.bincount(owner, values.astype(float) ** 2, len(ids))
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(-squares, kind="stable")
        active = [q for q, n in enumerate(self.heavy) if n]
        for low in range(0, len(ids), BUCKET):
            own = order[low : low + BUCKET]
            longest = math.sqrt(squares[own[0]])
            active = [q for q in active if self.length[q] * longest * ROUNDING >= self._least(q)]
            if not active or not longest:
                return
            entries = np.repeat(starts[own] - np.cumsum(sizes[own]) + sizes[own], sizes[own]) + np.arange(sizes[own].sum())
            self._search_bucket(active, ids[own], squares[own], sizes[own], terms[entries], values[entries])

    def _search_bucket(self, active: list[int], ids: np.ndarray, squares: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
        row = np.repeat(np.arange(len(ids)), sizes)
        by_term = np.argsort(terms, kind="stable")
        ends = np.searchsorted(terms[by_term], np.arange(self.size + 1))
        rows, listed = row[by_term], values[by_term]
        starts = np.cumsum(sizes) - sizes
        weights = np.zeros(self.size, np.int64)
        for q in active:
            query_terms, query_values = self.queries[q]
            known, left = np.zeros(len(ids)), squares.copy()
            for term, value in zip(query_terms[: self.heavy[q]].tolist(), query_values.tolist()):
                part = slice(ends[term], ends[term + 1])
                known[rows[part]] += value * listed[part]
                left[rows[part]] -= listed[part].astype(float) ** 2
            bound = (known + self.rest[q] * np.sqrt(np.maximum(left, 0) + squares * 1e-12)) * ROUNDING
            hopeful = np.flatnonzero(bound >= self._least(q))
            if not len(hopeful):
                continue
            n = sizes[hopeful]
            entries = np.repeat(starts[hopeful] - np.cumsum(n) + n, n) + np.arange(n.sum())
            weights[query_terms] = query_values
            products = np.append(weights[terms[entries]] * values[entries], 0)
            weights[query_terms] = 0
            sums = np.append(0, np.cumsum(products))
            last = np.cumsum(n)
            self._keep(q, sums[last] - sums[last - n], ids[hopeful])

    def _keep(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = (np.append(a, b[scores > 0]) for a, b in zip(self.found[query], (scores, ids)))
        order = np.lexsort((ids, -scores))[: self.best]
        self.found[query] = scores[order], ids[order]


def _search_block(docs: DataFrame, queries: Queries, best: int, work: str) -> DataFrame:
    """The best documents of each query within each task."""
    term_vectors(docs, queries.vocabulary).write.parquet(work)
    vectors = docs.sparkSession.read.parquet(work)
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    size = len(queries.vocabulary)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in document_counts(vectors, size).tolist()]
    held = docs.sparkSession.sparkContext.broadcast((queries.ids, queries.weighted(np.array(weights, np.int64))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, weighted = held.value
        search = Search(weighted, size, best)
        for batch in batches:
            terms, sizes = _flat(batch.column("terms"))
            m = damping(batch.column("n").to_numpy(), n_docs, max(n_terms, 1))
            values = impacts(_flat(batch.column("counts"))[0], np.repeat(m, sizes))
            search.add(batch.column("doc_id").to_numpy(), terms, values, sizes)
        for number, (item, (scores, found)) in enumerate(zip(ids, search.found)):
            columns = [pa.array([number] * len(found), pa.int32()), pa.array([item] * len(found), pa.int64()), pa.array(found), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "item_id", "doc_id", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(run, "query int, item_id long, doc_id long, score long")


def _blocks(items: DataFrame) -> Iterator[Queries]:
    ids, texts, size = [], [], 0
    for item, text in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct().toLocalIterator():
        if ids and size + len(text) > BLOCK_CHARACTERS:
            yield Queries(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text)
    if ids:
        yield Queries(ids, texts)


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST, work: str | None = None) -> DataFrame:
    """The `best` documents (doc_id, text) for every item (item_id, text): item_id, rank from 1, doc_id and score.

    Every term of an item adds to the score of a document that holds it: more if few documents do,
    more if the document repeats it, less if the document is long. Only scores above 0 count; equal
    ones are ranked by ascending doc_id. A null text has no terms, and items without known terms or
    an empty table give no rows. Item rows that repeat id and text count once; an id with several
    texts is ranked for each of them. Every document row counts by itself. Other columns are ignored.

    Items are searched in blocks of bounded size, each in one reading of the texts. What the
    documents hold of a block's terms is written to `work`, by default a new shared folder.
    """
    spark = docs.sparkSession
    work = work or run_dir(spark, "ranking")
    ranked = []
    for number, queries in enumerate(_blocks(items)):
        if len(queries.vocabulary):
            found = _search_block(docs, queries, best, f"{work}/vectors-{number}")
            rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
            ranked.append(found.withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, ranked) if ranked else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return best_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))
