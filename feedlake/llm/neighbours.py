"""Nearest neighbours by inner product, found through one-bit codes.

A random rotation spreads every vector evenly over its coordinates, of which only the
signs are kept.  The signs and one correction factor per vector estimate its inner
product with a query to within a known error; only vectors that may be among the
nearest by that error are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlake.llm.storage import read
from feedlake.llm.vectors import matrix, usable_vectors

#: Neighbours returned for a query.
NEIGHBOURS = 20
#: Vectors, and queries, that one search task holds.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096
#: Standard errors allowed for in an estimate; a vector is missed only beyond them.
ERROR_WIDTH = 3.0
#: Bits that hold a coordinate of a query.
QUERY_BITS = 6


def _rotation(width: int) -> np.ndarray:
    """A random rotation; the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(11).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def _pad(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, the vectors' lengths, and how far each code points along its vector."""
    width = -(-vectors.shape[1] // 64) * 64
    length = np.linalg.norm(vectors, axis=1)
    turned = _pad(vectors / length[:, None], width) @ _rotation(width)
    return _words(turned > 0), length, np.abs(turned).sum(1) / np.sqrt(width)


def estimate(codes: np.ndarray, lengths: np.ndarray, alignment: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of queries (rows) with coded vectors (columns), and their error bounds."""
    width = codes.shape[1] * 64
    turned = _pad(queries, width) @ _rotation(width)
    low = turned.min(1, keepdims=True)
    step = np.maximum((turned.max(1, keepdims=True) - low) / (2**QUERY_BITS - 1), 1e-300)
    levels = np.rint((turned - low) / step).astype(np.uint8)
    total = np.zeros((len(queries), len(codes)), np.float32)
    for bit in range(QUERY_BITS):
        plane = _words(levels >> bit & 1)
        for word in range(codes.shape[1]):
            total += np.bitwise_count(codes[None, :, word] & plane[:, None, word]) * np.float32(2**bit)
    ones = np.bitwise_count(codes).sum(1, dtype=np.int64)
    signed = 2 * (total * step + low * ones[None, :]) - (levels * step + low).sum(1, keepdims=True)
    products = signed / np.sqrt(width) / alignment[None, :] * lengths[None, :]
    norm = np.linalg.norm(queries, axis=1, keepdims=True)
    spread = norm * np.sqrt(np.maximum(1 - alignment**2, 0) / (width - 1))[None, :] + step / np.sqrt(12)
    return products, ERROR_WIDTH * spread / alignment[None, :] * lengths[None, :]


def _search(k: int):
    """The nearest vectors of a block for each query of a block."""

    def run(group: pa.Table) -> pa.Table:
        is_query = group["query"].to_numpy(zero_copy_only=False)
        ids, vectors = group["id"].to_numpy(), matrix(group["vector"])
        query_ids, queries, ids, vectors = ids[is_query], vectors[is_query], ids[~is_query], vectors[~is_query]
        out: list[tuple[np.ndarray, ...]] = []
        coded = encode(vectors) if len(ids) and len(query_ids) else None
        for start in range(0, len(query_ids) if coded else 0, 256):
            part = slice(start, start + 256)
            products, errors = estimate(*coded, queries[part])
            products[query_ids[part, None] == ids[None, :]] = -np.inf
            sure = products - errors
            enough = np.partition(sure, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(products), -np.inf)
            for query_id, query, hopeful in zip(query_ids[part], queries[part], (products + errors >= enough[:, None]) & (products > -np.inf)):
                near = np.flatnonzero(hopeful)
                scores = vectors[near] @ query
                best = np.lexsort((ids[near], -scores))[:k]
                out.append((np.full(len(best), query_id), ids[near[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0)] * 3
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    return run


def nearest(vectors: DataFrame, queries: DataFrame, id_column: str, embedding: str, k: int = NEIGHBOURS) -> DataFrame:
    """The `k` vectors with the largest inner product for each query, except rows with the query's own id.

    Both tables hold `id_column` and `embedding`.  Returns query_id, rank (from 1, ties to
    the smaller id), id and score, the inner product in double precision; fewer rows if
    there are fewer vectors.  Vectors that are null, zero, or hold null or non-finite
    components take no part.  Rows that repeat an id of either table count once.

    Blocks of queries meet blocks of vectors in separate tasks, each of which returns at
    most `k` rows for a query.
    """
    vectors = usable_vectors(vectors, id_column, embedding).dropDuplicates(["id"])
    queries = usable_vectors(queries, id_column, embedding).dropDuplicates(["id"])
    blocks, query_blocks = max(1, -(-vectors.count() // BLOCK_VECTORS)), max(1, -(-queries.count() // BLOCK_QUERIES))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = vectors.select("id", "vector", F.lit(False).alias("query"), own(blocks).alias("a"), every(query_blocks).alias("b"))
    asked = queries.select("id", "vector", F.lit(True).alias("query"), every(blocks).alias("a"), own(query_blocks).alias("b"))
    found = held.union(asked).groupBy("a", "b").applyInArrow(_search(k), "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all."""
    vectors = read(spark, root, "embeddings")
    found = nearest(vectors, vectors.where("vec_id % 20 = 0"), "vec_id", "embedding")
    return found.withColumnRenamed("id", "vec_id").select("query_id", "rank", "vec_id", "score")
