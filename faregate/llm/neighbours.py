"""Approximate nearest neighbours with a permutation index.

A vector is described by the order in which it sees a fixed set of pivots, nearest
first. Near vectors see them in a similar order. The first places of every vector's
order are posted in inverted files, one per pivot; a query walks the files of its own
nearest pivots and adds up how far each vector's places lie from its own (the
footrule distance). The vectors nearest by that measure are ranked again exactly.

Vectors are indexed in blocks, and every block of queries meets every block of
vectors once, so a task holds two blocks whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregate.sources.landed import read_table

PIVOTS = 128
PLACES = 64
# Part of each block that is ranked again. Small blocks need a larger part, up to so many vectors
# for each neighbour wanted, and never fewer than the last number for each.
RERANKED = 0.2
RERANKED_OF_SMALL = 0.6
MOST_OF_SMALL = 50
LEAST_EACH = 10
BLOCK_VECTORS = 1 << 14
BLOCK_QUERIES = 1 << 11

_BLOCK = "block long, ids binary, vectors binary"


def _permutations(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """How far inside its first places each vector has each pivot; 0 beyond them. One row per pivot."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :PLACES]
    posted = np.zeros((len(vectors), len(pivots)), np.int16)
    np.put_along_axis(posted, order, np.arange(PLACES, 0, -1, dtype=np.int16)[None, : order.shape[1]], axis=1)
    return np.ascontiguousarray(posted.T)


def count_reranked(size: int, k: int) -> int:
    """How many vectors of a block are ranked again exactly for each query."""
    return min(size, max(LEAST_EACH * k, int(RERANKED * size), min(int(RERANKED_OF_SMALL * size), MOST_OF_SMALL * k)))


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and inner products of its nearest vectors in the block."""
    posted, asked = _permutations(vectors, pivots), _permutations(queries, pivots)
    least = count_reranked(len(ids), k)
    for i, query_id in enumerate(query_ids.tolist()):
        distance = np.zeros(len(ids), np.int16)
        for pivot in np.flatnonzero(asked[:, i]):
            file = posted[pivot]
            distance += np.abs(file - asked[pivot, i]) - file
        near = np.flatnonzero(distance <= np.partition(distance, least - 1)[least - 1])  # all of those that tie
        near = near[ids[near] != query_id]
        scores = np.einsum("ij,j->i", vectors[near], queries[i])
        best = np.lexsort((ids[near], -scores))[:k] if len(near) <= 4 * k else _best(ids[near], scores, k)
        yield query_id, ids[near][best], scores[best]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    bound = np.partition(scores, len(scores) - k)[len(scores) - k]
    top = np.flatnonzero(scores >= bound)
    return top[np.lexsort((ids[top], -scores[top]))][:k]


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Up to PIVOTS different vectors (column vector), drawn by a hash, at length 1. Copies count once: they would see nothing new."""
    hashed = vectors.select("vector", F.xxhash64("vector").alias("h"))
    drawn = hashed.select("h").distinct().orderBy("h").limit(PIVOTS)
    sample = hashed.join(F.broadcast(drawn), "h").groupBy("h").agg(F.first("vector").alias("vector")).orderBy("h")
    pivots = np.array([r["vector"] for r in sample.collect()])
    return pivots / np.linalg.norm(pivots, axis=1, keepdims=True)


def _blocks(vectors: DataFrame, count: int) -> DataFrame:
    """Gather vectors in ``count`` blocks of about equal size, one row each."""

    def gather(block: pa.Table) -> pa.Table:
        ids = block.column("vec_id").to_numpy()
        flat = block.column("vector").combine_chunks().flatten().to_numpy()
        return pa.table({"block": [block.column("block")[0].as_py()], "ids": [ids.astype("<i8").tobytes()], "vectors": [flat.astype("<f8").tobytes()]})

    numbered = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count)))
    return numbered.groupBy("block").applyInArrow(gather, _BLOCK)


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k nearest other vectors of every query, by inner product, from columns vec_id and embedding.

    Every vector is indexed. Those that are null, zero, of another length than most,
    or have null or non-finite components take no part, nor do rows without an id.
    Equal products rank by vec_id. An empty table gives no rows.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    spark = embeddings.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks")).where("vec_id IS NOT NULL AND size(vector) > 0").where(finite)
    sizes = usable.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("vectors"), F.count_if("asks").alias("queries")).orderBy(F.desc("vectors"), "n").first()
    if not sizes or not sizes["queries"]:
        return spark.createDataFrame([], schema)
    width = sizes["n"]
    usable = usable.where(F.size("vector") == width)
    pivots = choose_pivots(usable)
    blocks = -(-sizes["vectors"] // BLOCK_VECTORS)
    query_blocks = -(-sizes["queries"] // BLOCK_QUERIES)

    index = _blocks(usable.select("vec_id", "vector"), blocks).select("ids", "vectors", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q"))
    queries = _blocks(usable.where("asks").select("vec_id", "vector"), query_blocks).select(F.col("block").alias("q"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, query_ids = (np.frombuffer(pair[c], "<i8") for c in ("ids", "query_ids"))
                vectors, asked = (np.frombuffer(pair[c], "<f8").reshape(-1, width) for c in ("vectors", "queries"))
                found = list(search_block(ids, vectors, query_ids, asked, pivots, k))
                counts = [len(near) for _, near, _ in found]
                yield pa.record_batch(
                    [np.repeat(query_ids, counts), np.concatenate([n for _, n, _ in found]), np.concatenate([s for *_, s in found])],
                    names=["query_id", "vec_id", "score"],
                )

    pairs = index.join(queries, "q").select("ids", "vectors", "query_ids", "queries")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
