"""Mine hard negatives: rows of another label that an anchor finds nearly as near as rows of its own.

Components become whole numbers, so scores are exact. Many inner products with one
anchor are then one: raised to be at least zero, the components of several candidates
share the fields of one wide number. The anchor's component is multiplied with it once,
and after adding up, each field holds the score of its candidate.

Every block of anchors meets every block of vectors in a task of its own, twice: first to
find each anchor's positives, then, with their scores known, the negatives just below them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A component becomes the whole number below this many times its value.
SCALE = 256
BLOCK_VECTORS = 1 << 14
BLOCK_ANCHORS = 1 << 11
# Whole numbers that a double holds exactly, in bits, and fields of wider numbers.
EXACT_BITS = 53
WIDE_FIELDS = 8

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_numbers(vectors: pa.ChunkedArray) -> np.ndarray:
    """The scaled components as whole numbers, one row per vector; of any size where 64 bits could overflow."""
    parts = np.floor(SCALE * np.array(vectors.combine_chunks().flatten(), np.float64)).reshape(len(vectors), -1)
    if np.abs(parts).max(initial=0) < 1 << 24:
        return parts.astype(np.int64)
    return np.array([[int(x) for x in row] for row in parts], object)


def inner_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors, a row for each anchor and a column for each candidate."""
    low, least = anchors.min(), candidates.min()
    raised, count = anchors - low, len(candidates)
    width = max(1, (int(raised.max()) * int(candidates.max() - least) * anchors.shape[1]).bit_length())
    exact = width <= EXACT_BITS and anchors.dtype == candidates.dtype == np.int64
    fields, kind = (EXACT_BITS // width, np.int64) if exact else (WIDE_FIELDS, object)
    packed = np.zeros((-(-count // fields), anchors.shape[1]), kind)
    for field in range(fields):
        share = (candidates[field::fields] - least).astype(kind)
        packed[: len(share)] += share << field * width
    if exact:  # doubles hold every sum exactly, and multiply faster
        sums = (raised.astype(np.float64) @ packed.astype(np.float64).T).astype(np.int64)
    else:
        sums = raised.astype(object) @ packed.T
    products = np.empty((len(anchors), count), kind)
    for field in range(min(fields, count)):
        products[:, field::fields] = (sums[:, : len(candidates[field::fields])] >> field * width) & ((1 << width) - 1)
    return products + least * raised.sum(axis=1)[:, None] + low * candidates.sum(axis=1)[None, :]


def first_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, of equal ones those with smaller ids."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((ids[places], -scores[places]))][:k]


Found = Iterator[tuple[int, int, int, int]]


def find_positives(anchors: pa.Table, others: pa.Table, k: int) -> Found:
    """For each anchor in turn: its id, 0, and the id and score of the first k other rows of its label."""
    parts, their_parts = whole_numbers(anchors.column("vector")), whole_numbers(others.column("vector"))
    ids, labels, their_ids, their_labels = (t.column(c).to_numpy() for t in (anchors, others) for c in ("vec_id", "label"))
    for label in np.unique(labels):
        mine, same = np.flatnonzero(labels == label), np.flatnonzero(their_labels == label)
        if len(same):
            for anchor, scores in zip(ids[mine].tolist(), inner_products(parts[mine], their_parts[same]), strict=True):
                rest = their_ids[same] != anchor
                near, scores = their_ids[same][rest], scores[rest]
                yield from ((anchor, 0, near[i], scores[i]) for i in first_rows(scores, near, k))


def find_negatives(anchors: pa.Table, others: pa.Table, k: int, least_percent: int) -> Found:
    """For each anchor and positive: the anchor's id, the positive's place, and the id and score of the first k rows of other labels in reach."""
    parts, their_parts = whole_numbers(anchors.column("vector")), whole_numbers(others.column("vector"))
    their_ids, their_labels = (others.column(c).to_numpy() for c in ("vec_id", "label"))
    rows = anchors.select(["vec_id", "label", "positive_scores"]).to_pylist()
    for row, scores in zip(rows, inner_products(parts, their_parts), strict=True):
        # Where scores are below zero, nothing lies between a part of a score and the score.
        reach = [(place, score) for place, score in enumerate(row["positive_scores"]) if score >= 0]
        if reach:
            lowest = min(score for _, score in reach)
            kept = np.flatnonzero((their_labels != row["label"]) & (100 * scores >= least_percent * lowest))
            near, scores = their_ids[kept], scores[kept]
            for place, score in reach:
                fits = np.flatnonzero((100 * scores >= least_percent * score) & (scores <= score))
                yield from ((row["vec_id"], place, near[fits[i]], scores[fits[i]]) for i in first_rows(scores[fits], near[fits], k))


def match_blocks(vectors: DataFrame, anchors: DataFrame, blocks: int, anchor_blocks: int, find: Callable[[pa.Table, pa.Table], Found], k: int) -> DataFrame:
    """Let every block of anchors meet every block of vectors, and rank the k best finds for each anchor and place."""

    def meet(both: pa.Table) -> pa.Table:
        asks = both.column("asks")
        mine, theirs = both.filter(asks), both.filter(pa.compute.invert(asks))
        found = list(find(mine, theirs)) if len(mine) and len(theirs) else []
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.table([pa.array(map(int, c), pa.int64()) for c in columns], names=["anchor_id", "place", "vec_id", "score"])

    share = lambda count: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    rows = vectors.select("*", F.lit(False).alias("asks"), share(blocks).alias("block"), every(anchor_blocks).alias("of"))
    asking = anchors.select("*", F.lit(True).alias("asks"), every(blocks).alias("block"), share(anchor_blocks).alias("of"))
    both = rows.unionByName(asking, allowMissingColumns=True)
    found = both.groupBy("block", "of").applyInArrow(meet, "anchor_id long, place long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that are no nearer.

    ``embeddings`` has vec_id, label and embedding. A negative scores at least
    ``least_percent`` of the positive, and at most as much. Equal scores rank by vec_id.
    Rows with a null id or label take no part, nor do vectors that are null or empty,
    have null or non-finite components, or another length than most. An anchor that is
    repeated counts once (its first label and vector in their order); other repeated rows
    are candidates each. Other columns are ignored, and an empty table gives no rows.
    A score beyond 64 bits stops the query.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double") * SCALE) < float("inf")))
    usable = embeddings.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), is_anchor.alias("anchor"))
    usable = usable.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0").where(finite)
    sizes = usable.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"))
    most = sizes.orderBy(F.desc("rows"), "width").first()
    if not most or not most["anchors"]:
        return embeddings.sparkSession.createDataFrame([], RESULT)
    usable = usable.where(F.size("vector") == most["width"])
    vectors = usable.drop("anchor")
    first = F.min(F.struct("label", "vector")).alias("row")
    anchors = usable.where("anchor").groupBy("vec_id").agg(first).select("vec_id", "row.*")
    blocks, anchor_blocks = -(-most["rows"] // BLOCK_VECTORS), -(-most["anchors"] // BLOCK_ANCHORS)

    near = match_blocks(vectors, anchors, blocks, anchor_blocks, lambda a, b: find_positives(a, b, positives), positives)
    ranked = F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score")))
    chosen = near.groupBy("anchor_id").agg(ranked.alias("positives")).checkpoint()  # at most a few for each anchor
    asking = anchors.join(chosen, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", F.col("positives.score").alias("positive_scores"))
    below = match_blocks(vectors, asking, blocks, anchor_blocks, lambda a, b: find_negatives(a, b, negatives, least_percent), negatives)
    positive = F.col("positives")[F.col("place").cast("int")]
    return below.join(chosen, "anchor_id").select(
        "anchor_id", positive["vec_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), positive["score"].alias("positive_score"), F.col("score").alias("negative_score")
    )
