"""A hash tree over the rows of a table, which proves for each row that it is still as it was recorded.

Rows are leaves. Those of one part of the table (say, a language) form a tree, in the
order of their keys: two neighbours at a time are hashed into a parent until one node,
the subroot, is left. The subroots, in the order of their parts, are hashed into the
root in the same way. Whoever holds the root can check a row from the row itself and
its siblings on the way up.

The built levels are kept as node rows that link to their parent. A row covers several
levels: it holds the siblings on the way to its parent, so that a large table needs few
steps. A recursive query climbs from every leaf at once, gathers the siblings and hashes
a row's present digest with them. The result is the root only if the row is unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.functions.joins import sized_broadcast
from faregate.session import new_work_dir

# Levels between a node row and its parent. A task hashes up to two to this power of nodes at once.
HEIGHT = 12
# Node rows copied to every executor, about 600 bytes each; more are joined by a shuffle.
MOST_BROADCAST = 100_000

RESULT = "key long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
_STEP = pa.struct([("before", pa.binary()), ("after", pa.binary())])

# How a leaf's digest and the siblings on its way up become the root. Digests are hashed as hexadecimal text.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT key, tree, leaf, parent,
    aggregate(path, CAST('' AS BINARY), (proof, s) -> concat(proof, s.before, s.after)) AS proof,
    aggregate(path, claimed, (digest, s) -> sha2(concat(lower(hex(s.before)), digest, lower(hex(s.after))), 256)) AS folded
  FROM {leaves}
  UNION ALL
  SELECT c.key, c.tree, c.leaf, n.parent,
    aggregate(n.path, c.proof, (proof, s) -> concat(proof, s.before, s.after)),
    aggregate(n.path, c.folded, (digest, s) -> sha2(concat(lower(hex(s.before)), digest, lower(hex(s.after))), 256))
  FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT key, tree, leaf, sha2(lower(hex(proof)), 256) AS proof_sha256, folded FROM climb WHERE parent IS NULL
"""


def row_digest(values: Iterable[Column]) -> Column:
    """SHA-256 of the values of a row in hexadecimal. Each has its size in bytes before it, so that no two rows read alike; null is a dash."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def number_rows(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number all rows from 0 in an order. Each task sorts and counts one range of them."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    marked = sorted_rows.withColumn(name, F.monotonically_increasing_id())
    task = F.shiftright(name, 33)
    before, starts = 0, []
    for r in marked.groupBy(task.alias("task")).count().orderBy("task").collect():  # one row per task
        starts.append((r["task"], before - (r["task"] << 33)))
        before += r["count"]
    shifts = rows.sparkSession.createDataFrame(starts, "task long, shift long")
    return marked.join(F.broadcast(shifts), task == F.col("task")).withColumn(name, F.col(name) + F.col("shift")).drop("task", "shift")


def hash_levels(block: pa.Table, height: int) -> pa.Table:
    """Hash neighbouring nodes of one tree, up to ``height`` levels. Adds to each node its siblings on the way (path) and the digest at the end (top)."""
    block = block.sort_by("at")
    digests = [d.hex() for d in block.column("digest").to_pylist()]
    count, levels = len(digests), min(height, (block.column("size")[0].as_py() - 1).bit_length())
    siblings = np.zeros((count, levels, 32), np.uint8)
    before, after = np.zeros((count, levels), bool), np.zeros((count, levels), bool)
    for level in range(levels):
        nodes = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(-1, 32)
        place = np.arange(count) >> level
        other = place ^ 1
        before[:, level], after[:, level] = place & 1 == 1, (place & 1 == 0) & (other < len(nodes))
        siblings[:, level] = nodes[np.minimum(other, len(nodes) - 1)]
        digests = [hashlib.sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]

    def binaries(there: np.ndarray) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(there.ravel() * 32)]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), there.size, [None, pa.py_buffer(ends), pa.py_buffer(siblings[there].tobytes())])

    steps = pa.StructArray.from_arrays([binaries(before), binaries(after)], fields=list(_STEP))
    path = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * levels, pa.int32()), steps)
    return block.append_column("path", path).append_column("top", pa.array([bytes.fromhex(digests[0])] * count, pa.binary()))


def build_tree(level: DataFrame, largest: int, name: Column, above: Column, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Node rows of all trees, tier by tier, and the last node of each tree.

    ``level`` has tree, at (a node's place in its tree), size (how many the tree has) and
    digest, and may have more columns, which stay in the first tier. ``largest`` is the
    greatest size, ``name`` names a tree, and ``above`` the parent of its last node row.
    """

    def hash_block(block: pa.Table) -> pa.Table:
        return hash_levels(block, height)

    tiers, ends = [], []
    while True:
        tier, block = len(tiers), F.shiftright("at", height)
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in level.schema)
        schema += ", path array<struct<before: binary, after: binary>>, top binary"
        built = level.groupBy("tree", block.alias("block")).applyInArrow(hash_block, schema).checkpoint()
        node = F.concat_ws(".", name, F.lit(tier), "at")
        parent = F.when(F.col("size") <= 1 << height, above).otherwise(F.concat_ws(".", name, F.lit(tier + 1), block))
        tiers.append(built.withColumns({"node": node, "parent": parent}))
        size = F.ceil(F.col("size") / (1 << height)).cast("long")
        tops = built.where(F.col("at") % (1 << height) == 0).select("tree", block.alias("at"), size.alias("size"), F.col("top").alias("digest"))
        ends.append(tops.where("size = 1"))
        level, largest = tops.where("size > 1"), -(-largest // (1 << height))
        if largest <= 1:
            return tiers, reduce(DataFrame.unionAll, ends)


def verify_rows(rows: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Build the tree over all rows and check each row's present digest against it.

    ``rows`` has part (text), key (long), leaf (the digest recorded) and claimed (the
    digest of the row as it is now), see :func:`row_digest`. Returns for each row its leaf,
    the subroot of its part, the root, the digest of its siblings from the lowest to the
    highest, the root that its present digest leads to, and whether that is the root.

    Null parts and keys come first. Rows with equal keys are leaves of their own, in the
    order of their digests. Other columns are ignored, and an empty table gives no rows.
    """
    spark = rows.sparkSession
    digests = rows.select(F.col("part").cast("string"), F.col("key").cast("long"), F.unhex("leaf").alias("digest"), "claimed").checkpoint()
    leaves = number_rows(digests, ["part", "key", "digest", "claimed"], "place")
    parts = leaves.groupBy("part").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    trees = number_rows(parts, ["first"], "tree").select(F.col("part").alias("of"), "first", "size", "tree")
    most = trees.agg(F.max("size").alias("size"), F.count("*").alias("trees")).first()
    if not most["trees"]:
        return spark.createDataFrame([], RESULT)
    placed = leaves.join(sized_broadcast(trees), F.col("part").eqNullSafe(F.col("of")))
    placed = placed.select("tree", (F.col("place") - F.col("first")).alias("at"), "size", "digest", "key", "claimed")
    tiers, subroots = build_tree(placed, most["size"], F.col("tree"), F.concat(F.lit("top.0."), "tree"), height)
    subroots = subroots.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(most["trees"]).alias("size"), "digest")
    top_tiers, root = build_tree(subroots, most["trees"], F.lit("top"), F.lit(None).cast("string"), height)

    folder = new_work_dir(spark, "manifest")
    tiers[0].select("key", "tree", F.lower(F.hex("digest")).alias("leaf"), "claimed", "parent", "path").write.parquet(f"{folder}/leaves")
    reduce(DataFrame.unionAll, [t.select("node", "parent", "path") for t in tiers[1:] + top_tiers]).write.parquet(f"{folder}/nodes")
    climbing = spark.newSession()  # its own settings: a recursive query stops at a million rows by default
    climbing.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    nodes = sized_broadcast(climbing.read.parquet(f"{folder}/nodes"), MOST_BROADCAST)
    climbing.sql(CLIMB_SQL, leaves=climbing.read.parquet(f"{folder}/leaves"), nodes=nodes).write.parquet(f"{folder}/climbed")

    top = root.first()["digest"].hex()
    of_part = sized_broadcast(subroots.select(F.col("at").alias("tree"), F.lower(F.hex("digest")).alias("subroot")))
    return spark.read.parquet(f"{folder}/climbed").join(of_part, "tree").select(
        "key", "leaf", "subroot", F.lit(top).alias("root"), "proof_sha256", F.col("folded").alias("folded_root"), (F.col("folded") == top).alias("verified")
    )
