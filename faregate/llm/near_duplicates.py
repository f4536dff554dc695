"""Exact Jaccard join of documents on their five-word shingles, with adaptive multi-match prefixes.

Order a document's shingles from the rarest to the most common. Two documents that
share three quarters of their shingles must share one among the first quarter of
each, its prefix; and if the prefix is ``l - 1`` shingles longer, they must share
``l`` there. Most documents have a prefix of shingles that stand nowhere else, and
so no partner. Every other one takes the ``l`` that promises the fewest candidates.

1. Shingles are counted in buckets by hash. Tasks exchange packed arrays, not rows.
   Shingles that stand in a large part of the documents, found in a first pass, stay
   with their documents and rank last, so no bucket grows with one of them.
2. Documents with equal sets form a class; only one of a class goes on.
3. Classes that are made of common shingles, such as large groups of near copies, are
   compared with each other in blocks, which return no more links than they connect.
   Where many other classes share a prefix shingle, each is compared with the one that
   leads most of its lists, which takes as many comparisons as they have members.
4. Only classes of different components are then paired by shared prefix shingles,
   and compared exactly. A pair within a component could not change the result.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.functions.joins import sized_broadcast
from faregate.llm.components import connected_components
from faregate.llm.words import mix, return_memory, slices, window_hashes, words_of
from faregate.session import shared_root
from faregate.sources.landed import read_table

SHINGLE_WORDS = 5
# Two sets link when they share at least three of four members.
PART, WHOLE = 3, 4
LONGEST_MATCH = 8
# A shingle is common with so many uses, counted where a batch has it in more than one of so many documents.
COMMON_USES = 200
COMMON_ONE_IN = 256
MOST_COMMON = 1 << 16
BUCKET_BYTES = 1 << 23
BATCH_BYTES = 1 << 21
# Prefix lists longer than this get a leader before their members are paired.
LONG_LIST = 32
# Classes made of common shingles are compared in blocks of about so many.
BLOCK_CLASSES = 512
LEAST_BUCKET_BITS = 6

_SHARED = (
    "row long, doc_id long, text_hash long, n long, print_a long, print_b long, common binary, shingles binary, uses binary"
)


def _packed(shingles: np.ndarray) -> np.ndarray:
    """48-bit numbers as six bytes each, one row per number."""
    return np.ascontiguousarray(shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<i8")[:, 0]


def _binaries(rows: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Runs of rows of bytes as binary values; each starts where the one before ends."""
    ends = np.append(starts, len(rows)) * (rows.shape[1] if rows.ndim > 1 else 1)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(rows.tobytes())])


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 48-bit hashes. Fewer than five words are one shingle, no words none."""
    words = words_of(texts, lower=True)
    windows = window_hashes(words.hashes, SHINGLE_WORDS) >> np.uint64(16)
    out = []
    for at, n in zip(words.first[:-1].tolist(), words.counts.tolist(), strict=True):
        if n >= SHINGLE_WORDS:
            out.append(np.unique(windows[at : at + n - SHINGLE_WORDS + 1]))
        elif n:
            out.append(mix(window_hashes(words.hashes[at : at + n], n) + np.uint64(n)) >> np.uint64(16))
        else:
            out.append(windows[:0])
    return out


def common_shingles(documents: DataFrame) -> np.ndarray:
    """The shingles that stand in a large part of the documents, at most ``MOST_COMMON`` of them, sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                found, n = np.unique(np.concatenate(shingle_sets(part.column("text"))), return_counts=True)
                often = n > max(2, part.num_rows // COMMON_ONE_IN)
                yield pa.record_batch([found[often].astype(np.int64), n[often]], names=["shingle", "n"])

    counted = documents.select(F.col("text").cast("string")).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return np.sort(np.array([r[0] for r in counted.where(F.col("n") >= COMMON_USES).orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).collect()], np.uint64))


def shared_shingles(documents: DataFrame) -> DataFrame:
    """One row per document row: its number of shingles, two fingerprints of the set, and the shingles that others have too.

    A document that has too few of those for any partner keeps none.
    """
    volume = documents.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    bits = max(LEAST_BUCKET_BITS, int(volume // BUCKET_BYTES).bit_length())
    common = common_shingles(documents)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        schema = pa.schema(
            [(c, pa.int64()) for c in ("bucket", "row", "doc_id", "text_hash", "n", "print_a", "print_b")]
            + [("common", pa.binary()), ("owners", pa.binary()), ("shingles", pa.binary())]
        )
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                sets = shingle_sets(part.column("text"))
                sizes = np.array([len(s) for s in sets])
                flat = np.concatenate(sets)
                owner = np.repeat(np.arange(len(sets), dtype="<u4"), sizes)
                known = np.isin(flat, common, kind="sort") if len(common) else np.zeros(len(flat), bool)
                held = np.concatenate([[0], np.cumsum(np.bincount(owner[known], minlength=len(sets)))]).astype(np.int32)
                prints = [np.add.reduceat(np.append(mix(flat ^ np.uint64(salt)), np.uint64(0)), np.cumsum(sizes) - sizes) * (sizes > 0).astype(np.uint64) for salt in (1, 2)]
                rows = row + np.arange(len(sets))
                nothing = pa.nulls(len(sets), pa.binary())
                yield pa.record_batch(
                    [
                        pa.array(rows % (1 << bits)), pa.array(rows), part.column("doc_id"), part.column("text_hash"), pa.array(sizes),
                        pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)),
                        _binaries(_packed(flat[known]), held[:-1]), nothing, nothing,
                    ],
                    schema=schema,
                )
                flat, owner = flat[~known], owner[~known]
                order = np.argsort(flat)
                flat, owner = flat[order], owner[order]
                packed = _packed(flat)
                cuts = np.searchsorted(flat, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(48 - bits))
                full = np.flatnonzero(np.diff(cuts))
                blank = pa.nulls(len(full), pa.int64())
                small = owner.astype("<u2") if len(sets) <= 1 << 16 else owner
                yield pa.record_batch(
                    [
                        pa.array(full), pa.array(np.full(len(full), row)), blank, blank, blank, blank, blank, pa.nulls(len(full), pa.binary()),
                        pa.array([small[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()),
                        pa.array([packed[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()),
                    ],
                    schema=schema,
                )
                row += len(sets)

    def count(bucket: pa.Table) -> pa.Table:
        """Keep the bucket's shingles that two or more documents have, by document."""
        is_row = bucket.column("n").is_valid()
        out = bucket.filter(is_row).select(["row", "doc_id", "text_hash", "n", "print_a", "print_b", "common"])
        out = out.append_column("shingles", pa.nulls(len(out), pa.binary())).append_column("uses", pa.nulls(len(out), pa.binary()))
        packs = bucket.filter(pc.invert(is_row)).select(["row", "owners", "shingles"]).to_pylist()
        if not packs:
            return out
        shingles = _unpacked(b"".join(p["shingles"] for p in packs))
        rows = np.concatenate([p["row"] + np.frombuffer(p["owners"], "<u2" if 3 * len(p["owners"]) == len(p["shingles"]) else "<u4").astype(np.int64) for p in packs])
        order = np.argsort(shingles, kind="stable")
        starts = np.flatnonzero(np.diff(shingles[order], prepend=-1))
        uses = np.diff(np.append(starts, len(order)))
        keep = np.repeat(uses > 1, uses)
        rows, shingles, uses = rows[order][keep], shingles[order][keep], np.repeat(np.minimum(uses, 255), uses)[keep].astype(np.uint8)
        order = np.argsort(rows, kind="stable")
        rows, shingles, uses = rows[order], shingles[order], uses[order]
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        blank = pa.nulls(len(starts), pa.int64())
        found = pa.table(
            [pa.array(rows[starts]), *[blank] * 5, pa.nulls(len(starts), pa.binary()), _binaries(_packed(shingles), starts), _binaries(uses, starts)],
            names=out.column_names,
        )
        return_memory()
        return pa.concat_tables([out, found.cast(out.schema)])

    narrow = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    dealt = narrow.mapInArrow(
        deal, "bucket long, row long, doc_id long, text_hash long, n long, print_a long, print_b long, common binary, owners binary, shingles binary"
    )
    parts = dealt.groupBy("bucket").applyInArrow(count, _SHARED)
    whole = parts.groupBy("row").agg(
        *(F.max(c).alias(c) for c in ("doc_id", "text_hash", "n", "print_a", "print_b", "common")),
        F.collect_list(F.when(F.col("shingles").isNotNull(), F.struct("shingles", "uses"))).alias("parts"),
    )
    joined = lambda c: F.aggregate(F.col("parts")[c], F.lit(b""), lambda a, b: F.concat(a, b)).alias(c)
    whole = whole.select("*", joined("shingles"), joined("uses"))
    enough = (F.col("n") > 0) & (WHOLE * (F.octet_length("common") / 6 + F.octet_length("uses")) >= PART * F.col("n"))
    return whole.select("row", "doc_id", "text_hash", "n", "print_a", "print_b", *(F.when(enough, F.col(c)).alias(c) for c in ("common", "shingles", "uses")))


def _prefixes(classes: DataFrame) -> DataFrame:
    """Each class's prefix, with the matches that it asks for; classes that can't have a partner are left out.

    Common shingles are left out of the prefix, and a class that would need them is ``heavy``.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes, matches, heavy = [], [], []
            for r in batch.select(["n", "common", "shingles", "uses"]).to_pylist():
                shingles, common, uses = _unpacked(r["shingles"]), _unpacked(r["common"]), np.frombuffer(r["uses"], np.uint8).astype(np.int64)
                order = np.lexsort((shingles, uses))
                ranked = np.concatenate([shingles[order], np.sort(common)])
                cost = np.cumsum(np.concatenate([uses[order], np.full(len(common), 1 << 20)]))
                alone = r["n"] - len(ranked)
                first = r["n"] + PART * r["n"] // -WHOLE + 1 - alone  # places in the prefix that others may share
                lengths = first + np.arange(LONGEST_MATCH)
                lengths = lengths[lengths <= len(ranked)]
                asked = int(np.argmin(cost[lengths - 1] / np.arange(1, len(lengths) + 1))) + 1 if first > 0 else 0
                length = first + asked - 1 if asked else 0
                prefixes.append(ranked[: min(length, len(shingles))])
                heavy.append(length > len(shingles))
                matches.append(asked)
            yield pa.record_batch(
                [batch.column("row"), batch.column("n"), pa.array(prefixes, pa.list_(pa.int64())), pa.array(matches, pa.int64()), pa.array(heavy, pa.bool_())],
                names=["row", "n", "prefix", "asked", "heavy"],
            )

    chosen = classes.mapInArrow(choose, "row long, n long, prefix array<long>, asked long, heavy boolean")
    return chosen.where("asked > 0")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes that really share enough. A shingle that only one document has can't be shared."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for r in batch.to_pylist():
                both = np.sort(np.concatenate([_unpacked(r["of_a"]), _unpacked(r["of_b"])]))
                shared = np.count_nonzero(both[1:] == both[:-1])
                links.append(WHOLE * shared >= PART * (r["n_a"] + r["n_b"] - shared))
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    side = lambda c: sets.select(F.col("row").alias(c), F.col("n").alias(f"n_{c}"), F.concat("common", "shingles").alias(f"of_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "a long, b long")


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the rows and columns of a matrix as all of its links do, and no more than it has of both."""
    rows, columns, out = np.ones(len(linked), bool), np.ones(linked.shape[1], bool), []
    for start in range(len(linked)):
        queue = [start] if rows[start] else []
        rows[start] = False
        while queue:
            i = queue.pop()
            for j in np.flatnonzero(linked[i] & columns).tolist():
                columns[j] = False
                out.append((i, j))
                for k in np.flatnonzero(linked[:, j] & rows).tolist():
                    rows[k] = False
                    out.append((k, j))
                    queue.append(k)
    return out


def _links_in_blocks(sets: DataFrame, count: int) -> DataFrame:
    """Links (a, b) that connect the given classes as all links between them would.

    Classes are gathered in blocks by size, since sets that link differ little in it,
    and every block meets those of its own and the next size. A task compares two
    blocks as matrices, and returns fewer links than they have classes.
    """

    def gather(block: pa.Table) -> pa.Table:
        members = [_unpacked(a + b) for a, b in zip(block.column("common").to_pylist(), block.column("shingles").to_pylist(), strict=True)]
        sizes = np.array([len(m) for m in members], "<i8")
        columns = {"rows": block.column("row").to_numpy(), "sizes": block.column("n").to_numpy(), "shared": sizes, "members": np.concatenate(members)}
        return pa.table({"band": [block.column("band")[0].as_py()], "block": [block.column("block")[0].as_py()]} | {k: [v.astype("<i8").tobytes()] for k, v in columns.items()})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                a, b = ({k: np.frombuffer(side[k], "<i8") for k in ("rows", "sizes", "shared", "members")} for side in (pair["a"], pair["b"]))
                both = np.intersect1d(a["members"], b["members"])
                overlap = np.zeros((len(a["rows"]), len(b["rows"])), np.float32)
                for at in range(0, len(both), 4096):
                    part = both[at : at + 4096]
                    has = []
                    for side in (a, b):
                        place = np.searchsorted(part, side["members"]).clip(max=len(part) - 1)
                        hit = part[place] == side["members"]
                        has.append(np.zeros((len(side["rows"]), len(part)), np.float32))
                        has[-1][np.repeat(np.arange(len(side["rows"])), side["shared"])[hit], place[hit]] = 1
                    overlap += has[0] @ has[1].T
                linked = WHOLE * overlap >= PART * (a["sizes"][:, None] + b["sizes"][None] - overlap)
                found = np.array(_forest(linked), np.int64).reshape(-1, 2)
                yield pa.record_batch([a["rows"][found[:, 0]], b["rows"][found[:, 1]]], names=["a", "b"])

    banded = sets.select(
        "row", "n", "common", "shingles",
        F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(WHOLE / PART))).alias("band"),
        F.pmod(F.xxhash64("row"), F.lit(-(-count // BLOCK_CLASSES))).alias("block"),
    )
    blocks = banded.groupBy("band", "block").applyInArrow(gather, "band long, block long, rows binary, sizes binary, shared binary, members binary").checkpoint()
    packed = F.struct("band", "block", "rows", "sizes", "shared", "members")
    left = blocks.select(packed.alias("a"), F.explode(F.array("band", F.col("band") + 1)).alias("with_band"))
    right = blocks.select(packed.alias("b"), F.col("band").alias("with_band"))
    once = (F.col("a.band") < F.col("b.band")) | (F.col("a.block") <= F.col("b.block"))
    return left.join(right, "with_band").where(once).select("a", "b").mapInArrow(compare, "a long, b long")


def _release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now: it does so when the driver collects its garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document row (columns doc_id and text): doc_id, n_shingles, component_id,
    text_hash, and group, a number that the documents of a component have in common.

    ``component_id`` is the smallest doc_id that is reached by links, its own
    included. Documents without words, or with a null text, link with nothing.
    Rows with the same doc_id are documents of their own; null ids are passed over
    when the smallest is taken.
    """
    shared_root(documents.sparkSession)
    rows = shared_shingles(documents).checkpoint()
    _release_shuffles(documents.sparkSession)
    candidates = rows.where("shingles IS NOT NULL")
    classes = candidates.groupBy("n", "print_a", "print_b").agg(F.min("row").alias("row"), F.min("doc_id").alias("first_id")).checkpoint()
    sets = candidates.select("row", "n", "common", "shingles", "uses").join(sized_broadcast(classes.select("row")), "row", "left_semi")
    able = _prefixes(sets).checkpoint()
    heavy = able.where("heavy").select("row")
    in_blocks = _links_in_blocks(sets.join(sized_broadcast(heavy), "row", "left_semi"), heavy.count() or 1).checkpoint()
    _release_shuffles(documents.sparkSession)
    posted = able.select("row", "n", "asked", "heavy", F.explode("prefix").alias("shingle"))

    leads = posted.groupBy("shingle").agg(F.min("row").alias("lead"), F.count("*").alias("f")).where(F.col("f") > LONG_LIST)
    led = posted.join(leads, "shingle").where("row <> lead").groupBy("row", "lead").agg(F.count("*").alias("times"))
    leaders = led.groupBy(F.col("row").alias("a")).agg(F.max_by("lead", F.struct("times", -F.col("lead"))).alias("b"))
    links = _linked(leaders, sets).unionAll(in_blocks).checkpoint()

    roots = connected_components(links)
    _release_shuffles(documents.sparkSession)
    placed = posted.join(roots.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
    mixed = placed.groupBy("shingle").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y").select("shingle")
    open_ = placed.join(mixed, "shingle", "left_semi")
    side = lambda c: open_.select("shingle", *(F.col(x).alias(f"{x}_{c}") for x in ("row", "n", "asked", "heavy", "root")))
    near = (WHOLE * F.least("n_a", "n_b") >= PART * F.greatest("n_a", "n_b")) & (F.col("root_a") != F.col("root_b")) & (F.col("row_a") < F.col("row_b")) & ~(F.col("heavy_a") & F.col("heavy_b"))
    pairs = (
        side("a").join(side("b"), "shingle").where(near)
        .groupBy(F.col("row_a").alias("a"), F.col("row_b").alias("b"))
        .agg(F.count("*").alias("times"), F.min(F.least("asked_a", "asked_b")).alias("asked"))
        .where("times >= asked")
    )
    roots = connected_components(links.unionAll(_linked(pairs.select("a", "b"), sets)))

    rooted = classes.join(roots.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row")).select("n", "print_a", "print_b", "root", "first_id")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rooted.join(smallest, "root").select("n", "print_a", "print_b", "root", "component_id")
    return rows.select("row", "doc_id", "text_hash", "n", "print_a", "print_b").join(found, ["n", "print_a", "print_b"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash", F.coalesce("root", "row").alias("group")
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near copies of others: of every component the one with the smallest doc_id stays.

    All columns stay. Documents without words have no copies and stay; of rows with
    equal doc_id and text one stays.
    """
    found = near_duplicates(documents).select("doc_id", "text_hash", "n_shingles", "group").checkpoint()
    first = found.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"), F.count("*").alias("size"))
    groups = first.where("size > 1").select("group", "first.doc_id", "first.text_hash")
    # Only members of groups need a decision: the first stays, once, and the others go.
    members = found.select("group", F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).join(groups, "group")
    stays = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    decided = members.groupBy("id", "hash").agg(F.max(stays).alias("stays"), F.count("*").alias("times")).where("NOT stays OR times > 1").checkpoint()
    columns = documents.columns
    hashed = documents.select(F.struct(*columns).alias("d"), F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("of_text"))
    same = F.col("doc").eqNullSafe(F.col("id")) & (F.col("of_text") == F.col("hash"))
    kept = hashed.join(sized_broadcast(decided), same, "left_anti").select("d.*")
    repeated = sized_broadcast(decided.where("stays"))
    once = hashed.join(repeated, same, "left_semi").dropDuplicates(["doc", "of_text"]).select("d.*")
    return kept.unionAll(once)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_hash", "group")
