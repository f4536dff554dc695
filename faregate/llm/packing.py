"""Pack documents into training sequences of several context sizes.

Every document is routed to the smallest context tier that holds it; longer ones
are cut into whole windows first. A window of a tier starts with a document of
that tier, is filled up with the longest documents of shorter tiers that still
fit, and its last gap with the beginning of one more document. So every window
is full, and at most one document is cut in each. Windows are then dealt to step
groups, longest first, each to the group with the least attention work so far.

Packing runs in the tasks that read the documents: no text is shuffled, and a
repeated task gives the same sequences. What doesn't fill a window waits for the
task's next documents; the last remainder of a task is cut into falling powers
of two, so it needs no padding either.
"""

from __future__ import annotations

import heapq
import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.tokens import WordTokenizer
from faregate.llm.words import return_memory, slices
from faregate.sources.landed import read_table

END_ID = 2
WINDOW = 4096
SMALLEST_WINDOW = 256
STEP_TOKENS = 1 << 18
# Tokens that a task gathers before it packs them: 8 MB of ids.
BLOCK_TOKENS = 1 << 21

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, window long, step_group long"
)


def fill_windows(lengths: list[int], window: int, smallest: int, last: bool) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Cut and place documents of the given lengths so that every window is exactly full.

    Returns windows, each a list of (document, start, length), and the pieces that
    are left over, none if this is the last call.
    """
    windows, left = [], []
    pieces = []  # (length, document, start), shortest first
    for document, n in enumerate(lengths):
        whole = n - n % window
        windows += [[(document, at, window)] for at in range(0, whole, window)]
        if n > whole:
            pieces.append((n - whole, document, whole))
    pieces.sort()
    while pieces:
        n, document, start = pieces.pop()
        tier = max(smallest, 1 << (n - 1).bit_length())
        placed, gap = [(document, start, n)], tier - n
        while gap and pieces:
            fits = bisect_right(pieces, (gap, len(lengths), 0))
            m, document, start = pieces.pop(max(fits - 1, 0))
            if m > gap:
                insort(pieces, (m - gap, document, start + gap))
                m = gap
            placed.append((document, start, m))
            gap -= m
        if not gap:
            windows.append(placed)
        elif not last:
            left = placed
        else:
            windows += cut_to_powers(placed)
    return windows, left


def cut_to_powers(placed: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut a window that can't be filled into full ones, each half as long as the last or less."""
    rest, out = sum(n for *_, n in placed), []
    queue = placed[::-1]
    while rest:
        size = gap = 1 << (rest.bit_length() - 1)
        rest -= size
        out.append([])
        while gap:
            document, start, n = queue.pop()
            if n > gap:
                queue.append((document, start + gap, n - gap))
                n = gap
            out[-1].append((document, start, n))
            gap -= n
    return out


def deal_steps(sizes: list[int], step_tokens: int, first: int) -> list[int]:
    """A step group for each window: equal tokens, and about equal attention work (the sum of squared sizes)."""
    groups = [(0, 0, first + g) for g in range(max(1, round(sum(sizes) / step_tokens)))]
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        work, tokens, group = groups[0]
        heapq.heapreplace(groups, (work + sizes[i] ** 2, tokens + sizes[i], group))
        out[i] = group
    return out


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    window: int = WINDOW,
    smallest: int = SMALLEST_WINDOW,
    end_id: int = END_ID,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Pack the whole text of every document (columns doc_id and text), one row per piece of a document.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers; ``window``
    is its sequence's length, always a power of two and always filled. A null or
    empty text is its end id alone. Every row counts as a document of its own, also
    when its doc_id is null or repeated; other columns are ignored, and an empty
    table gives no rows.
    """
    if window & (window - 1) or smallest & (smallest - 1) or not 0 < smallest <= window:
        raise ValueError("context sizes must be powers of two, the smallest no larger than the window")
    definition = Path(tokenizer_file).read_text()  # executors need not see the file
    fields = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
        + [(name, pa.int64()) for name in ("doc_tokens", "sequence_id", "offset", "window", "step_group")]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        sequence = step = TaskContext.get().partitionId() << 36
        held: list[tuple] = []  # doc_id, its tokens in all, where these ids start in it, ids
        gathered = 0

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, step, held, gathered
            windows, left = fill_windows([len(ids) for *_, ids in held], window, smallest, last)
            sizes = [sum(n for *_, n in placed) for placed in windows]
            groups = deal_steps(sizes, step_tokens, step)
            rows = []
            for placed, size, group in zip(windows, sizes, groups, strict=True):
                offset = 0
                for i, start, n in placed:
                    doc_id, total, base, ids = held[i]
                    rows.append((doc_id, base + start, n, ids[start : start + n].tobytes(), total, sequence, offset, size, group))
                    offset += n
                sequence += 1
            step = max(groups, default=step - 1) + 1
            held = [(held[i][0], held[i][1], held[i][2] + start, held[i][3][start : start + n].copy()) for i, start, n in left]
            gathered = sum(len(ids) for *_, ids in held)
            for at in range(0, len(rows), 5000):
                columns = zip(*rows[at : at + 5000], strict=True)
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=fields)

        for batch in batches:
            for part in slices(batch, "text", 1 << 19):
                ids, counts = tokenizer.encode(part.column("text"))
                ends = np.cumsum(counts)
                for doc_id, n, end in zip(part.column("doc_id").to_pylist(), counts.tolist(), ends.tolist(), strict=True):
                    held.append((doc_id, n + 1, 0, np.append(ids[end - n : end], end_id).astype("<u4")))
                    gathered += n + 1
                if gathered >= BLOCK_TOKENS:
                    yield from flush(last=False)
            batch = part = None  # or this batch would be held until the next one is there
        tokenizer = None  # the worker lives on, and later tasks and stages need the memory
        yield from flush(last=True)
        held = []
        return_memory()

    narrow = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(pack, PIECES)


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into windows of up to 4096 tokens, with a checksum of each piece's ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), vocabulary)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_group"
    )
