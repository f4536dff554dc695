"""A ledger of quality rules: each rule is evaluated once per document, policies are applied later.

The ledger stores what was measured and one bit for every rule that a document
fails. A policy is a set of rules, so applying one, comparing two, or asking which
documents a single rule costs are operations on bits, without reading texts again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.arrow import map_texts
from faregate.llm.words import mix, span_hashes, window_hashes, words_of
from faregate.sources.landed import read_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letter_words", "n_letters", "n_capitals")
SYMBOLS = b"#*$%&|<>"

# A document fails a rule where its condition holds. A rule keeps its place: the place is its bit.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "repeated_lines": "n_lines > 3 AND 10 * n_dup_lines > 3 * n_lines",
    "few_letters": "10 * n_letter_words < 7 * n_words",
    "shouting": "n_letters > 50 AND 2 * n_capitals > n_letters",
}
BASE = ("few_words", "repeated_words")
POLICIES = {"base": BASE, "v1": tuple(RULES)}

_START = np.ones(256, bool)  # bytes that start a code point
_START[0x80:0xC0] = False
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(0x80, 0x100)]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of values that belong to texts: which occur twice or more in their text, and which have occurred before."""
    own = mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    twice, again = np.zeros(len(own), bool), np.zeros(len(own), bool)
    again[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice | again, again


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of every text."""
    words = words_of(texts)
    n, owner = len(texts), words.owner()
    starts = _sums(_START[words.data])
    letters = _sums(_LETTER[words.data])
    symbols = _sums(_SYMBOL[words.data])

    # Lines lie between line feeds and the ends of texts; only those with a word count.
    feeds = np.flatnonzero(words.data == 10)
    from_ = np.sort(np.concatenate([words.texts[:-1], feeds + 1]))
    line_text = np.searchsorted(words.texts[:-1], np.sort(np.concatenate([words.texts[:-1], feeds])), "right") - 1
    # The line that starts a text comes first among equal places, so both sorted lists pair up.
    to = np.minimum(np.append(from_[1:], len(words.data)), words.texts[line_text + 1])
    to = np.where((to > from_) & (to < len(words.data) + 1) & (words.data[np.maximum(to - 1, 0)] == 10) if len(words.data) else False, to - 1, to)
    full = np.searchsorted(words.start, from_) < np.searchsorted(words.start, to)
    from_, to, line_text = from_[full], to[full], line_text[full]
    _, again = _repeated(line_text, span_hashes(words.data, from_, to))

    windows = window_hashes(words.hashes, 5)
    inside = owner[: len(windows)] == owner[4:] if len(windows) else np.zeros(0, bool)
    twice = np.zeros(len(windows), bool)
    twice[inside], _ = _repeated(owner[: len(windows)][inside], windows[inside])
    covered = np.zeros(len(owner), bool)
    for i in range(5 if len(windows) else 0):
        covered[i : len(windows) + i] |= twice

    count = lambda mask, of: np.bincount(of[mask], minlength=n)
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(owner, starts[words.end] - starts[words.start], n).astype(np.int64),
        "n_symbols": np.diff(symbols[words.texts]),
        "n_lines": np.bincount(line_text, minlength=n),
        "n_dup_lines": count(again, line_text),
        "n_repeat_words": count(covered, owner),
        "n_letter_words": count(letters[words.end] > letters[words.start], owner),
        "n_letters": np.diff(letters[words.texts]),  # beyond ASCII, bytes
        "n_capitals": np.diff(_sums(_CAPITAL[words.data])[words.texts]),
    }


def bits(rules: Sequence[str]) -> int:
    """The bits of a set of rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def quality_ledger(documents: DataFrame) -> DataFrame:
    """What every document (columns doc_id and text) measures, and ``failed``, the bits of the rules that it fails.

    One row per row, whatever its doc_id. A null text has no words and fails as an empty one does.
    """
    schema = ", ".join(f"{m} long" for m in MEASURES)
    measured = map_texts(documents, schema, pa.schema([(m, pa.int64()) for m in MEASURES]), measure)
    failed = sum((F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(RULES.values())), F.lit(0))
    return measured.withColumn("failed", failed.cast("long"))


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule rejects."""
    rules = POLICIES[policy]
    under = F.col("failed").bitwiseAND(bits(rules))
    counts = [F.struct(F.lit(r).alias("rule"), F.count_if(under.bitwiseAND(bits([r])) != 0).alias("fails"), F.count_if(under == bits([r])).alias("alone")) for r in rules]
    return ledger.agg(F.array(*counts).alias("r")).select(F.inline("r"))


def run_quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether the current policy keeps it."""
    ledger = quality_ledger(read_table(spark, tables_dir, "documents"))
    passes = lambda policy: F.col("failed").bitwiseAND(bits(POLICIES[policy])) == 0
    return ledger.select("doc_id", *MEASURES, "failed", (~passes("base")).alias("base_failed"), passes("v1").alias("kept"))
