"""Find secrets in whole texts: known patterns, and random strings that a tokenizer can't shorten.

A vocabulary learned from prose and code spends about one token on four letters of
either, but on one or two of a random string. So a long run of key characters that
has few characters per token was not written by a person. Digests, UUIDs,
gene and protein sequences and identifiers made of words are long and random-looking
too, and are left out first.
Where words stand before or after a random string, as in a path, they are cut off.

A vocabulary of one language finds long words of another nearly as hard to shorten as
random letters. So several can be given, and a string is random if none shortens it.
"""

from __future__ import annotations

import base64
import math
import os
import re
import string
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.arrow import map_texts
from faregate.llm.words import return_memory, slices
from faregate.sources.landed import read_table

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_VALUE = 12

LEAST_RUN = 20
MARKS = "+/_=-"
RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_RUN},}}")
MOST_CHARS_PER_TOKEN = 2.2
# Digests in hexadecimal (MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512) and UUIDs.
DIGEST = re.compile(
    r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})(?![0-9A-Za-z])"
)
# Genes and proteins, by the letters of their parts.
SEQUENCE = re.compile(r"(?<![0-9A-Za-z])(?:[ACDEFGHIKLMNPQRSTVWY]{20,}|[ACGTUN]{20,}|[acgtun]{20,})(?![0-9A-Za-z])")
NUMBER = re.compile(r"(?<![0-9A-Za-z])[0-9]+(?![0-9A-Za-z])")
# Words or numbers joined by marks, as in file names, slugs and code.
WORDS = re.compile(r"[+/_=-]*(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[+/_=-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[+/_=-]*")
ALPHABET = string.ascii_lowercase * 2 + string.digits + "+/"
LETTERS = re.compile(r"[A-Za-z]+")
PART = re.compile(r"[A-Za-z0-9]+|[+/_=-]+")
# A shorter part of a run is too short to tell a word from a piece of a key.
LEAST_WORD = 4
# Learned from English and code, and from many languages.
VOCABULARIES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
# How byte-pair vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("prose", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def is_short_on_characters(words: list[str], ranks: tuple[bytes, ...]) -> bool:
    """Whether no vocabulary gives the words many characters per token."""
    size = sum(map(len, words))
    return all(size < MOST_CHARS_PER_TOKEN * sum(len(_encoding(r).encode_ordinary(w)) for w in words) for r in ranks)


def repeats_letters(letters: str) -> bool:
    """Whether equal letters meet far more often than in a random string, as they do in words of any language."""
    pairs = math.comb(len(letters), 2)
    equal = sum(math.comb(n, 2) for n in Counter(letters.lower()).values())
    return equal > pairs / 26 + 4 * math.sqrt(pairs * 25) / 26


def is_random(run: str, ranks: tuple[bytes, ...]) -> bool:
    """Whether a run of key characters is short on characters per token.

    Of words joined by marks only the letters count, and only of words that no
    vocabulary has whole: short known words and marks are a token each as well.
    """
    if run.lower() in ALPHABET:
        return False
    if not WORDS.fullmatch(run):
        return is_short_on_characters([run], ranks)
    words = [w for w in LETTERS.findall(run) if all(len(_encoding(r).encode_ordinary(w)) > 1 for r in ranks)]
    return sum(map(len, words)) >= LEAST_RUN and is_short_on_characters(words, ranks) and not repeats_letters("".join(words))


def random_parts(run: str, ranks: tuple[bytes, ...]) -> Iterator[tuple[int, int]]:
    """Start and end of the random strings in a run: all of it, or what lies between its words."""
    if is_random(run, ranks):
        yield 0, len(run)
        return
    words = [m.span() for m in PART.finditer(run) if len(m[0]) >= LEAST_WORD and not is_short_on_characters([m[0]], ranks)]
    for (_, start), (end, _) in pairwise([(0, 0), *words, (len(run), len(run))]):
        part = run[start:end].lstrip(MARKS)
        start, part = end - len(part), part.rstrip(MARKS)
        if len(part) >= LEAST_RUN and is_random(part, ranks):
            yield start, start + len(part)


def find_secrets(text: str | None, *ranks: bytes) -> list[tuple[int, int, int]]:
    """Start, kind (its place in KINDS) and end of every secret, in order; random strings only where no pattern found one."""
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    rest, at = [], 0
    for start, end in sorted([*((a, b) for a, _, b in found), *(m.span() for known in (DIGEST, SEQUENCE) for m in known.finditer(text))]):
        if end > at:
            rest += [text[at:start], " " * (end - max(at, start))]
            at = end
    for m in RUN.finditer("".join([*rest, text[at:]])):
        found += [(m.start() + a, 3, m.start() + b) for a, b in random_parts(m[0], ranks)]
    return sorted(found)


def is_harmless(text: str, start: int, end: int) -> bool:
    """Whether a hexadecimal string is a checksum, a commit id or a plain number."""
    return any((m := known.match(text, start)) and m.end() == end for known in (DIGEST, NUMBER))


def scan_secrets(documents: DataFrame, *ranks_files: str) -> DataFrame:
    """Secrets in the whole text of every document (columns doc_id and text): ``spans`` of kind, start and end.

    Positions count code points, the end is exclusive. One row per row, also where
    doc_id is null or repeated; a null or empty text has no spans.
    """
    ranks = [Path(f).read_bytes() for f in ranks_files]  # executors need not see the files
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(texts: pa.Array) -> dict:
        found = (find_secrets(text, *ranks) for text in texts.to_pylist())
        return {"spans": [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in found]}

    fields = pa.schema([("spans", pa.list_(span))])
    return map_texts(documents, "spans array<struct<kind: string, start: long, end: long>>", fields, scan)


def redact_secrets(documents: DataFrame, *ranks_files: str, mark: str = "<secret>") -> DataFrame:
    """The documents with every secret in their texts replaced by a mark; other columns stay as they are.

    Checksums, commit ids and plain numbers stay too, unless they are assigned to a
    password or the like. A null or empty text stays as it is, and so do repeated rows.
    """
    ranks = [Path(f).read_bytes() for f in ranks_files]
    schema = documents.schema

    def clean(text: str | None) -> str | None:
        out, at = [], 0
        for start, kind, end in find_secrets(text, *ranks):
            if KINDS[kind] == "hex" and is_harmless(text, start, end):
                continue
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return text if not at else "".join([*out, text[at:]])

    def redact(batches):
        for batch in batches:
            place = batch.schema.get_field_index("text")
            for part in slices(batch, "text"):
                texts = pa.array([clean(t) for t in part.column(place).to_pylist()], batch.schema.field(place).type)
                yield part.set_column(place, batch.schema.field(place), texts)
        _encoding.cache_clear()  # the worker lives on, and the next stage needs the memory
        return_memory()

    return documents.mapInArrow(redact, schema)


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, counted by kind, with a digest of those that known patterns find."""
    ranks_files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in VOCABULARIES]
    found = scan_secrets(read_table(spark, tables_dir, "documents"), *ranks_files)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
