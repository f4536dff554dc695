"""Score texts for toxicity with a lexicon that also matches misspelled terms.

The lexicon is learned from labelled documents: words, and beginnings of words,
that stand almost only in toxic ones. Its trie is intersected with Levenshtein
automata: one table tells, byte by byte, which terms a word can still be, with how
many edits. All words of a batch walk through the table together.

How much a match says is learned too, for each term with and without an edit, so a
term that ordinary words come close to counts only when it is spelled right. A match
in quotation marks or after a reporting verb counts for less, since a text that
quotes abuse is not abuse; several matches near each other count for more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.arrow import map_texts
from faregate.llm.words import text_bytes
from faregate.sources.landed import read_table

THRESHOLD = 0.7
# Labelled documents that the lexicon is learned from, for each label.
TRAIN_DOCUMENTS = 8000
LEAST_USES = 4
LEAST_PRECISION = 0.95
STEMS = (5, 6, 7)
# Terms from this many bytes on may have one edit: a byte more, less or other.
FUZZY_FROM = 5
# What a match says of which the labelled documents have none.
UNSEEN_WEIGHT = 0.8
QUOTED_SHARE = 0.4
NEAR_WORDS = 12
# Verbs of reporting in English, German, French and Spanish.
REPORTING = (
    "said", "says", "wrote", "writes", "called", "quote", "quoted", "quotes",
    "sagte", "sagt", "schrieb", "schreibt", "nannte", "zitierte", "zitiert",
    "dit", "disait", "écrit", "écrivait", "appelé", "cite", "cité",
    "dijo", "dice", "escribió", "escribe", "llamó", "citó", "cita",
)
# What separates words: ASCII but letters and digits, Latin-1 signs, and typographic marks.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F\u0080-\u00BF\u2000-\u203F]+"

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Automaton:
    """Steps from state and letter to state; 0 is the dead end, 1 the start. Per state, the term and edits of a word that ends there.

    Bytes that no term has share letter 0.
    """

    letter: np.ndarray
    step: np.ndarray
    term: np.ndarray
    edits: np.ndarray


def build_automaton(terms: list[str]) -> Automaton:
    """Intersect the terms' trie with Levenshtein automata of one edit. A term that ends with * matches any longer word, unedited."""
    trie: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    stems: dict[int, int] = {}  # where a beginning ends, and from its tail on, the tail is next whatever the byte
    fuzzy = {0}
    for number, term in enumerate(terms):
        node, letters = 0, term.removesuffix("*").encode()
        path = []
        for byte in letters:
            node = trie[node].setdefault(byte, len(trie))
            if node == len(trie):
                trie.append({})
            path.append(node)
        if term.endswith("*"):
            stems[node] = stems[len(trie)] = node = len(trie)
            trie.append({})
        elif len(letters) >= FUZZY_FROM:
            fuzzy.update(path)
        ends.setdefault(node, number)

    def closed(places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add the places reached by leaving out a byte of a term."""
        skipped = {(child, 1) for node, edits in places if not edits for child in trie[node].values() if child in fuzzy}
        every = places | skipped
        return frozenset((n, e) for n, e in every if not e or (n, 0) not in every)

    letters = sorted({byte for node in trie for byte in node})
    column = {-1: 0} | {byte: i for i, byte in enumerate(letters, 1)}  # -1 is any byte that no term has
    start = closed({(0, 0)})
    numbers, queue, steps = {frozenset(): 0, start: 1}, [start], [np.zeros(len(letters) + 1, np.int32)]
    for state in queue:
        row = np.zeros(len(letters) + 1, np.int32)
        # Letters that lead no further here do what a byte of no term does.
        for byte in [-1, *sorted({b for node, _ in state for b in trie[node]})]:
            after = set()
            for node, edits in state:
                if node in stems and not edits:
                    after.add((stems[node], 0))
                if byte in trie[node] and (not edits or trie[node][byte] in fuzzy):
                    after.add((trie[node][byte], edits))
                if not edits and node in fuzzy:
                    after.add((node, 1))  # a byte too many
                    after |= {(child, 1) for child in trie[node].values() if child in fuzzy}  # another byte
            found = closed(after)
            if found and found not in numbers:
                numbers[found] = len(numbers)
                queue.append(found)
            if byte < 0:
                row[:] = numbers[found]
            row[column[byte]] = numbers[found]
        steps.append(row)
    term, edits = np.full(len(numbers), -1, np.int32), np.zeros(len(numbers), np.int8)
    for state, number in numbers.items():
        hits = [(e, ends[n]) for n, e in state if n in ends and (not e or terms[ends[n]][-1] != "*" and len(terms[ends[n]].encode()) >= FUZZY_FROM)]
        if hits:
            edits[number], term[number] = min(hits)
    letter = np.zeros(256, np.uint8)
    letter[letters] = np.arange(1, len(letters) + 1)
    return Automaton(letter[_LOWER], np.stack(steps), term, edits)


@dataclass
class Matches:
    """Terms found in a batch: the text, the word's place in it, the term, its edits, and whether it is quoted."""

    text: np.ndarray
    word: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    quoted: np.ndarray


def split_marks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of UTF-8 text, whether it belongs to a word; and where quotation marks stand."""
    second, third = np.append(data[1:], 0), np.append(data[2:], [0, 0])[: len(data)]
    latin, typographic = data == 0xC2, (data == 0xE2) & (second == 0x80)
    marks = latin | typographic
    marks[1:] |= marks[:-1].copy()
    marks[2:] |= typographic[:-2]
    quotes = (data == 34) | latin & np.isin(second, (0xAB, 0xBB)) | typographic & np.isin(third, (0x9C, 0x9D, 0x9E))
    return _WORD[data] & ~marks, np.flatnonzero(quotes)


def find_terms(automaton: Automaton, reporting: Automaton, texts: pa.Array) -> Matches:
    data, offsets = text_bytes(texts)
    word = np.zeros(len(data) + 2, bool)
    word[1:-1], quotes = split_marks(data)
    edge = word[1:] != word[:-1]
    edge[offsets] |= word[1:][offsets] & word[:-1][offsets]
    start = np.flatnonzero(edge & word[1:])
    end = np.append(start[1:], len(data))
    spaces = np.flatnonzero(~word[1:-1])
    place = np.searchsorted(spaces, start)
    end = np.minimum(end, np.append(spaces, len(data))[place])
    first = np.searchsorted(start, offsets)

    def walk(table: Automaton) -> np.ndarray:
        state, live = np.ones(len(start), np.int32), np.arange(len(start))
        at = start.copy()
        while len(live):
            state[live] = table.step[state[live], table.letter[data[at]]]
            at += 1
            go = (at < end[live]) & (state[live] > 0)
            live, at = live[go], at[go]
        return state

    state = walk(automaton)
    hits = np.flatnonzero(automaton.term[state] >= 0)
    text = np.searchsorted(first, hits, "right") - 1
    # Inside quotation marks: an odd number of them before the word, and one more after it, on its line.
    feeds = np.flatnonzero(data == 10)
    line = np.maximum(offsets[text], np.append(feeds, 0)[np.searchsorted(feeds, start[hits]) - 1] if len(feeds) else 0)
    stop = np.minimum(offsets[text + 1], np.append(feeds, len(data))[np.searchsorted(feeds, start[hits])])
    before = np.searchsorted(quotes, start[hits])
    quoted = ((before - np.searchsorted(quotes, line)) % 2 == 1) & (np.searchsorted(quotes, stop) > before)
    for back in range(1, 4):
        earlier = np.maximum(hits - back, 0)
        told = reporting.term[_states_of(reporting, data, start[earlier], end[earlier])] >= 0
        quoted |= told & (hits - back >= first[text])
    return Matches(text, hits - first[text], automaton.term[state[hits]], automaton.edits[state[hits]].astype(np.int64), quoted)


def _states_of(table: Automaton, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    state = np.ones(len(start), np.int32)
    for i in range(int((end - start).max(initial=0))):
        on = start + i < end
        state[on] = table.step[state[on], table.letter[data[start[on] + i]]]
    return state


@dataclass
class ToxicityModel:
    terms: list[str]
    automaton: Automaton
    reporting: Automaton
    weight: np.ndarray  # of each term, spelled right and with an edit

    def score(self, texts: pa.Array) -> np.ndarray:
        """One less the chance that no match of the text means abuse."""
        m = find_terms(self.automaton, self.reporting, texts)
        chance = self.weight[m.term, m.edits] * np.where(m.quoted, QUOTED_SHARE, 1.0)
        near = np.zeros(len(chance), bool)
        if len(chance) > 1:
            close = (np.diff(m.text) == 0) & (np.diff(m.word) <= NEAR_WORDS) & (m.edits[1:] + m.edits[:-1] == 0)
            near[1:] |= close
            near[:-1] |= close
        chance = np.where(near & ~m.quoted, 1 - (1 - chance) * 0.8, chance)
        # Of weak matches only a text's strongest counts: long texts gather them by chance.
        strong = np.where(chance >= THRESHOLD, np.log1p(-np.minimum(chance, 0.999)), 0.0)
        clean = np.exp(np.bincount(m.text, strong, len(texts)))
        weak = np.zeros(len(texts))
        np.maximum.at(weak, m.text, np.where(chance < THRESHOLD, chance, 0.0))
        return np.maximum(1 - clean, weak)


def exact_automaton(words: tuple[str, ...]) -> Automaton:
    """An automaton of words that must be spelled right."""
    table = build_automaton(list(words))
    table.term[table.edits > 0] = -1
    return table


def choose_terms(counts: list[tuple[str, int, int]], least: float = LEAST_USES) -> list[str]:
    """The lexicon, from terms with their toxic and clean uses: all words, then beginnings.

    Only words are found misspelled, so a beginning never takes the place of one. It is
    added where the uses that the chosen words leave over would make it a term by themselves.
    """
    by_use = sorted(counts, key=lambda c: (-c[1], -len(c[0]), c[0]))
    words = [c for c in by_use if c[0][-1] != "*"]
    known: dict[str, tuple[int, int]] = {}  # uses of the words that a beginning stands for
    for word, toxic, clean in words:
        for n in range(1, len(word)):
            before = known.get(word[:n], (0, 0))
            known[word[:n]] = before[0] + toxic, before[1] + clean
    left = []
    for stem, toxic, clean in by_use:
        if stem[-1] == "*":
            of_words = known.get(stem[:-1], (0, 0))
            toxic, clean = toxic - of_words[0], clean - of_words[1]
            if toxic >= least and toxic >= LEAST_PRECISION * (toxic + clean):
                left.append((-toxic, -len(stem), stem[:-1]))
    stems: dict[str, None] = {}
    begun: set[str] = set()  # the chosen beginnings' own beginnings
    for _, _, stem in sorted(left):
        shorter = {stem[:n] for n in range(1, len(stem) + 1)}
        if stem not in begun and shorter.isdisjoint(stems):
            stems[stem] = None
            begun |= shorter
    return [c[0] for c in words] + [f"{s}*" for s in stems]


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = TRAIN_DOCUMENTS) -> ToxicityModel:
    """Learn a lexicon and its weights from labels (doc_id, toxic) and the documents they name.

    Of each label at most ``sample`` documents take part, chosen by a hash of doc_id;
    every term that tells toxic from clean among them is kept. Repeated documents say
    nothing new. Without labels or documents the lexicon is empty and all texts score 0.
    """
    labelled = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    drawn = [labelled.where(F.col("toxic") == v).orderBy(F.xxhash64("doc_id")).limit(sample) for v in (0, 1)]
    bounded = F.broadcast(drawn[0].unionAll(drawn[1]))  # twice the sample at most
    known = documents.select("doc_id", "text").join(bounded, "doc_id")
    # A term counts once for every word that it follows: copies of a document say nothing new.
    w = F.split(F.lower("text"), BETWEEN_WORDS)
    pairs = known.select("toxic", w.alias("w")).select("toxic", F.explode(F.arrays_zip("w", F.concat(F.array(F.lit("")), "w").alias("before"))).alias("p"))
    pairs = pairs.select("toxic", F.col("p.w").alias("word"), F.xxhash64("p.before").alias("before")).where(F.length("word").between(3, 40)).distinct()
    stems = [F.when(F.length("word") > n, F.concat(F.left("word", F.lit(n)), F.lit("*"))) for n in STEMS]
    counts = (
        pairs.select("toxic", F.explode(F.array("word", *stems)).alias("term"))
        .where("term IS NOT NULL")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
        .where(F.col("toxic") + F.col("clean") >= LEAST_USES)
    ).persist()
    share = bounded.agg(F.avg("toxic")).first()[0] or 0.0
    # So many toxic uses and hardly a clean one are more than any of all these terms should have by chance.
    least = max(LEAST_USES, math.log(counts.count() + 1) / -math.log(min(max(share, 0.01), 0.7)))
    found = counts.where((F.col("toxic") >= least) & (F.col("toxic") >= LEAST_PRECISION * (F.col("toxic") + F.col("clean"))))
    terms = choose_terms([(r["term"], r["toxic"], r["clean"]) for r in found.collect()], least)
    counts.unpersist()
    automaton, reporting = build_automaton(terms), exact_automaton(REPORTING)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per term and edits, the toxic and clean documents where nothing says more than this match."""
        total = np.zeros((2, max(len(terms), 1), 2), np.int64)
        for batch in batches:
            m = find_terms(automaton, reporting, batch.column("text"))
            label = batch.column("toxic").to_numpy()
            exact = np.zeros(batch.num_rows, bool)
            exact[m.text[m.edits == 0]] = True
            use = (m.edits == 0) | ~exact[m.text]
            rows = np.unique(np.stack([m.text[use], m.term[use], m.edits[use]]), axis=1)
            np.add.at(total, (label[rows[0]], rows[1], rows[2]), 1)
        label, term, edits = np.nonzero(total)
        yield pa.record_batch([label, term, edits, total[label, term, edits]], names=["toxic", "term", "edits", "n"])

    weight = np.zeros((max(len(terms), 1), 2))
    if terms:
        counted = known.select(F.col("text").cast("string"), F.col("toxic").cast("long")).mapInArrow(tally, "toxic long, term long, edits long, n long")
        seen = np.zeros((2, len(terms), 2))
        for r in counted.groupBy("toxic", "term", "edits").agg(F.sum("n").alias("n")).collect():
            seen[r["toxic"], r["term"], r["edits"]] = r["n"]
        weight = (seen[1] + UNSEEN_WEIGHT) / (seen.sum(axis=0) + 1)
    return ToxicityModel(terms, automaton, reporting, weight)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """A score from 0 to 1 for the whole text of every document (columns doc_id and text). A null or empty text scores 0, repeated rows score alike."""
    return map_texts(documents, "score double", pa.schema([("score", pa.float64())]), lambda texts: {"score": model.score(texts)})


def held_out_third(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 3 == 1


def run_score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = fit_toxicity(documents, labels.where(~held_out_third(F.col("doc_id"))))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out_third(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
