"""Language identification with a small convolutional network over bytes.

A text is cut into windows of a fixed number of bytes. Filters of several widths
slide over each window; the strongest answer of every filter goes to a softmax over
the languages, and a text gets the mean of its windows. The network is trained with
numpy on windows of a bounded sample of labelled documents. For prediction, a
filter's weights for two neighbouring bytes are added up once, in a table of byte
pairs, so a filter costs one lookup for two bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.arrow import map_texts
from faregate.llm.tokens import runs
from faregate.llm.words import slices, text_bytes
from faregate.sources.landed import read_table

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (6, 4, 2)
FILTERS = 8
# Documents to train on, about the same number for each language, and windows of each.
TRAIN_DOCUMENTS = 3000
TRAIN_WINDOWS = 4
# Below this the likeliest language is hardly likelier than others; texts in two languages stay above.
LEAST_SCORE = 0.3

# Bytes in 64 classes: padding, white space, marks, digits, letters without case, and bytes beyond ASCII.
CLASSES = 64
_CLASS = np.full(256, 2, np.uint16)
_CLASS[[0x20, *range(0x09, 0x0E)]] = 1
_CLASS[48:58] = 3
_CLASS[65:91] = _CLASS[97:123] = np.arange(4, 30)
_CLASS[128:] = 30 + np.arange(128) % 34


@dataclass
class LanguageModel:
    languages: list[str]
    filters: list[np.ndarray]  # for each width: bytes x classes x filters
    bias: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def pair_tables(self) -> list[np.ndarray]:
        """For every second place, the weights of each byte pair in all filters that reach it, the widest first."""
        return [
            np.hstack([(w[j][:, None] + w[j + 1][None]).reshape(-1, FILTERS) for w in self.filters if j < len(w)])
            for j in range(0, max(WIDTHS), 2)
        ]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes of all windows of all texts, and the text of each window. The last window of a text is padded."""
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    windows = -(-lengths // WINDOW)
    classes = np.zeros(int(windows.sum()) * WINDOW, np.uint16)
    classes[runs((np.cumsum(windows) - windows) * WINDOW, lengths)] = _CLASS[data]
    return classes.reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), windows)


def train_model(windows: np.ndarray, labels: list[str], epochs: int = 6, batch: int = 128, rate: float = 0.01, seed: int = 5) -> LanguageModel:
    """Fit filters and softmax with Adam on windows of byte classes."""
    languages = sorted(set(labels))
    wanted = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    shapes = [(w, CLASSES, FILTERS) for w in WIDTHS]
    parameters = [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]
    parameters += [np.zeros(FILTERS * len(WIDTHS), np.float32), rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    usable = WINDOW - max(WIDTHS) + 1
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            x = windows[rows]
            tops, places = [], []
            for filters in parameters[: len(WIDTHS)]:
                answer = sum(filters[j][x[:, j : j + usable]] for j in range(len(filters)))
                places.append(answer.argmax(axis=1))
                tops.append(np.take_along_axis(answer, places[-1][:, None], 1)[:, 0])
            bias, weights, offsets = parameters[len(WIDTHS) :]
            raw = np.concatenate(tops, axis=1) + bias
            pooled = np.maximum(raw, 0)
            error = _softmax(pooled @ weights + offsets)
            error[np.arange(len(rows)), wanted[rows]] -= 1
            error /= len(rows)
            back = (error @ weights.T) * (raw > 0)
            gradients = []
            for k, filters in enumerate(parameters[: len(WIDTHS)]):
                g = np.zeros_like(filters)
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(len(filters)):
                    seen = np.take_along_axis(x, places[k] + j, 1)
                    np.add.at(g[j], (seen, np.arange(FILTERS)[None]), part)
                gradients.append(g)
            gradients += [back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, (m, v) in zip(parameters, gradients, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(languages, parameters[: len(WIDTHS)], *parameters[len(WIDTHS) :])


def predict(model: LanguageModel, tables: list[np.ndarray], texts: pa.Array, chunk: int = 128) -> np.ndarray:
    """The probability of each language for each text; zeros for a text without bytes."""
    windows, owner = cut_windows(texts)
    total = np.zeros((len(texts), len(model.languages)))
    usable = WINDOW - max(WIDTHS) + 1
    for at in range(0, len(windows), chunk):
        x = windows[at : at + chunk]
        pairs = (x[:, :-1] * np.uint16(CLASSES) + x[:, 1:]).astype(np.intp)
        answer = tables[0].take(pairs[:, :usable], axis=0)
        for j, table in enumerate(tables[1:], 1):
            answer[:, :, : table.shape[1]] += table.take(pairs[:, 2 * j : 2 * j + usable], axis=0)
        found = _softmax(np.maximum(answer.max(axis=1) + model.bias, 0) @ model.weights + model.offsets)
        filled = (x > 0).sum(axis=1)  # a short last window counts for less
        np.add.at(total, owner[at : at + chunk], found * filled[:, None])
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def fit_languages(documents: DataFrame, train: Column, sample: int = TRAIN_DOCUMENTS) -> LanguageModel | None:
    """Train on documents (columns doc_id, text, lang) where ``train`` holds and lang is known; None if there are none.

    At most about ``sample`` documents take part, drawn evenly over the languages by
    a hash, each with a stretch of text from a place drawn alike. Languages are few
    enough to count on the driver.
    """
    labelled = documents.where(train & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    each = max(sample // len(counts), 50)
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 30)) / float(1 << 30)
    share = F.element_at(F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, each / n))]), F.col("lang"))
    stretch = WINDOW * TRAIN_WINDOWS
    start = F.floor(F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - stretch, F.lit(0)) + 1)) + 1
    drawn = labelled.where(draw < share).select("lang", F.substring("text", start, F.lit(stretch)).alias("text"))
    rows = sorted((r["lang"], r["text"]) for r in drawn.collect())  # bounded by the sample
    windows, owner = cut_windows(pa.array([text for _, text in rows]))
    return train_model(windows, [rows[i][0] for i in owner])


def have_letters(texts: pa.Array) -> np.ndarray:
    return np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool)


def name_languages(model: LanguageModel | None, tables: list[np.ndarray], texts: pa.Array) -> dict:
    """The language and score of every text of a batch."""
    known = have_letters(texts)
    if not model or not known.any():
        return {"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))}
    chances = predict(model, tables, texts)
    best = chances.argmax(axis=1)
    scores = np.where(known, chances[np.arange(len(best)), best], 0.0).clip(0, 1)
    return {"lang_pred": [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], "score": scores}


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of the whole text of every document: doc_id, lang_pred and score, its probability.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if there is no model.
    """
    tables = model.pair_tables() if model else []
    fields = pa.schema([("lang_pred", pa.string()), ("score", pa.float64())])
    return map_texts(documents, "lang_pred string, score double", fields, lambda texts: name_languages(model, tables, texts))


def keep_languages(documents: DataFrame, model: LanguageModel | None, least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents with a known language, which their column lang then names; all columns stay.

    Without a model no language can be told, so every text that has a letter stays, and its lang too.
    """
    tables = model.pair_tables() if model else []

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("lang")
            for part in slices(batch, "text"):
                if not model:
                    yield part.filter(pa.array(have_letters(part.column("text"))))
                    continue
                found = name_languages(model, tables, part.column("text"))
                part = part.set_column(place, batch.schema.field(place), pa.array(found["lang_pred"], batch.schema.field(place).type))
                sure = [lang != UNKNOWN and s >= least_score for lang, s in zip(found["lang_pred"], found["score"].tolist(), strict=True)]
                yield part.filter(pa.array(sure, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def run_identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(documents, ~held_out)
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
