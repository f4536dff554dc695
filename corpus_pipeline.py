"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes the documents that the one before it kept, and all but the last
return documents again, with the same columns:

1. language: drop texts without a known language, and name the language of the rest;
2. near_duplicates: keep one document of every group of near copies;
3. secrets: blank out secrets in the texts;
4. mixing: leave out or repeat documents so that sources meet their target weights;
5. packing: cut the documents into full context windows of token ids.

Between stages the documents are written as Parquet, so a lost executor costs no
more than a part of one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm import language, mixing, near_duplicates, packing, secrets
from faregate.session import new_work_dir
from faregate.sources.landed import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
BATCH_ROWS = 1000
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(stage: Stage) -> Stage:
    """Let the session hand at most ``BATCH_ROWS`` documents at once to Python.

    Each task holds a whole batch of texts twice, in Python and outside the executor's heap.
    """

    @wraps(stage)
    def prepared(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        rows = int(spark.conf.get(ARROW_ROWS))
        spark.conf.set(ARROW_ROWS, str(min(rows, BATCH_ROWS) if rows > 0 else BATCH_ROWS))
        return stage(spark, docs, sf_dir)

    return prepared


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or without a likely language; ``lang`` becomes the language found.

    If no document names its language, all texts with letters stay as they are.
    """
    model = language.fit_languages(docs, F.lit(True))
    return language.keep_languages(docs, model)


@in_small_batches
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group that near copies link."""
    return near_duplicates.keep_one_of_each(docs)


@in_small_batches
def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and random strings by a mark; ``n_chars`` follows the text."""
    clean = secrets.redact_secrets(docs, *map(_vocabulary, secrets.VOCABULARIES))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents until every source has its share of the words."""
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"))
    mix = mixing.mix_sources(rows, keep=["row"])
    return mix.select(F.explode(F.array_repeat("row", F.col("copies")))).select("col.*")


@in_small_batches
def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into windows of up to 4096 token ids, one row for each piece of a document."""
    return packing.pack_documents(docs, _vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("secrets", blank_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
