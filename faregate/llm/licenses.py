"""Find licence notices in whole texts by diagonal voting, in DataFrame operations only.

Every run of three words of a text is joined by its hash to the places where it
stands in known notices. Place in text minus place in notice is a diagonal: a text
that quotes a notice puts many votes on one diagonal, or on a few neighbours where
words were added or left out. Neighbours are merged, and a notice counts as found
when enough of its word runs stand within a span about as long as the notice.
Short phrases are notices of one word run, so every place counts by itself.

Many notices begin alike or differ in a word. Where notices overlap, they are readings
of one passage, and the one with the most word runs found there counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregate.sources.landed import read_table

# Label by phrase. Phrases of two or three words, in lower case.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# What follows "creative commons attribution" in a licence's name, with the spellings in use.
CREATIVE_COMMONS = {
    "": "cc-by",
    "sharealike": "cc-by-sa",
    "share alike": "cc-by-sa",
    "noderivatives": "cc-by-nd",
    "noderivs": "cc-by-nd",
    "no derivative works": "cc-by-nd",
    "noncommercial": "cc-by-nc",
    "non commercial": "cc-by-nc",
    "noncommercial sharealike": "cc-by-nc-sa",
    "noncommercial share alike": "cc-by-nc-sa",
    "non commercial share alike": "cc-by-nc-sa",
    "noncommercial noderivatives": "cc-by-nc-nd",
    "noncommercial noderivs": "cc-by-nc-nd",
    "noncommercial no derivative works": "cc-by-nc-nd",
}
# Notices as licences ask for them, in lower case and without marks. A label may have several.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
    "with the license": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "free software you can redistribute it and or modify it under the terms of the gnu general public license as "
    "published by the free software foundation": "gpl",
    "free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as "
    "published by the free software foundation": "lgpl",
    "free software you can redistribute it and or modify it under the terms of the gnu affero general public license as "
    "published by the free software foundation": "agpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "has waived all copyright and related or neighboring rights to": "cc0",
    "cc0 1 0 universal": "cc0",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "released under the mit license": "mit",
    "licensed under the apache license": "apache-2.0",
} | {f"creative commons attribution {name}".strip(): label for name, label in CREATIVE_COMMONS.items()}
FOUND_SHARE = 0.7
# Words added or left out that may lie between two diagonals of one notice.
DRIFT = 3


def text_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of anything beyond ASCII, A-Z as a-z.

    The Kelvin sign is the one letter beyond ASCII whose lower case is an ASCII
    letter; it is put out of the way first.
    """
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.array_remove(F.split(plain, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), "")


def _gram(first: Column, second: Column, third: Column, pairs: list[str]) -> Column:
    """The hash of a word run: three words, or two where they are a whole phrase."""
    two = F.concat_ws(" ", first, second)
    is_pair = F.lit(False)
    for pair in pairs:
        a, b = pair.split()
        is_pair = is_pair | ((first == a) & (second == b))
    return F.when(is_pair, F.xxhash64(two)).when(third.isNotNull(), F.xxhash64(first, second, third))


def template_grams(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """Every word run of every phrase and notice with its place: as many rows as they have words."""
    pairs = [p for p in phrases if len(p.split()) == 2]
    rows = []
    for number, (text, label, base) in enumerate([*((t, n, True) for t, n in phrases.items()), *((t, n, False) for t, n in notices.items())]):
        words = text.split()
        if len(words) < 2 or base and len(words) > 3:
            raise ValueError(f"a phrase has two or three words, a notice at least three: {text!r}")
        runs = [words] if base else [words[i : i + 3] for i in range(len(words) - 2)]
        rows += [(number, label, base, place, len(runs), *run, *[None] * (3 - len(run))) for place, run in enumerate(runs)]
    grams = spark.createDataFrame(
        rows, "template int, label string, base boolean, place int, grams int, t1 string, t2 string, t3 string"
    )
    return grams.withColumn("gram", _gram(F.col("t1"), F.col("t2"), F.col("t3"), pairs)).where("gram IS NOT NULL")


def find_notices(
    documents: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Notices in each document (columns doc_id and text), one row per document that has any.

    Returns doc_id, text_hash, spans (label, base, first and last word, share found),
    in order. Rows equal in doc_id and text give one row. A null text has no words.
    """
    spark = documents.sparkSession
    pairs = [p for p in phrases if len(p.split()) == 2]
    words = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), text_words(F.col("text")).alias("w"))
    runs = words.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.arrays_zip(F.col("w").alias("a"), F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))).alias("b"), F.slice("w", 3, F.greatest(F.size("w"), F.lit(1))).alias("c"))).alias("at", "run"),
    ).select("doc_id", "text_hash", "at", "run.*")
    runs = runs.withColumn("gram", _gram(F.col("a"), F.col("b"), F.col("c"), pairs))
    grams = F.broadcast(template_grams(spark, phrases, notices))  # as many rows as the notices have words
    equal = (F.col("a") == F.col("t1")) & (F.col("b") == F.col("t2")) & (F.col("t3").isNull() | (F.col("c") == F.col("t3")))
    votes = runs.join(grams, (runs["gram"] == grams["gram"]) & equal).select(
        "doc_id", "text_hash", "template", "label", "base", "grams", "place", "at", (F.col("at") - F.col("place")).alias("diagonal")
    )
    key = ["doc_id", "text_hash", "template", "label", "base", "grams"]
    # Equal rows vote for the same places, hence the set; it has no more members than the notice has words.
    diagonals = votes.groupBy(*key, "diagonal").agg(
        F.size(F.collect_set("place")).alias("votes"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    along = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    apart = F.col("base") | (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(along) > DRIFT)
    found = (
        diagonals.withColumn("starts", apart.cast("int"))
        .withColumn("group", F.sum("starts").over(along))
        .groupBy(*key, "group")
        .agg(F.least(F.sum("votes"), F.first("grams")).alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("share", F.col("votes") / F.col("grams"))
        .where((F.col("share") >= FOUND_SHARE) & (F.col("last") - F.col("first") < F.col("grams") + 4 * DRIFT))
    )
    in_order = Window.partitionBy("doc_id", "text_hash").orderBy("first", "last", "template")
    reached = F.max(F.when(~F.col("base"), F.col("last"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = ~F.col("base") & F.coalesce(F.col("first") > reached, F.lit(True))
    passage = Window.partitionBy("doc_id", "text_hash", "passage")
    weight = F.struct("votes", "share")
    found = (
        found.withColumn("begins", begins.cast("int"))
        .withColumn("passage", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("best", F.max(F.when(~F.col("base"), weight)).over(passage))
        .where(F.col("base") | (weight == F.col("best")))
    )
    span = F.struct("first", "last", "label", "base", "share")
    return found.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def scan_licenses(
    documents: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """One row per document row: n_words, the phrases found and the labels of phrases and notices.

    A document without words has 0 words, no places and empty labels. Rows with a
    repeated doc_id are told apart by their texts.
    """
    found = find_notices(documents, phrases, notices).select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), "spans")
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(text_words(F.col("text"))).cast("long").alias("n_words"))
    base = F.filter("spans", lambda s: s["base"])
    labels = lambda spans: F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ","), F.lit(""))
    starts = F.transform(base, lambda s: s["first"])
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.size(base), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


def run_scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
