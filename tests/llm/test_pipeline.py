"""The corpus pipeline over a small table made up for the test, with odd rows and columns named like those it computes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

WORDS = {"en": "the of and to house water under morning", "de": "der die und das haus wasser unter morgen"}


def test_all_stages(spark, tmp_path):
    import corpus_pipeline

    rng = np.random.default_rng(1)
    text = lambda lang, n: " ".join(rng.choice(WORDS[lang].split(), n))
    rows = [(i, text(lang, 40 + i), lang, f"s{i % 3}") for i, lang in enumerate(["en", "de"] * 60)]
    # A made-up key; a copy, a short, an empty and a null text; and nulls elsewhere.
    rows += [(200, rows[0][1] + " password=Zk39fLq81xWv0Tn5", "en", "s0"), (201, rows[1][1], "de", None), (202, "the house", None, "s1"), (203, "", None, None), (204, None, "en", "s1"), (205, "1 2 3", "en", "s2")]
    clashing = {name: F.lit(f"own {name}") for name in ("size", "source_size", "target", "copies", "copy", "row", "kept", "col", "component_id", "group")}
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    table = table.withColumn("n_chars", F.length("text").cast("long")).withColumns(clashing)
    table.write.parquet(f"{tmp_path}/documents.parquet")

    docs, kept = table, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == table.columns and docs.where("size <> 'own size' OR copy <> 'own copy'").isEmpty()
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    assert kept[0] == set(range(120)) | {200, 201, 202}
    assert len({0, 200} & kept[1]) == len({1, 201} & kept[1]) == 1 and kept[1] == kept[2]
    assert docs.where("text LIKE '%Zk39%'").isEmpty()
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == kept[3]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == pieces.count()


def test_stages_hand_few_texts_at_once_to_python(spark):
    """A smaller limit of the session's own stays."""
    import corpus_pipeline

    seen = []
    stage = corpus_pipeline.in_small_batches(lambda spark, docs, sf_dir: seen.append(spark.conf.get(corpus_pipeline.ARROW_ROWS)) or docs)
    before = spark.conf.get(corpus_pipeline.ARROW_ROWS)
    try:
        for rows in ("10000", "0", "50"):
            spark.conf.set(corpus_pipeline.ARROW_ROWS, rows)
            stage(spark, spark.range(1), "")
    finally:
        spark.conf.set(corpus_pipeline.ARROW_ROWS, before)
    assert seen == ["1000", "1000", "50"]
