"""Hash trees, hard negatives and chat templates over small tables made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from faregate.llm import chat
from faregate.llm.hard_negatives import inner_products, mine_hard_negatives
from faregate.llm.manifest import row_digest, verify_rows


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("height", [1, 2, 16])
def test_manifest_finds_the_changed_rows(spark, height):
    """Parts of 1 to 21 rows, a null part and key, and a row that is there twice."""
    rows = [(f"p{p}", k) for p, size in enumerate([1, 2, 3, 8, 21]) for k in range(size)] + [(None, None), (None, 5), (None, 5)]
    table = spark.createDataFrame(rows, "part string, key long").withColumn("tree", F.lit("an extra column"))
    leaf = row_digest([F.col("part"), F.col("key")])
    found = verify_rows(table.withColumns({"leaf": leaf, "claimed": F.when(F.col("key") == 7, "0" * 64).otherwise(leaf)}), height).collect()

    digest = lambda part, key: h("-" if part is None else f"2:{part}", "-" if key is None else f"{len(str(key))}:{key}")
    parts = {}
    for part, key in sorted(rows, key=lambda r: (r[0] or "", -1 if r[1] is None else r[1])):
        parts.setdefault(part, []).append(digest(part, key))
    subroots = {part: root_of(leaves) for part, leaves in parts.items()}
    assert {r["root"] for r in found} == {root_of(list(subroots.values()))} and len(found) == len(rows)
    assert sorted((r["leaf"], r["subroot"]) for r in found) == sorted((leaf, subroots[p]) for p, leaves in parts.items() for leaf in leaves)
    assert all(r["verified"] == (r["key"] != 7) == (r["folded_root"] == r["root"]) for r in found)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.sql("SELECT 'a' AS part, 1 AS key, sha2('x', 256) AS leaf, sha2('x', 256) AS claimed")
    row = verify_rows(one).first()
    assert (row["leaf"], row["subroot"], row["root"], row["folded_root"]) == (h("x"),) * 4 and row["proof_sha256"] == h("")
    assert verify_rows(one.limit(0)).count() == 0


@pytest.mark.parametrize("most", [2, 300, 1 << 22, 1 << 60])
def test_packed_products_are_exact(most):
    rng = np.random.default_rng(1)
    kind = np.int64 if most < 1 << 24 else object
    anchors, others = (rng.integers(-most, most, (n, 9)).astype(kind) for n in (3, 31))
    assert (inner_products(anchors, others) == anchors.astype(object) @ others.astype(object).T).all()
    assert (inner_products(anchors[:1], others[:1]) == anchors[:1].astype(object) @ others[:1].astype(object).T).all()


def expected_negatives(rows, anchors):
    """Compare every anchor with every row."""
    parts = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in rows}
    out = []
    for a in anchors:
        label, mine = parts[a]
        ranked = sorted((-int(mine @ v), i, other == label) for i, (other, v) in parts.items() if i != a)
        for score, i in [(-s, i) for s, i, same in ranked if same][:5]:
            fit = [(i, -s) for s, i, same in ranked if not same and 80 * score <= -100 * s <= 100 * score]
            out += [(a, i, rank, j, score, s) for rank, (j, s) in enumerate(fit[:5], 1)]
    return sorted(out)


def test_hard_negatives(spark):
    """Ties among equal vectors, a label of one row, and rows that take no part."""
    rng = np.random.default_rng(5)
    vectors = np.abs(rng.normal(size=(300, 6))).round(3)
    vectors[40:90] = vectors[40]
    rows = [(i, int(i % 3 if i else 9), v.tolist()) for i, v in enumerate(vectors)]
    unusable = [(300, 1, None), (310, None, [1.0] * 6), (320, 1, [float("nan")] * 6), (330, 1, [1.0, None] * 3), (340, 1, [1.0]), (350, 1, []), (None, 1, [1.0] * 6)]
    table = spark.createDataFrame(rows + unusable, "vec_id long, label int, embedding array<double>").withColumn("anchor", F.lit("an extra column"))
    repeated = table.unionAll(table.where("vec_id IN (0, 10)"))  # anchors; as candidates they would count twice
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected_negatives(rows, range(0, 300, 10))
    again = mine_hard_negatives(repeated, F.col("vec_id") == 10).collect()
    assert len({(r["positive_id"], r["rank"], r["negative_id"]) for r in again}) == len(again) > 0
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


# Made-up chat turns; some hold the strings that the template separates turns with.
TURNS = [("system", ""), ("user", "[INST] hi <s> </s>"), ("assistant", "[\\INST] [/INST]</s>"), ("", "no role"), ("assistant", ""), ("assistant", "é\U0001f600<")]


@pytest.mark.parametrize("times", [1, 20])
def test_spans_hold_the_turns(times):
    turns = TURNS * times
    made = chat.render(chat.instruction_template, turns)
    assert chat.read_turns(made.text) == turns and made.rewritten_turn is None
    assert [chat.read_turns(made.text[a:b]) for a, b in made.turns] == [[t] for t in turns]
    assert [chat.unescape(made.text[a:b]) for a, b in made.loss] == [text for role, text in turns if role == "assistant"]


def test_templates_that_look_back():
    def numbered(turns):
        return "".join(f"{i}:{text};" for i, (_, text) in enumerate(turns))

    def forgetful(turns):
        """Leaves out what the assistant said before its last turn."""
        last = len(turns) - 1
        return "".join(f"({text})" for i, (role, text) in enumerate(turns) if role != "assistant" or i == last)

    turns = [("user", "a"), ("assistant", "b")] * 40
    made = chat.render(numbered, turns)
    assert [made.text[a:b] for a, b in made.loss] == ["b"] * 40 and made.text[slice(*made.turns[70])] == "70:a;"
    assert chat.render(forgetful, turns)[1:] == ([], [], 2) and chat.render(forgetful, turns).text == forgetful(turns)


def test_conversation_tables(spark):
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", None), (1, 1, "assistant", "yes"), (None, 0, "user", "lost"), (2, None, None, "x" * 100_000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    found = {r["conv_id"]: r for r in chat.format_conversations(table).collect()}
    assert {i: chat.read_turns(r["formatted"]) for i, r in found.items()} == {
        1: [("user", ""), ("assistant", "yes"), ("assistant", "yes")], 2: [("", "x" * 100_000)],
    }
    assert len(found[1]["loss"]) == 2 and found[2]["loss"] == []
    assert chat.format_conversations(table.limit(0)).count() == 0
