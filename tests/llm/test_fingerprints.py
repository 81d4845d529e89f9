"""Paragraph fingerprints: order, edits and likeness, on small made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from examlens.llm import multiset_hash


def _fingerprints(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return {r.doc_id: r.fingerprint for r in multiset_hash.fingerprints(docs).collect()}


def test_equal_exactly_where_the_paragraphs_are(spark):
    texts = ["a b c\nd", "d\na b c", "a b c\nd\nd", "a b c d", "a b c\nd\n", "", None, "\n", "a b\nc\nd", "é 𝔘\nü " + "x " * 50_000, "a b c\nd"]
    found = _fingerprints(spark, texts)
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            same = sorted((a or "").split("\n")) == sorted((b or "").split("\n"))
            assert (found[i] == found[j]) == same, (a, b)


def test_sum_of_parts_is_the_whole(spark):
    parts = ["one two three four", "two\nthree", "x"]
    found = _fingerprints(spark, [*parts, "\n".join(parts)])
    whole = [(sum(lanes) + 2**31) % 2**32 - 2**31 for lanes in zip(*(found[i] for i in range(3)))]
    assert found[3] == whole


def test_edits_equal_whole_fingerprints(spark):
    random.seed(4)
    rows = []
    for i in range(60):
        text = "".join(random.choice("ab é\n") for _ in range(random.randrange(40)))
        rows.append((i if i % 9 else None, text, random.randrange(len(text) + 1), "".join(random.choice("ab\n") for _ in range(5))))
    rows += [(100, None, None, None), (101, "a\nb", None, None), (102, "a\nb", 3, None), (103, "a\nb", 0, "a\nb")] + [rows[1]] * 2
    edits = spark.createDataFrame(rows, "doc_id int, text string, kept int, added string").withColumn("part", F.lit("x"))
    found = multiset_hash.fingerprint_edits(edits).collect()
    assert len(found) == len(rows)

    texts = [((r[1] or ""), (r[1] or "")[:r[2]] + (r[3] or "")) for r in rows]
    whole = _fingerprints(spark, [t for pair in texts for t in pair])
    expected = [(rows[i][0], whole[2 * i], whole[2 * i + 1]) for i in range(len(rows))]
    assert sorted(map(repr, expected)) == sorted(repr((r.doc_id, r.fingerprint, r.edited_fingerprint)) for r in found)
    assert multiset_hash.fingerprint_edits(edits.limit(0)).count() == 0


def test_likeness_estimates_common_runs(spark):
    random.seed(5)
    words = [f"w{random.randrange(10**6)}" for _ in range(900)]
    texts = [" ".join(words[:600]), " ".join(words[200:800]), " ".join(words[600:]), " ".join(words[:600]), " ".join(words[:550])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = multiset_hash.fingerprints(docs)
    first = found.where("doc_id = 0").select(F.col("fingerprint").alias("first"))
    near = {r.doc_id: r.near for r in found.join(F.broadcast(first)).select(
        "doc_id", multiset_hash.likeness("first", "fingerprint").alias("near")).collect()}
    assert near[0] == near[3] == 1.0
    assert near[1] == pytest.approx(400 / 600, abs=0.2)
    assert near[2] < 0.3 and near[4] > 0.85


def test_plan_stays_in_the_jvm(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id int, text string")
    plan = multiset_hash.fingerprints(docs)._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))
