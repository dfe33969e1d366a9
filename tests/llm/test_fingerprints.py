"""Fingerprints: equality in any order, changes without rereading, and likeness."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakeshore.llm.fingerprints import fingerprint, likeness, replaced


def _prints(spark, texts):
    rows = spark.createDataFrame([*enumerate(texts)], "id int, text string")
    return [bytes(r.p) for r in rows.select("id", fingerprint(F.col("text")).alias("p")).orderBy("id").collect()]


def test_equal_for_the_same_paragraphs_in_any_order(spark):
    long = "x" * 3_000_000
    same = [("a\nb\nb", "b\na\nb"), (None, ""), ("é\n\n💥", "\n💥\né"), (f"{long}\nend", f"end\n{long}")]
    for one, other in same:
        assert len(set(_prints(spark, [one, other]))) == 1
    assert len(set(_prints(spark, ["a\nb", "a\nb\nb", "ab", "a b", "", "\n", "a"]))) == 7
    assert _prints(spark, []) == []


def test_changes_by_paragraph_equal_a_new_fingerprint(spark):
    rows = [("one\ntwo\nthree", "two\nthree", "2\n3", "one\n2\n3"), ("a\nb", "b", "b\nb", "b\na\nb"), (None, "", "new", "new")]
    work = spark.createDataFrame(rows, "text string, old string, new string, after string")
    changed = replaced(fingerprint(F.col("text")), F.col("old"), F.col("new"))
    assert all(r.same for r in work.select((changed == fingerprint(F.col("after"))).alias("same")).collect())


def test_likeness_follows_the_shared_text(spark):
    rng = random.Random(4)

    def text(words):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))

    rows = []
    for shared in (0, 250, 500, 750, 1000):
        common = text(shared)
        rows += [(shared / 1000, f"{common}\n{text(1000 - shared)}", f"{text(1000 - shared)}\n{common}")] * 3
    work = spark.createDataFrame(rows, "shared double, a string, b string").select(
        "shared", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("found"))
    for r in work.collect():
        assert abs(r.found - r.shared) < 0.2 and (r.found == 1) == (r.shared == 1)
