"""Edge cases of the scalar rules and the small relational operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.functions import cleanse as C
from lakeshore.operators import relational as R

from helpers import spark_rows


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("o")).first().o


@pytest.mark.parametrize("amount,qty,price,exp_amount,exp_price", [
    (50, 2, 25, 50, 25.0), (None, 2, 25, 50, 25.0), (-50, 2, 25, 50, 25.0),
    (49, 2, 25, 50, 25.0), (51, 2, None, 51, 25.5), (50, 2, -25, 50, 25.0),
    (60, 2, -25, 50, 30.0), (-50, 2, -25, 50, -25.0), (50, 2, 0, 0, 25.0),
    (50, 0, None, 50, None), (50, None, 25, 50, 25.0), (None, 2, None, None, None),
])
def test_amount_and_price_repair(spark, amount, qty, price, exp_amount, exp_price):
    df = spark.createDataFrame([(amount, qty, price)], "a long, q long, p long")
    row = df.select(C.repair_amount("a", "q", "p").alias("amt"),
                    C.repair_unit_price("a", "q", "p").alias("price")).first()
    assert (row.amt, row.price) == (exp_amount, exp_price)


def test_code_rules(spark):
    dec = lambda c: C.decode(c, C.MARITAL_STATUS)
    assert [_one(spark, dec, v, "string") for v in [" m", "S", "Married", "", None]] == [
        "Married", "Single", "n/a", "n/a", "n/a"]
    gen = lambda c: C.map_synonyms(c, C.GENDER_SYNONYMS)
    assert [_one(spark, gen, v, "string") for v in [" FEMALE", "m", "x", None]] == [
        "Female", "Male", "n/a", "n/a"]
    cty = lambda c: C.standardize(c, C.COUNTRY_ALIASES)
    assert [_one(spark, cty, v, "string") for v in [" USA ", "DE", "de", " ", None]] == [
        "United States", "Germany", "de", "n/a", "n/a"]
    nas = lambda c: C.strip_prefix(c, "NAS")
    assert [_one(spark, nas, v, "string") for v in ["NASCU1", "NASNAS1", "nasCU1"]] == [
        "CU1", "NAS1", "nasCU1"]
    assert _one(spark, C.remove_separator, "CU-00-1", "string") == "CU001"
    assert _one(spark, C.category_id, "AB-CD-EF-12", "string") == "AB_CD"
    assert _one(spark, C.product_number, "AB-CD-EF-12", "string") == "EF-12"
    assert _one(spark, C.product_number, "AB", "string") == ""


def test_dates_and_ids(spark):
    got = [_one(spark, C.int_to_date, v, "long")
           for v in [20240229, 0, -1, 5489, None, 20230229, 20241340, 202401050]]
    assert got == [dt.date(2024, 2, 29)] + [None] * 7
    got = [_one(spark, C.text_date, v, "string")
           for v in ["2024-01-05", "2024-01-05 00:00:00", "2024-01-05T10:00", "2024/01/05",
                     "05-01-2024", " 2024-01-05", "2024-02-30", "", None]]
    assert got == [dt.date(2024, 1, 5)] * 3 + [None] * 6
    got = [_one(spark, C.parse_decimal_id, v, "string")
           for v in ["007", " 12 ", "TMP1", "12.0", "", "99999999999999999999"]]
    assert got == [7, 12, None, None, None, None]
    today = F.lit(dt.date(2024, 4, 1))
    keep = lambda c: C.null_if_not_before(c, today)
    got = [_one(spark, keep, v, "date")
           for v in [dt.date(2024, 3, 31), dt.date(1800, 1, 1), dt.date(2024, 4, 1),
                     dt.date(2024, 4, 2)]]
    assert got == [dt.date(2024, 3, 31), dt.date(1800, 1, 1), None, None]


def test_full_name_and_ages(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None)], "f string, l string")
    assert [r.n for r in df.select(C.full_name("f", "l").alias("n")).collect()] == ["A B", None]
    ages = spark.createDataFrame([(dt.date(2000, 4, 1),), (dt.date(2000, 4, 2),),
                                  (dt.date(2000, 2, 29),)], "b date")
    got = [r.a for r in ages.select(C.whole_years_between("b", F.lit(dt.date(2024, 4, 1)))
                                    .alias("a")).collect()]
    assert got == [24, 23, 24]


def test_relational_operators(spark):
    t = spark.createDataFrame([("a", 1, "x"), (None, 2, "y"), ("", 3, "z")],
                              "k string, v long, w string")
    assert R.require_key(t, "k").count() == 2
    assert R.require_key(t, "k", reject_empty=True).count() == 1
    assert R.project(t, {"w": "label", "k": "key"}).columns == ["label", "key"]
    batch = spark.createDataFrame([(None, 20, "Y"), ("b", 4, "n")], "k string, v long, w string")
    merged = R.upsert(t, batch, ["k"])
    assert spark_rows(merged) == spark_rows(spark.createDataFrame(
        [("a", 1, "x"), ("", 3, "z"), (None, 20, "Y"), ("b", 4, "n")],
        "k string, v long, w string"))
    limit = spark.createDataFrame([(2,)], "m long")
    assert R.filter_by_scalar(t, limit, "v").count() == 1
    dim = spark.createDataFrame([("a", 10), ("a", 11)], "nk string, sk long")
    assert R.lookup_keys(t, [(dim, "k", "nk", "sk")]).count() == 4
    assert R.preview(t, ["k"], F.col("v") > 1, n=1, order_by=["v"]).first().k is None
    empty = spark.createDataFrame([], "_extracted_at timestamp")
    mark = spark.range(1).select(R.high_water_mark(empty).alias("m")).first().m
    assert mark.year == 1900
