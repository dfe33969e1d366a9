"""Deliveries with added, dropped and retyped columns read as one table."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from lakeshore.sources.deliveries import read_deliveries, schema_changes

DECLARED = T.StructType([T.StructField("id", T.LongType()), T.StructField("due", T.LongType()),
                         T.StructField("count", T.LongType())])


@pytest.fixture()
def folder(spark, tmp_path):
    """Made-up deliveries: as declared, twice with changed columns, and as declared again."""
    new = "count string, id bigint, `ref no.` string"
    for number, rows, schema in [(9, [(1, 20, 3), (1, 20, 3)], "id bigint, due bigint, count bigint"),
                                 (10, [("-4", 2, "a"), (None, None, None)], new), (11, [("9007199254740993", 3, "b")], new),
                                 (12, [(4, None, 5)], "id bigint, due bigint, count bigint")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/in/delivery={number}")
    return f"{tmp_path}/in"


def test_all_rows_come_back_in_declared_types(spark, folder):
    table = read_deliveries(spark, folder, DECLARED)
    assert table.dtypes == [("id", "bigint"), ("due", "bigint"), ("count", "bigint"), ("ref no.", "string")]
    assert sorted(map(tuple, table.collect()), key=str) == sorted([
        (1, 20, 3, None), (1, 20, 3, None), (2, None, -4, "a"), (None, None, None, None),
        (3, None, 9007199254740993, "b"), (4, None, 5, None)], key=str)


def test_changes_name_the_first_delivery(spark, folder):
    assert {tuple(r) for r in schema_changes(spark, folder, DECLARED).collect()} == {
        ("due", "missing", None, 10), ("count", "retyped", "string", 10), ("ref no.", "added", "string", 10)}


def test_a_value_that_does_not_fit_fails(spark, folder):
    spark.createDataFrame([("many", 1)], "count string, id bigint").write.parquet(f"{folder}/delivery=13")
    with pytest.raises(Exception, match="count holds a value that is no bigint: many"):
        read_deliveries(spark, folder, DECLARED).collect()


def test_no_deliveries(spark, tmp_path):
    assert read_deliveries(spark, str(tmp_path), DECLARED).collect() == []
    assert schema_changes(spark, str(tmp_path), DECLARED).collect() == []
