"""Levels of the columns that order shards."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeshore.llm.sharding import curve_index, levels, with_curve


def test_strings_are_compared_whole(spark):
    """A beginning that all values share changes no level; levels follow the order and share the rows."""
    rows = spark.range(2000).select(
        F.format_string("%03d", F.when(F.col("id") < 700, 50).otherwise(F.col("id") % 100)).alias("name"))
    plain = {r["name"]: r._levels[0] for r in levels(rows, ["name"], 4).distinct().collect()}
    longer = rows.select(F.concat(F.lit("https://example.org/"), "name").alias("name"))
    assert {r["name"][-3:]: r._levels[0] for r in levels(longer, ["name"], 4).distinct().collect()} == plain
    in_order = [plain[k] for k in sorted(plain)]
    assert in_order == sorted(in_order) and len(set(in_order)) >= 10 and set(in_order) <= set(range(16))


def test_missing_values_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, None), ("", 1), ("b", 2), ("b", None)], "name string, size long")
    found = {tuple(r[:2]): list(r._levels) for r in levels(rows, ["name", "size"], 2).collect()}
    assert found[None, None] == [0, 0] and found["b", None][1] == 0 and found["b", 2][0] > found["", 1][0]
    nulls = rows.where("name is null")
    assert [list(r._levels) for r in levels(nulls, ["name", "size"], 2).collect()] == [[0, 0]]
    assert levels(rows.limit(0), ["name", "size"], 2).collect() == []


def test_grid_places_cells_as_the_curve_does(spark):
    for axes, bits in ((1, 4), (2, 3), (3, 4), (5, 4)):
        points = [[(i * (axis + 3) + axis) % (1 << bits) for axis in range(axes)] for i in range(60)]
        cells = spark.createDataFrame([(p,) for p in points], "_levels array<int>")
        placed = with_curve(cells.withColumn("want", curve_index(F.col("_levels"), axes, bits)), axes, bits)
        assert placed.count() == 60 and placed.where("_curve <> want").isEmpty()
