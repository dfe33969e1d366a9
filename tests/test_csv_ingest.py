"""CSV extract loading: names, NULLs, spaces, quoting and coarse types."""

from __future__ import annotations

import pytest

from lakeshore.sources.csv_ingest import (ColumnNameCollision, load_manifest,
                                          normalize_column_names)

# Made-up extract rows for the test: padded headers, quoted commas, quotes and a
# line break, an all-empty column, integers, decimals, dates and spaced values.
EXTRACT = (
    ' Order Id ,AMOUNT,Note,Created At,Empty,Code\n'
    '1,2.5,"a, b",2024-01-01 00:00:00.000000,,007\n'
    '2,3,"say ""hi""",2024-01-02 00:00:00.000000,,12\n'
    '3,,"two\nlines",,, 5\n'
    '9223372036854775807,1e3, spaced ,2024-01-03 00:00:00.000000,,x\n'
)


def test_manifest_load_types_and_counts(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text(EXTRACT)
    report = load_manifest(spark, {"orders": str(path)}, str(tmp_path / "raw"), "csv_test",
                           multi_line={"orders"})
    got = {r.column_name: (r.data_type, r.rows, r.null_count) for r in report.collect()}
    assert got == {
        "order_id": ("bigint", 4, 0),
        "amount": ("double", 4, 1),
        "note": ("string", 4, 0),
        "created_at": ("string", 4, 1),
        "empty": ("string", 4, 4),
        "code": ("string", 4, 0),
    }
    table = spark.table("csv_test.orders").orderBy("order_id").collect()
    assert table[0].note == "a, b" and table[1].note == 'say "hi"'
    assert table[2].note == "two\nlines" and table[3].note == " spaced "
    assert table[2].code == " 5"


def test_name_collision_is_rejected(spark):
    df = spark.createDataFrame([(1, 2)], ["Order Id", " order id"])
    with pytest.raises(ColumnNameCollision):
        normalize_column_names(df)
