"""Stored tables take little room."""

from __future__ import annotations

from lakeshore.sources.keyed import KeyedTable
from lakeshore.sources.tables import list_files, write_version


def test_stored_tables_are_packed_tightly(spark, scratch):
    rows = spark.range(10)
    write_version(rows, f"{scratch}/whole")
    table = KeyedTable.create(rows, f"{scratch}/keyed", ["id"], 2)
    for folder in (f"{scratch}/whole", table.full):
        paths = [f.path for f in list_files(spark, folder).collect()]
        assert paths and all(".zstd." in p for p in paths)
