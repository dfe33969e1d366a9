"""Tasks that read change tables stay small, whatever the table's size."""

from __future__ import annotations

import pytest

from lakeshore.schemas import BRONZE_SCHEMAS
from lakeshore.sources.bronze import read_bronze

ONE_CORE = "spark.sql.files.minPartitionNum"


@pytest.fixture()
def many_files(spark, tmp_path) -> str:
    """A sales table of 40 small files. Opening a file counts like reading 4 MB."""
    spark.conf.set(ONE_CORE, "1")
    folder = str(tmp_path)
    rows = spark.createDataFrame([(f"SO{i}",) for i in range(40)], "sls_ord_num string")
    for field in BRONZE_SCHEMAS["sales_info"].fields:
        if field.name not in rows.columns:
            rows = rows.selectExpr("*", f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`")
    rows.repartition(40, "sls_ord_num").write.option("maxRecordsPerFile", 1).parquet(f"{folder}/sales_info.parquet")
    yield folder
    spark.conf.unset(ONE_CORE)


def test_a_task_reads_32_mb_at_most(spark, many_files):
    assert read_bronze(spark, many_files, "sales_info").rdd.getNumPartitions() == 5
