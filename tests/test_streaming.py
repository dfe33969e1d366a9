"""Streaming landing and silver loads: exactly once across restarts, late files handled."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeshore.plans.refresh import Warehouse
from lakeshore.schemas import BRONZE_SCHEMAS, BRONZE_TABLES
from lakeshore.sources.bronze import read_bronze
from lakeshore.streaming.landing import stream_bronze_landing


@pytest.fixture(scope="module")
def folders_dir(spark, tmp_path_factory) -> str:
    """Made-up raw tables of twelve rows, each a folder of several files; row ``i`` belongs to customer ``i``."""
    root = tmp_path_factory.mktemp("folders")
    for table in BRONZE_TABLES:
        *data, _op, _lsn, _sync, _at = BRONZE_SCHEMAS[table].fields
        rows = [[str(i) if f.dataType.simpleString() == "string" else 20240100 + i if f.name.endswith("_dt") else i
                 for f in data] + ["I", i, 70001, dt.datetime(2024, 1, 1, i, tzinfo=dt.timezone.utc)]
                for i in range(1, 13)]
        spark.createDataFrame(rows, BRONZE_SCHEMAS[table]).repartition(3).write.parquet(f"{root}/{table}.parquet")
    return str(root)


def test_stream_landing_reads_folders_of_files(spark, folders_dir):
    landed = stream_bronze_landing(spark, folders_dir).collect()
    day = dt.date(2024, 1, 1)
    assert sorted(map(tuple, landed)) == sorted((t, day, 12, 12, 0, 0) for t in BRONZE_TABLES)


def _split_by_sync(spark, source_dir, table, folder, pieces=4, newest_first=False):
    """Write the table as several files, one group of syncs each, into ``folder``."""
    df = read_bronze(spark, source_dir, table)
    syncs = sorted(r[0] for r in df.select("_sync_id").distinct().collect())
    size = max(1, len(syncs) // pieces + 1)
    groups = [syncs[i:i + size] for i in range(0, len(syncs), size)]
    if newest_first:
        groups = groups[::-1]
    paths = []
    for i, g in enumerate(groups):
        path = os.path.join(folder, f"part{i}")
        df.where(F.col("_sync_id").isin(g)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_files(paths, dest):
    """Move each staged file into the watched folder under a name unique to its piece."""
    os.makedirs(dest, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.rename(os.path.join(p, f), os.path.join(dest, f"{os.path.basename(p)}.parquet"))
