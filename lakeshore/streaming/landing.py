"""Continuous landing of change rows in bronze.

Each micro-batch is appended to the table's bronze folder through Spark's
file sink, partitioned like batch landings by extraction date and sync. The
sink's commit log and the query checkpoint make every row land exactly once
across stops and restarts; readers that go through the folder path only see
committed files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lakeshore.schemas import BRONZE_TABLES
from lakeshore.sources.landing import PARTITIONS, landing_summary, register_bronze, \
    stamp_extraction_date
from lakeshore.streaming.sources import source_stream


def start_landing(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Start appending a change stream to the bronze folder at ``path``."""
    writer = (stamp_extraction_date(stream).writeStream.format("parquet")
              .partitionBy(*PARTITIONS).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start(path)


def land_streams(spark: SparkSession, source_dir: str, root: str, bronze_db: str,
                 tables: list[str] = BRONZE_TABLES) -> dict[str, str]:
    """Land every source table as a stream until caught up; returns the bronze folders."""
    paths = {}
    queries = []
    for t in tables:
        paths[t] = f"{root}/bronze/{t}"
        queries.append(start_landing(source_stream(spark, source_dir, t), paths[t],
                                     f"{root}/_checkpoints/bronze/{t}"))
    for q in queries:
        q.awaitTermination()
    for t, path in paths.items():
        register_bronze(spark, t, path, bronze_db, f"{root}/bronze", streamed=True)
    return paths


def stream_bronze_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream every change row into bronze; rows and operations per table and
    extraction date, read back through the committed files."""
    from lakeshore.plans.inventory import new_warehouse

    wh = new_warehouse(spark, "stream-landing")
    paths = land_streams(spark, source_dir, wh.root, wh.layers["bronze"])
    parts = [landing_summary(spark.table(wh.qualified("bronze", t)), t) for t in paths]
    return reduce(lambda a, b: a.unionByName(b), parts)
