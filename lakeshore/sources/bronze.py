"""Read bronze change tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.schemas import BRONZE_SCHEMAS
from lakeshore.session import prepare


def bronze_path(source_dir: str, table: str) -> str:
    """Location of a bronze table under a source folder (one Parquet dataset each)."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_bronze(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Scan one bronze change table with its declared schema.

    The schema is explicit so that a new file can never change column types,
    and so the same reader serves file streams, which need a schema up front.
    """
    prepare(spark)
    return spark.read.schema(BRONZE_SCHEMAS[table]).parquet(bronze_path(source_dir, table))


def read_all_bronze(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: read_bronze(spark, source_dir, t) for t in BRONZE_SCHEMAS}
