"""Landing captured change rows in bronze, and exposing bronze as tables.

Each bronze table is a Parquet folder partitioned by the UTC extraction date
and the delivering sync. A landing writes with dynamic partition overwrite:
the partitions of the syncs being landed are replaced and every other file is
left untouched, so landing a sync twice leaves one copy and a landing that
failed half-way is repaired by landing it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.schemas import BRONZE_SCHEMAS
from lakeshore.session import prepare
from lakeshore.sources.tables import (COMPRESSION, REGISTERED, drop_registered, ensure_database,
                                      list_files, qualify_path, table_location, write_parquet)


PARTITIONS = ["extracted_date", "_sync_id"]


def stamp_extraction_date(changes: DataFrame) -> DataFrame:
    return changes.withColumn("extracted_date", F.to_date(F.col("_extracted_at")))


def land_changes(changes: DataFrame, path: str) -> None:
    """Land change rows of one or more syncs in the bronze folder at ``path``."""
    prepare(changes.sparkSession)
    (stamp_extraction_date(changes).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
     .partitionBy(*PARTITIONS).parquet(path))


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, parts: DataFrame) -> None:
    """Let ``rows`` be all that the given partitions (``PARTITIONS``) of a landed folder hold.

    ``rows`` must not be read from the folder itself. Partitions left without a row
    keep an empty file, and all others of the folder aren't touched.
    """
    land_changes(rows, path)
    held = stamp_extraction_date(rows).select(*PARTITIONS).distinct()
    for part in parts.join(held, PARTITIONS, "left_anti").collect():  # one row per date and delivery
        write_parquet(rows.limit(0).drop(*PARTITIONS), f"{path}/" + "/".join(f"{c}={part[c]}" for c in PARTITIONS))


def landed_schema(table: str) -> T.StructType:
    """Columns of a landed bronze table: data columns, then the partition columns."""
    data = [f for f in BRONZE_SCHEMAS[table].fields if f.name not in PARTITIONS]
    return T.StructType(data + [T.StructField("extracted_date", T.DateType()),
                                T.StructField("_sync_id", T.LongType())])


def register_bronze(spark: SparkSession, table: str, path: str, layer: str = "bronze",
                    layer_location: str | None = None, streamed: bool = False) -> str:
    """Register a landed folder as an external table and refresh its partitions.

    Nothing is copied. Call again after new syncs land so their partitions
    become visible. A folder written by a streaming file sink (``streamed``) is
    registered without a partition list, so reads go through the sink's commit
    log and see only committed files. Returns the qualified table name.
    """
    ensure_database(spark, layer, layer_location)
    name = f"`{layer}`.`{table}`"
    if spark.catalog.tableExists(f"{layer}.{table}") and \
            table_location(spark, name).rstrip("/") != qualify_path(spark, path):
        # Partitions remember their own folders, so a moved table is registered afresh.
        drop_registered(spark, name)
    if streamed:
        if not spark.catalog.tableExists(f"{layer}.{table}"):
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}' "
                      f"TBLPROPERTIES ('{REGISTERED}' = 'true')")
        spark.catalog.refreshTable(name)
        return name
    if not spark.catalog.tableExists(f"{layer}.{table}"):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                         for f in landed_schema(table).fields)
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet "
                  f"PARTITIONED BY ({', '.join(PARTITIONS)}) LOCATION '{path}' "
                  f"TBLPROPERTIES ('{REGISTERED}' = 'true')")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return name


def read_landed(spark: SparkSession, qualified: str, table: str) -> DataFrame:
    """A registered bronze table with the columns and types of its declared schema."""
    return spark.table(qualified).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMAS[table].fields])


def landing_summary(df: DataFrame, table: str) -> DataFrame:
    """Rows and operations per extraction date of a landed table."""
    return (df.groupBy("extracted_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_op") == "I").alias("inserts"),
                 F.count_if(F.col("_op") == "U").alias("updates"),
                 F.count_if(F.col("_op") == "D").alias("deletes"))
            .select(F.lit(table).alias("table_name"), "extracted_date", "rows", "inserts",
                    "updates", "deletes"))


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Files landed below a bronze folder (or the whole landing area)."""
    return list_files(spark, path)
