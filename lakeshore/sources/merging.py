"""Merging the small files of many deliveries into few files per extraction date.

Deliveries land in a folder of their own, one file or more per date and
delivery. Merging moves them into a registered table with one partition per
extraction date. A date that receives rows is written anew elsewhere, and the
table's partition is pointed at the new folder once that is complete. Readers
so never see a half-merged date, and dates without new rows aren't touched.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.schemas import BRONZE_SCHEMAS
from lakeshore.session import prepare
from lakeshore.sources.landing import PARTITIONS, land_changes, stamp_extraction_date
from lakeshore.sources.tables import (REGISTERED, list_files, remove_part, remove_version, subfolders,
                                      track_version, write_version)

DATE = PARTITIONS[0]
#: Dates above twice this size get several files of about this size.
FILE_BYTES = 128 << 20


def land_apart(changes: DataFrame, root: str) -> str:
    """Land deliveries in a new folder below ``root``, to be merged later; returns the folder."""
    path = f"{root}/landed-{uuid.uuid4().hex[:12]}"
    land_changes(changes, path)
    track_version(path)
    return path


def files_by_date(spark: SparkSession, landed: str) -> DataFrame:
    """Number and total size of the files that each extraction date has in a landed folder."""
    day = F.regexp_extract("path", f"/{DATE}=([^/]+)/", 1).try_cast("date").alias(DATE)
    return list_files(spark, landed).groupBy(day).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def table_files(table: DataFrame) -> DataFrame:
    """Rows, files and bytes that a merged table reads for each extraction date."""
    files = table.groupBy(DATE, F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.first("_metadata.file_size").alias("bytes"))
    return files.groupBy(DATE).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"),
                                   F.sum("bytes").alias("bytes"))


def create_merged(spark: SparkSession, name: str, table: str, root: str) -> None:
    """Register an empty merged table for the changes of ``table``, unless it exists."""
    prepare(spark)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in BRONZE_SCHEMAS[table].fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, {DATE} date) USING parquet PARTITIONED BY ({DATE}) "
              f"LOCATION '{root}/table' TBLPROPERTIES ('{REGISTERED}' = 'true')")


def merge_landed(spark: SparkSession, name: str, table: str, landed: str, root: str) -> None:
    """Move the deliveries in the folder ``landed`` into the merged table ``name``.

    A delivery that the table already holds for a date is replaced, so landing and
    merging it again leaves one copy. If the merge fails, the table is as before or
    has some dates merged, and merging the same folder again completes it. Files
    that are no longer read are removed if this process wrote them; others stay.
    Every change needs an extraction time: without one, a ValueError is raised first.
    """
    dates = {date.fromisoformat(f.split("=", 1)[1]) for f in subfolders(spark, landed) if f.startswith(f"{DATE}=")}
    if not dates:
        remove_version(spark, landed)
        return
    fresh = stamp_extraction_date(spark.read.schema(BRONZE_SCHEMAS[table]).parquet(landed))
    held = spark.table(name).where(F.col(DATE).isin(*dates))
    kept = held.join(fresh.select(*PARTITIONS).distinct(), PARTITIONS, "left_anti")
    old = held.select(DATE, F.regexp_extract("_metadata.file_path", r"/(merged-[0-9a-f]+)/", 1).alias("version"))
    replaced = old.distinct().collect()  # one row per date

    sizes = files_by_date(spark, landed).unionByName(table_files(held).select(DATE, "files", "bytes"))
    total = sizes.groupBy(DATE).agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
    parts = F.greatest(F.lit(1), F.when(F.col("bytes") > 2 * FILE_BYTES, F.least("files", F.ceil(
        F.col("bytes") / FILE_BYTES))).otherwise(1))
    rows = kept.unionByName(fresh).join(F.broadcast(total.select(DATE, parts.alias("_parts"))), DATE)
    spread = rows.withColumn("_part", F.pmod(F.xxhash64(*BRONZE_SCHEMAS[table].names), "_parts"))
    version = f"{root}/merged-{uuid.uuid4().hex[:12]}"
    write_version(spread.repartition(DATE, "_part").drop("_part", "_parts"), version, [DATE])

    known = {r["partition"].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    places = {str(d): (f"PARTITION ({DATE} = DATE'{d}')", f"LOCATION '{version}/{DATE}={d}'") for d in dates}
    for day in known & places.keys():
        spark.sql(f"ALTER TABLE {name} {places[day][0]} SET {places[day][1]}")
    if added := [" ".join(places[day]) for day in sorted(places.keys() - known)]:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(added)}")
    spark.catalog.refreshTable(name)
    for row in replaced:
        remove_part(spark, f"{root}/{row['version']}", f"{DATE}={row[DATE]}")
    remove_version(spark, landed)
