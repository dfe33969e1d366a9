"""Table I/O on plain Parquet and the session catalog.

Silver and gold tables are Parquet folders registered as external tables in
one database per layer. Replacing a table writes a new folder and then moves
the catalog entry to it (``ALTER TABLE ... SET LOCATION``): the previous
version stays readable until the move, so a reader never sees a half-written
table and a job may read the table it replaces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import fresh_dir, prepare

SUCCESS = "_SUCCESS"
#: Stored tables are written and read again many times over, so they are packed more tightly than by default.
COMPRESSION = "zstd"
#: Table property of every catalog entry that this library may move or remove.
REGISTERED = "lakeshore.registered"


class ForeignTable(RuntimeError):
    """A table of the wanted name exists that this library did not register."""


def qualify_path(spark: SparkSession, path: str) -> str:
    """The full location of a path, with its file system's scheme."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString()


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (none if it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def is_registered(spark: SparkSession, name: str) -> bool:
    return spark.sql(f"SHOW TBLPROPERTIES {name} ('{REGISTERED}')").first()["value"] == "true"


def drop_registered(spark: SparkSession, name: str) -> None:
    """Remove a catalog entry this library made; its files stay. Other tables are refused."""
    if not is_registered(spark, name):
        raise ForeignTable(f"{name} exists and was not registered by this library")
    spark.sql(f"DROP {'VIEW' if spark.catalog.getTable(name).tableType == 'VIEW' else 'TABLE'} {name}")


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Expose a query as a view of the catalog, in place of one this library made before."""
    prepare(spark)
    if spark.catalog.tableExists(name) and not is_registered(spark, name):
        raise ForeignTable(f"{name} exists and was not registered by this library")
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{REGISTERED}' = 'true') AS {query}")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode).option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


#: Version folders that this process wrote.
_written: set[str] = set()


def track_version(path: str) -> None:
    """Remember a new folder that this process wrote, so that it may be removed later."""
    _written.add(path)


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table version to a new folder, which :func:`remove_version` may remove later."""
    write_parquet(df, path, mode="errorifexists", partition_by=partition_by)
    track_version(path)


def remove_part(spark: SparkSession, version: str, part: str) -> bool:
    """Remove one partition folder of a version, if this process wrote the version."""
    if version not in _written:
        return False
    fs, p = _hadoop_path(spark, f"{version}/{part}")
    return bool(fs.delete(p, True))


def remove_version(spark: SparkSession, path: str) -> bool:
    """Remove a version folder and its changes, if this process wrote it; others stay."""
    if path not in _written:
        return False
    for folder in (path, f"{path}.changes"):
        fs, p = _hadoop_path(spark, folder)
        fs.delete(p, True)
    _written.discard(path)
    return True


def stage(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    Used to materialize a result once (cutting lineage) and for jobs that
    publish a table as part of their work.
    """
    path = fresh_dir(spark, purpose)
    write_parquet(df, path)
    return spark.read.parquet(path)


def load_table(spark: SparkSession, df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` with ``df`` and report the rows written.

    The count is collected by an observation during the write, so the data
    is read once.
    """
    from pyspark.sql import Observation

    obs = Observation(f"load-{uuid.uuid4().hex[:8]}")
    write_parquet(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


def ensure_database(spark: SparkSession, layer: str, location: str | None = None) -> None:
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`{clause}")


def register_external(spark: SparkSession, name: str, path: str,
                      partition_by: list[str] | None = None) -> None:
    """Expose a Parquet folder as a table without copying it.

    For a partitioned folder the partitions are discovered and the listing is
    refreshed, so files that arrived since the last call are visible.
    """
    prepare(spark)
    if spark.catalog.tableExists(name):
        if not is_registered(spark, name):
            raise ForeignTable(f"{name} exists and was not registered by this library")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        df = spark.read.parquet(path)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{parts} LOCATION '{path}' "
                  f"TBLPROPERTIES ('{REGISTERED}' = 'true')")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)


def read_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """Scan a table of a layer by name."""
    return spark.table(f"`{layer}`.`{name}`")


def table_location(spark: SparkSession, qualified: str) -> str | None:
    if not spark.catalog.tableExists(qualified):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where(
        F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def rebuild_table(spark: SparkSession, df: DataFrame, name: str, layer: str | None,
                  root: str) -> str:
    """Replace table ``layer.name`` with ``df``.

    The result is written to a new folder under ``root/layer/name`` and the
    catalog entry is then pointed at it. The layer name is trimmed and
    defaults to ``silver``. Returns the new folder.
    """
    layer = (layer or "silver").strip()
    ensure_database(spark, layer, f"{root.rstrip('/')}/{layer}")
    path = f"{root.rstrip('/')}/{layer}/{name}/v-{uuid.uuid4().hex[:12]}"
    write_parquet(df, path)
    register_external(spark, f"`{layer}`.`{name}`", path)
    return path


def list_tables(spark: SparkSession, layer: str) -> DataFrame:
    """Tables of one layer (database)."""
    return spark.sql(f"SHOW TABLES IN `{layer}`")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Data files below a folder, with size and modification time."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").load(path)
            .select("path", "length", "modificationTime"))
