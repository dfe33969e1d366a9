"""Load headed CSV extracts into tables.

Column names are normalized (trimmed, lower-cased, spaces to ``_``) and a
collision is rejected. Every field is read as text, and only empty fields
become NULL; types are then inferred in one aggregation pass over all
columns and coarsened to three: ``bigint`` when every non-empty field is a
64-bit integer literal, ``double`` when every one is a decimal number, else
``string`` (dates and timestamps stay text; an all-empty column is text).
Each load drops and recreates its target table and reports the rows written.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import prepare
from lakeshore.sources.tables import ensure_database, load_table

INTEGER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


class ColumnNameCollision(ValueError):
    """Two source columns normalize to the same name."""


def normalize_name(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, norm in zip(df.columns, names):
        if norm in seen:
            raise ColumnNameCollision(f"{seen[norm]!r} and {raw!r} both become {norm!r}")
        seen[norm] = raw
    return df.toDF(*names)


def ingest_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV extract with every field as text; empty fields are NULL.

    Set ``multi_line`` for extracts with line breaks inside quoted fields; such a
    file is read by one task, while others are split.
    """
    prepare(spark)
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("multiLine", multi_line).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def infer_coarse_types(df: DataFrame) -> dict[str, str]:
    """``bigint``, ``double`` or ``string`` per text column, from one pass."""
    aggs = []
    for c in df.columns:
        v = F.col(c)
        aggs += [F.count(v).alias(f"{c}__n"),
                 F.count_if(v.rlike(INTEGER) & v.try_cast("bigint").isNotNull()).alias(f"{c}__i"),
                 F.count_if(v.rlike(NUMBER)).alias(f"{c}__d")]
    row = df.agg(*aggs).first()
    types = {}
    for c in df.columns:
        n, i, d = row[f"{c}__n"], row[f"{c}__i"], row[f"{c}__d"]
        types[c] = "string" if n == 0 else "bigint" if i == n else "double" if d == n else "string"
    return types


def coarsen_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in df.columns])


def load_extract(spark: SparkSession, path: str, table: str, target_root: str,
                 layer: str, multi_line: bool = False) -> tuple[DataFrame, int]:
    """Load one extract into ``layer.table``, replacing it; returns the table and rows."""
    raw = normalize_column_names(ingest_csv(spark, path, multi_line))
    typed = coarsen_types(raw, infer_coarse_types(raw))
    location = f"{target_root.rstrip('/')}/{table}"
    rows = load_table(spark, typed, location)
    ensure_database(spark, layer, target_root)
    spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{table}`")
    spark.sql(f"CREATE TABLE `{layer}`.`{table}` USING parquet LOCATION '{location}'")
    return spark.table(f"`{layer}`.`{table}`"), rows


def column_report(df: DataFrame, table: str, rows: int) -> DataFrame:
    """``table_name, column_name, data_type, rows, null_count`` for a loaded table."""
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f.name).cast("long").alias("null_count")) for f in df.schema.fields]))
    return nulls.select(stacked.alias("s")).select(
        F.lit(table).alias("table_name"), "s.column_name", "s.data_type",
        F.lit(rows).cast("long").alias("rows"), "s.null_count")


def load_manifest(spark: SparkSession, manifest: Mapping[str, str], target_root: str,
                  layer: str = "raw", multi_line: Collection[str] = ()) -> DataFrame:
    """One load per manifest entry (table name to CSV path); the column report of all.

    ``multi_line`` names the tables whose extracts have line breaks inside fields.
    """
    reports = []
    for table, path in manifest.items():
        loaded, rows = load_extract(spark, path, table, target_root, layer, table in multi_line)
        reports.append(column_report(loaded, table, rows))
    return reduce(lambda a, b: a.unionByName(b), reports)
