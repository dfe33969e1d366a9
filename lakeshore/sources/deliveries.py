"""Reading deliveries whose columns changed over time as one table.

A source adds, drops and retypes columns while its delivered files stay as they
are. Each delivery is a folder of Parquet files, ``<folder>/<name>=<number>``.
Deliveries of equal schema are read by one scan, so there are as many scans as
there were schemas, and filters and column pruning reach each of them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.session import prepare
from lakeshore.sources.tables import subfolders

#: Deliveries whose schemas are looked up at the same time.
LOOKUPS = 16


def delivered_schemas(spark: SparkSession, folder: str) -> dict[int, T.StructType]:
    """The schema of each delivery below ``folder``, by number; only file footers are read."""
    numbers = {int(name.split("=")[1]): name for name in subfolders(spark, folder) if "=" in name}

    def schema(number: int) -> T.StructType:
        return spark.read.parquet(f"{folder}/{numbers[number]}").schema

    with ThreadPoolExecutor(LOOKUPS) as pool:
        return dict(zip(sorted(numbers), pool.map(schema, sorted(numbers))))


def merged_schema(schemas: dict[int, T.StructType], declared: T.StructType) -> T.StructType:
    """The declared columns with their types, then all others as first delivered."""
    fields = {f.name: f for f in declared.fields}
    for number in sorted(schemas):
        for f in schemas[number].fields:
            fields.setdefault(f.name, f)
    return T.StructType(list(fields.values()))


def read_deliveries(spark: SparkSession, folder: str, declared: T.StructType) -> DataFrame:
    """All rows of all deliveries, repeats included, in the columns of :func:`merged_schema`.

    A column that a delivery lacks is NULL in its rows. A retyped value is turned back
    into the column's type; one that doesn't fit fails the read instead of being lost.
    """
    prepare(spark)
    schemas = delivered_schemas(spark, folder)
    merged = merged_schema(schemas, declared)
    names = {int(name.split("=")[1]): name for name in subfolders(spark, folder) if "=" in name}
    alike: dict[str, list[int]] = {}
    for number, schema in schemas.items():
        alike.setdefault(schema.simpleString(), []).append(number)

    def column(field: T.StructField, held: T.StructType) -> Column:
        if field.name not in held.names:
            return F.lit(None).cast(field.dataType).alias(field.name)
        value = F.col(f"`{field.name}`")
        if held[field.name].dataType == field.dataType:
            return value
        back = value.try_cast(field.dataType)
        lost = value.isNotNull() & back.isNull()
        message = F.concat(F.lit(f"{field.name} holds a value that is no {field.dataType.simpleString()}: "),
                           value.cast("string"))
        return F.when(lost, F.raise_error(message).cast(field.dataType)).otherwise(back).alias(field.name)

    parts = [spark.read.schema(schemas[group[0]]).parquet(*[f"{folder}/{names[n]}" for n in group])
             .select(*[column(f, schemas[group[0]]) for f in merged.fields]) for group in alike.values()]
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], merged)


def schema_changes(spark: SparkSession, folder: str, declared: T.StructType) -> DataFrame:
    """What differs from the declared columns: one row per column and difference.

    ``change`` is ``added``, ``missing`` or ``retyped``, ``data_type`` the delivered
    type (NULL if missing), and ``first_delivery`` the first delivery that differs so.
    """
    first: dict[tuple[str, str, str | None], int] = {}
    for number, held in delivered_schemas(spark, folder).items():
        types = {f.name: f.dataType.simpleString() for f in held.fields}
        wanted = {f.name: f.dataType.simpleString() for f in declared.fields}
        for name in [*wanted, *[n for n in types if n not in wanted]]:
            if types.get(name) != wanted.get(name):
                change = "missing" if name not in types else "retyped" if name in wanted else "added"
                first.setdefault((name, change, types.get(name)), number)
    return spark.createDataFrame([(*found, number) for found, number in first.items()],
                                 "column_name string, change string, data_type string, first_delivery bigint")
