"""Tables with a key, stored as a full copy and the changes since.

A load writes only the rows that it adds, changes or removes, however large the
table is, and no file that was written before is touched::

    <table>/v<time>-.../                     the newest full copy
    <table>/v<time>-....changes/load=<n>/    what load ``n`` changed

The rows of a load say in ``_change`` what happened to their key: ``added``, ``changed``,
``removed``, or ``stamped`` where only the load's own stamp is new. Readers go
through a view of the catalog that holds the newest row of each key. Reads of the
full copy keep its column and row-group pruning; only the changes are grouped.

A folder counts once it has its ``_SUCCESS`` marker, and a view names the loads it
shows, so a load becomes visible as a whole. A repeated load works on the table
as it was before that load, and so writes the same rows again.

A large table is stored in buckets of its keys, full copy and changes alike. Equal keys
then lie in the same bucket, and changes meet the table without shuffling it. The
number of buckets stands in the folder's name, ``v<time>-...-buckets<n>``.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.sources.tables import (COMPRESSION, REGISTERED, ensure_database, list_files, path_exists,
                                      remove_version, subfolders, track_version, write_parquet)

CHANGE = "_change"
#: Database of the catalog entries through which Spark knows the buckets of stored folders.
BUCKETED = "lakeshore_buckets"


def key_match(left: str, right: str, keys: Sequence[str]) -> str:
    """SQL condition: all keys are equal, NULL equal to NULL."""
    return " AND ".join(f"{left}.`{k}` <=> {right}.`{k}`" for k in keys)


def complete_keys(keys: Sequence[str]) -> str:
    """SQL condition: no key is NULL. Such rows can be matched by plain equality, which uses buckets."""
    return " AND ".join(f"`{k}` IS NOT NULL" for k in keys)


def write_buckets(df: DataFrame, path: str, keys: Sequence[str], buckets: int) -> None:
    """Write ``df`` to a folder, in buckets of its keys.

    Rows that were last shuffled by the keys, into as many partitions, give one file a bucket.
    """
    ensure_database(df.sparkSession, BUCKETED)
    entry = f"{BUCKETED}.written_{uuid.uuid4().hex}"
    (df.write.mode("overwrite").format("parquet").option("compression", COMPRESSION)
     .bucketBy(buckets, *keys).option("path", path).saveAsTable(entry))
    df.sparkSession.sql(f"DROP TABLE {entry}")  # its files stay


@dataclass(frozen=True)
class KeyedTable:
    """One version of a keyed table: its full copy and the loads written since."""

    spark: SparkSession
    full: str
    keys: tuple[str, ...]
    loads: tuple[int, ...] = ()

    @classmethod
    def newest(cls, spark: SparkSession, folder: str, keys: Sequence[str]) -> "KeyedTable | None":
        """The table as committed below ``folder``, or None if it has no full copy yet."""
        full = (complete_versions(spark, folder) or [None])[-1]
        if full is None:
            return None
        loads = (name.removeprefix("load=") for name in subfolders(spark, f"{full}.changes")
                 if path_exists(spark, f"{full}.changes/{name}/_SUCCESS"))
        return cls(spark, full, tuple(keys), tuple(sorted(map(int, loads))))

    def before(self, load: int) -> "KeyedTable":
        """The table as it was before a load (as far as its full copy reaches back)."""
        return KeyedTable(self.spark, self.full, self.keys, tuple(n for n in self.loads if n < load))

    @classmethod
    def create(cls, df: DataFrame, full: str, keys: Sequence[str], buckets: int = 0) -> "KeyedTable":
        """Write a full copy to a new folder, in ``buckets`` if given."""
        if buckets:
            path = f"{full}-buckets{buckets}"
            write_buckets(df, path, keys, buckets)
            track_version(path)
            if not list_files(df.sparkSession, path).isEmpty():
                return cls(df.sparkSession, path, tuple(keys))
            remove_version(df.sparkSession, path)  # without rows there is no file to tell the columns
        write_parquet(df, full, mode="errorifexists")
        track_version(full)
        return cls(df.sparkSession, full, tuple(keys))

    @property
    def buckets(self) -> int:
        """The number of buckets that the table is stored in, 0 for none."""
        found = re.search(r"-buckets(\d+)$", self.full)
        return int(found[1]) if found else 0

    def _entry(self, kind: str) -> str:
        return f"{BUCKETED}.{kind}_{hashlib.sha256(self.full.encode()).hexdigest()[:32]}"

    def _source(self, kind: str) -> str:
        """What a query reads the ``full`` copy or the ``changes`` from."""
        path = self.full if kind == "full" else f"{self.full}.changes"
        if not self.buckets:
            return f"parquet.`{path}`"
        name = self._entry(kind)
        if not self.spark.catalog.tableExists(name):
            ensure_database(self.spark, BUCKETED)
            held = self.spark.read.parquet(self.full).schema.fields
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in held)
            columns += f", {CHANGE} string, load int" if kind == "changes" else ""
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet "
                           f"{'PARTITIONED BY (load) ' if kind == 'changes' else ''}"
                           f"CLUSTERED BY ({', '.join(f'`{k}`' for k in self.keys)}) INTO {self.buckets} BUCKETS "
                           f"LOCATION '{path}' TBLPROPERTIES ('{REGISTERED}' = 'true')")
        if kind == "changes":
            for load in self.loads:
                self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (load = {load}) "
                               f"LOCATION '{path}/load={load}'")
            self.spark.catalog.refreshTable(name)
        return name

    def forget(self) -> None:
        """Remove the catalog entries of a table whose files are gone."""
        for kind in ("full", "changes") if self.buckets else ():
            self.spark.sql(f"DROP TABLE IF EXISTS {self._entry(kind)}")

    def sql(self, whole: bool | None = None) -> str:
        """The query that reads this version, or its rows with or without a ``whole`` key, that is without NULL."""
        full, complete = self._source("full"), complete_keys(self.keys)
        part = {None: "TRUE", True: complete, False: f"NOT ({complete})"}
        if not self.loads:
            return f"SELECT * FROM {full}" + ("" if whole is None else f" WHERE {part[whole]}")
        columns = self.spark.read.parquet(self.full).columns
        keys, kept = ", ".join(f"`{k}`" for k in self.keys), ", ".join(f"t.`{c}`" for c in columns)
        same = key_match("t", "c", self.keys)
        halves = [whole] if whole is not None else [True, False] if self.buckets else [None]
        unchanged = [f"SELECT {'/*+ SHUFFLE_HASH(c) */ ' if half and self.buckets else ''}{kept} "
                     f"FROM (SELECT * FROM {full} WHERE {part[half]}) t "
                     f"LEFT ANTI JOIN (SELECT * FROM changes WHERE {part[half]}) c "
                     f"ON {same.replace('<=>', '=') if half else same}" for half in halves]
        newest = ", ".join(f"`{c}`" if c in self.keys else f"newest.`{c}`" for c in columns)
        return (f"WITH changes AS (SELECT {keys}, max_by(struct(*), load) AS newest "
                f"FROM {self._source('changes')} WHERE load IN ({', '.join(map(str, self.loads))}) GROUP BY {keys}) "
                f"{' UNION ALL '.join(unchanged)} UNION ALL "
                f"SELECT {newest} FROM changes WHERE newest.{CHANGE} <> 'removed' AND {part[whole]}")

    def read(self) -> DataFrame:
        return self.spark.sql(self.sql())

    def matching(self, batch: DataFrame) -> DataFrame:
        """The table's rows whose keys are in ``batch``; a table in buckets isn't shuffled for it."""
        complete, same = F.expr(complete_keys(self.keys)), key_match("t", "b", self.keys)
        keys = batch.select(*self.keys)
        whole = self.spark.sql(self.sql(True)).alias("t").join(
            keys.where(complete).hint("shuffle_hash").alias("b"), F.expr(same.replace("<=>", "=")), "left_semi")
        return whole.unionByName(self.spark.sql(self.sql(False)).alias("t").join(
            keys.where(~complete).alias("b"), F.expr(same), "left_semi"))

    def write(self, changes: DataFrame, load: int) -> "KeyedTable":
        """Store what a load changed (the table's columns and ``_change``); returns the new version."""
        columns = self.spark.read.parquet(self.full).columns
        changes, path = changes.select(*columns, CHANGE), f"{self.full}.changes/load={load}"
        if self.buckets:
            write_buckets(changes.repartition(self.buckets, *self.keys), path, self.keys, self.buckets)
        else:
            write_parquet(changes, path)
        return KeyedTable(self.spark, self.full, self.keys, tuple(sorted({*self.loads, load})))

    def changes(self, load: int) -> DataFrame:
        """The rows that a load wrote, with ``_change``."""
        return self.spark.read.parquet(f"{self.full}.changes/load={load}")

    def load_counts(self, load: int) -> dict[str, int]:
        """Rows that a load wrote, by what happened to their key."""
        rows = self.changes(load).groupBy(CHANGE).count().collect()
        return {r[CHANGE]: r["count"] for r in rows}

    def version(self) -> str:
        """A name for this version; it differs whenever the table's rows may."""
        return f"{self.full}+{self.loads[-1]}" if self.loads else self.full


def complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """The complete version folders below a table's folder, oldest first."""
    return [f"{folder}/{v}" for v in subfolders(spark, folder) if v.startswith("v") and not v.endswith(".changes")
            and path_exists(spark, f"{folder}/{v}/_SUCCESS")]


def with_changes(table: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``table`` after ``changes``, without storing either."""
    kept = table.alias("t").join(changes.alias("c"), F.expr(key_match("t", "c", keys)), "left_anti")
    return kept.unionByName(changes.where(F.col(CHANGE) != "removed").select(*table.columns))
