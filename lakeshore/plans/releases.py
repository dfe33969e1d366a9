"""Releases of the gold tables.

Surrogate keys are numbered anew on every run, so a fact table fits only the
dimensions of its own run. A release holds all three tables of one run. Readers ask
for the current release and get three tables that belong together; they switch
to a new one only when it is complete, in one step.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans.gold import fact_orders
from lakeshore.plans.inventory import new_warehouse
from lakeshore.plans.refresh import GOLD, Warehouse, run_steps, together, warehouse_star
from lakeshore.sources.keyed import complete_versions
from lakeshore.sources.tables import remove_version, subfolders, write_version

KEPT = 2
POINTER = "_release"


class Releases:
    """The stored releases of a warehouse, below ``<root>/releases/<table>/v<run>-<write time>``."""

    def __init__(self, wh: Warehouse):
        self.wh, self.spark, self.root = wh, wh.spark, f"{wh.root}/releases"

    def stored(self) -> dict[int, str]:
        """Complete releases by run: the newest folder name that all three tables have."""
        names = [{v.rsplit("/", 1)[1] for v in complete_versions(self.spark, f"{self.root}/{t}")} for t in GOLD]
        return {int(name[1:].split("-")[0]): name for name in sorted(set.intersection(*names))}

    def current(self) -> int | None:
        """The run whose release readers get."""
        return self.wh.read("gold", POINTER).first()["run"] if self.wh.exists("gold", POINTER) else None

    def tables(self, run: int | None = None) -> dict[str, DataFrame]:
        """The three tables of one release, the current one by default."""
        name = self.stored()[self.current() if run is None else run]
        return {t: self.spark.read.parquet(f"{self.root}/{t}/{name}") for t in GOLD}

    def switch(self, run: int) -> None:
        """Make a stored release the current one, for example the previous one after a mistake."""
        if run not in self.stored():
            raise LookupError(f"no release of run {run} is stored")
        self.wh.publish("gold", POINTER, self.spark.createDataFrame([(run,)], "run int"), run)

    def publish(self, run: int) -> None:
        """Build the gold tables from silver, store them as the release of ``run`` and switch to it.

        A repeated run replaces its own release. Of the others the newest stay, ``KEPT`` in all.
        """
        star, name = warehouse_star(self.wh, built=False), f"v{run:05d}-{time.time_ns():020d}"

        def write(table: str, df: DataFrame) -> DataFrame:
            write_version(df, f"{self.root}/{table}/{name}")
            return self.spark.read.parquet(f"{self.root}/{table}/{name}")

        dims = together(lambda t: write(t, getattr(star, t)), GOLD[:2])
        write("fact_orders", fact_orders(star.silver["silver_sales_info"], *dims))
        self.switch(run)
        kept = list(self.stored().values())[-KEPT:]
        for table in GOLD:
            for old in set(subfolders(self.spark, f"{self.root}/{table}")) - {*kept, name}:
                remove_version(self.spark, f"{self.root}/{table}/{old}")


def gold_release_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """The releases stored after the schedule's last three runs, with their row counts."""
    wh = new_warehouse(spark, "releases")
    releases, last = Releases(wh), wh.schedule.runs - 1
    for run in range(last - 2, last + 1):
        run_steps(wh, source_dir, run, ["land", "silver"])
        releases.publish(run)
    current, parts = releases.current(), []
    for run in releases.stored():
        parts += [df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(wh.schedule.run_ts_value(run)).alias("run_ts"), F.lit(table).alias("table_name"),
            F.lit(run == current).alias("is_current"), "rows") for table, df in releases.tables(run).items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
