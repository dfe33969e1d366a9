"""Withdrawn deliveries leave no trace in the landed folders and in silver."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeshore.plans import inventory as I
from lakeshore.plans.silver import OUTPUT_COLUMNS, SPECS, build_silver
from lakeshore.sources.bronze import read_bronze


def test_silver_is_as_if_the_deliveries_had_never_come(spark, sf_mid, monkeypatch):
    made = []
    monkeypatch.setattr(I, "new_warehouse", lambda *a, f=I.new_warehouse: made.append(f(*a)) or made[-1])
    found = sorted(map(tuple, I.faulty_syncs_withdrawal(spark, sf_mid).collect()), key=repr)
    want, first, last = [], *I.FAULTY_SYNCS
    for name, spec in SPECS.items():
        rows, columns = read_bronze(spark, sf_mid, spec.source), [c for c in OUTPUT_COLUMNS[name] if c != "dwh_create_date"]
        left = rows.where(~F.col("_sync_id").between(first, last))
        assert made[0].bronze(spec.source).count() == left.count()
        old, new = ({tuple(r[k] for k in spec.keys): r for r in build_silver(x, spec).select(*columns).collect()} for x in (rows, left))
        for key in old.keys() | new.keys():
            if old.get(key) != new.get(key):
                change = "added" if key not in old else "removed" if key not in new else "changed"
                want.append((name, None if key[0] is None else str(key[0]), key[1] if len(key) > 1 else None, change))
    assert found and found == sorted(want, key=repr)
    versions = made[0].silver_versions()
    I.withdraw_syncs(made[0], first, last, 90)
    assert made[0].silver_versions() == versions
