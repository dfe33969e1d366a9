"""Jobs without reference SQL, recomputed in plain Python over the given tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from lakeshore.plans import export, history, inventory, stable_keys
from lakeshore.plans.gold import star_from_source
from lakeshore.plans.schedule import DEFAULT_SCHEDULE
from lakeshore.plans.silver import SPECS, silver_from_source
from lakeshore.schemas import BRONZE_TABLES
from lakeshore.sources.bronze import read_bronze

from brute_history import brute_snapshot


@pytest.fixture(params=["sf0.001", "odd"])
def source(request, sf_small, odd_dir):
    return odd_dir if request.param == "odd" else sf_small


def test_sales_meet_the_customer_version_of_their_time(spark, sf_small):
    versions = defaultdict(list)
    for v in brute_snapshot(sf_small):
        versions[v["customer_id"]].append(v)
    rows, total = history.sales_customer_at_extraction(spark, sf_small).collect(), Counter()
    assert len(rows) == silver_from_source(spark, sf_small, "silver_sales_info").count()
    current = {r.customer_id: r.customer_country for r in star_from_source(spark, sf_small).dim_customers.collect()}
    amounts = {(r.sales_order_id, r.sales_prd_key): r.sales_amount
               for r in silver_from_source(spark, sf_small, "silver_sales_info").collect()}
    for r in rows:
        at = r._extracted_at.replace(tzinfo=None)
        valid = [v for v in versions[r.sales_cst_id] if v["valid_from"] <= at and (v["valid_to"] is None or at < v["valid_to"])]
        then = valid[0] if valid else dict.fromkeys(("customer_country", "customer_marital_status", "customer_gender", "valid_from"))
        assert len(valid) < 2 and r.customer_country == then["customer_country"] and r.customer_gender == then["customer_gender"]
        assert (r.valid_from and r.valid_from.replace(tzinfo=None)) == then["valid_from"]
        amount = amounts[r.sales_order_id, r.sales_prd_key]
        total[then["customer_country"], current.get(r.sales_cst_id)] += amount or 0
    found = history.revenue_by_country_at_sale_time(spark, sf_small).collect()
    assert {(r.country_then, r.current_country): r.revenue or 0 for r in found} == dict(total)


def test_catalog_lists_every_table_with_its_rows(spark, sf_small):
    star = star_from_source(spark, sf_small)
    want = {("bronze", t): read_bronze(spark, sf_small, t).count() for t in BRONZE_TABLES}
    want |= {("silver", n): star.silver[n].count() for n in SPECS}
    want |= {("gold", n): getattr(star, n).count() for n in ("dim_customers", "dim_products", "fact_orders")}
    want["gold", "dim_customers_snapshot"] = len(brute_snapshot(sf_small))
    assert {(r.layer, r.table_name): r.rows for r in inventory.catalog_inventory(spark, sf_small).collect()} == want


def test_keys_given_run_by_run_equal_those_of_one_pass(spark, sf_small):
    given = {(r.table_name, r.id): r for r in stable_keys.persistent_dimension_keys(spark, sf_small).collect()}
    for table in ("dim_customers", "dim_products"):
        own = sorted((r.first_run_ts, r.id, r.stable_key) for r in given.values() if r.table_name == table)
        assert [k for _, _, k in own] == list(range(1, len(own) + 1))
        assert set(getattr(star_from_source(spark, sf_small), table).select(f"{table[4:-1]}_id").toPandas().iloc[:, 0].dropna()) \
            <= {i for _, i, _ in own}
    schema = "table_name string, id bigint, stable_key bigint, first_run_ts timestamp"
    first = [r for r in given.values() if r.first_run_ts == min(r.first_run_ts for r in given.values())]
    stored = spark.createDataFrame(first, schema)
    later = min((r.first_run_ts for r in given.values() if r not in first))
    ids = spark.createDataFrame([(r.table_name, r.id) for r in given.values() if r.first_run_ts <= later], "table_name string, id bigint")
    added = stable_keys.new_keys(stored, ids, later)
    assert sorted(map(tuple, added.collect())) == sorted(tuple(r) for r in given.values() if r.first_run_ts == later)
    assert stable_keys.new_keys(stored.union(added), ids, DEFAULT_SCHEDULE.run_ts_value(9)).isEmpty()


def test_exported_lines_hide_rare_people(spark, sf_mid):
    star = star_from_source(spark, sf_mid)
    people = {r.customer_key: (r.customer_country, r.customer_gender, r.customer_marital_status,
                               r.customer_birth_date and r.customer_birth_date.year // 10 * 10) for r in star.dim_customers.collect()}
    shared = Counter(people.values())
    products = {r.product_key: (r.product_number, r.product_category_name) for r in star.dim_products.collect()}
    want = Counter()
    for r in star.fact_orders.collect():
        seen = people.get(r.customer_key)
        seen = seen if seen and shared[seen] >= 10 else (None,) * 4
        want[(*seen, *products.get(r.product_key, (None, None)), r.order_date, r.order_qty, r.total_amount)] += 1
    rows = export.anonymous_order_lines(spark, sf_mid, "made up for this test").collect()
    assert Counter(tuple(r)[1:] for r in rows) == want
    tokens = Counter(r.customer_token for r in rows)
    assert sorted(tokens.values()) == sorted(Counter(r.customer_key for r in star.fact_orders.collect()).values())
