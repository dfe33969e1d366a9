"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import datetime as dt
import math

from lakeshore.plans import analytics as A
from lakeshore.plans.reference_sql import reference_sql

from helpers import duck_rows


def _exact(sql_body: str, source_dir: str):
    sql = reference_sql("fact_orders").replace("SELECT * FROM fact_orders", sql_body)
    return duck_rows(sql, source_dir)


def test_distinct_customers_within_five_percent(spark, sf_mid):
    got = {r.month: (r.lines, r.approx_customers)
           for r in A.approx_distinct_customers_by_month(spark, sf_mid).collect()}
    _, exact = _exact("SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, count(*), "
                      "count(DISTINCT customer_key) FROM fact_orders WHERE order_date IS NOT NULL "
                      "AND customer_key IS NOT NULL GROUP BY 1", sf_mid)
    assert len(got) == len(exact)
    for (month, lines, customers) in exact:
        g_lines, approx = got[dt.date.fromisoformat(month)]
        assert g_lines == int(lines)
        assert abs(approx - int(customers)) <= 0.05 * int(customers)


def test_quantiles_within_one_percent_of_rank(spark, sf_mid):
    _, exact = _exact(
        "SELECT c.customer_country, f.order_id, sum(f.total_amount) AS total FROM fact_orders f "
        "LEFT JOIN dim_customers c ON f.customer_key = c.customer_key "
        "WHERE f.order_id IS NOT NULL GROUP BY 1, 2 HAVING sum(f.total_amount) IS NOT NULL",
        sf_mid)
    totals: dict[str, list[int]] = {}
    for country, _, total in exact:
        totals.setdefault(country, []).append(int(total))
    got = A.order_amount_quantiles_by_country(spark, sf_mid).collect()
    assert len(got) == len(totals)
    for r in got:
        vals = sorted(totals["<NULL>" if r.customer_country is None else r.customer_country])
        assert r.orders == len(vals)
        slack = max(1, math.floor(0.01 * len(vals)))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_hitters(spark, sf_mid):
    _, exact = _exact("SELECT product_key, count(*) FROM fact_orders "
                      "WHERE product_key IS NOT NULL GROUP BY 1", sf_mid)
    counts = {int(k): int(n) for k, n in exact}
    total = sum(counts.values())
    got = {r.product_key: r.approx_lines for r in A.frequent_products_approx(spark, sf_mid).collect()}
    assert {k for k, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.005 * total for k in got)
    assert all(abs(v - counts[k]) <= 0.001 * total for k, v in got.items())
