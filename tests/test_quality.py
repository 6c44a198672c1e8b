"""Key audits and data-quality reports against their SQL statement."""

import pytest
from shoplake.plans import quality as Q
from shoplake.plans.reference_sql import typed_sql
from tests.conftest import assert_same, duck_over, rows_of

CASES = {
    "primary_key_violations": Q.PRIMARY_KEY_VIOLATIONS_SQL,
    "foreign_key_orphans": Q.FOREIGN_KEY_ORPHANS_SQL,
    "duplicate_key_variants": Q.DUPLICATE_KEY_VARIANTS_SQL,
    "int_cast_values": Q.INT_CAST_VALUES_SQL,
    "date_cast_values": Q.DATE_CAST_VALUES_SQL,
    "cast_failure_counts": Q.CAST_FAILURE_COUNTS_SQL,
    "label_trim_effects": Q.LABEL_TRIM_EFFECTS_SQL,
    "exact_duplicate_counts": Q.EXACT_DUPLICATE_COUNTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_quality_matches_sql(spark, sf001, name):
    assert_same(getattr(Q, name)(spark, sf001), duck_over(sf001), CASES[name])


@pytest.mark.parametrize("name", ["primary_key_violations", "foreign_key_orphans", "cast_failure_counts"])
def test_quality_matches_sql_on_odd_data(spark, odd, name):
    assert_same(getattr(Q, name)(spark, odd), duck_over(odd), CASES[name])


def test_estimates_within_five_percent(spark, sf001):
    from shoplake.plans.warehouse import Snapshot
    from pyspark.sql import functions as F

    s = Snapshot(spark, sf001)
    est = {(r.table_name, r.column_name): (r.n_rows, r.approx_distinct) for r in Q.approx_key_cardinality(spark, sf001).collect()}
    for (table, column), (n_rows, approx) in est.items():
        t = s.table(table)
        exact = t.agg(F.count_distinct(column)).first()[0]
        assert n_rows == t.count()
        assert abs(approx - exact) <= 0.05 * exact + 1e-9, (table, column, approx, exact)


def test_quantiles_are_close_in_rank(spark, sf001):
    import math

    from shoplake.plans.reports import with_product_attributes
    from shoplake.plans.warehouse import Snapshot
    from pyspark.sql import functions as F

    s = Snapshot(spark, sf001)
    lines = with_product_attributes(s.table("fct_orders").where(F.col("quantity").isNotNull()), s.table("dim_products"), ["department_id"])
    groups = {}
    for r in lines.select("department_id", "quantity").collect():
        groups.setdefault(r.department_id, []).append(r.quantity)
    for r in Q.approx_quantity_quantiles(spark, sf001).collect():
        values = sorted(groups[r.department_id])
        n = len(values)
        assert r.n_lines == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_null_profile_counts_add_up(spark, small):
    rows = rows_of(Q.column_null_profile(spark, small))
    assert len(rows) == 24
    for (table, column, n, n_null, n_blank, n_padded) in rows:
        assert n_null + n_blank + n_padded <= n


def test_client_estimates_are_close_in_every_group(spark, sf001):
    estimates = Q.approx_distinct_clients_per_store_month(spark, sf001).collect()
    exact = duck_over(sf001).execute(
        f"""SELECT store_id, CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT client_id)
        FROM ({typed_sql("fct_orders")}) WHERE store_id IS NOT NULL AND client_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY 1, 2"""
    ).fetchall()
    exact = {(store, month): n for store, month, n in exact}
    assert len(estimates) == len(exact)
    for r in estimates:
        assert abs(r.approx_clients - exact[r.store_id, r.month]) <= 0.05 * exact[r.store_id, r.month]


def test_foreign_keys_read_the_order_lines_once(spark, sf001):
    plan = Q.foreign_key_orphans(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("+- == Initial Plan ==")[0].count("shop_orders.parquet") == 1
