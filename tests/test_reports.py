"""Warehouse reports against their SQL statement."""

import pytest

from shoplake.plans import reports as R
from tests.conftest import assert_same, duck_over

CASES = {
    "daily_quantity_by_department": R.DAILY_QUANTITY_BY_DEPARTMENT_SQL,
    "quantity_by_store_type_and_area": R.QUANTITY_BY_STORE_TYPE_AND_AREA_SQL,
    "top_products_per_department": R.TOP_PRODUCTS_PER_DEPARTMENT_SQL,
    "client_order_summary": R.CLIENT_ORDER_SUMMARY_SQL,
    "store_daily_orders": R.STORE_DAILY_ORDERS_SQL,
    "oos_days_per_product": R.OOS_DAYS_PER_PRODUCT_SQL,
    "orders_during_oos": R.ORDERS_DURING_OOS_SQL,
    "aisle_quantity_share": R.AISLE_QUANTITY_SHARE_SQL,
    "store_type_daily_share": R.STORE_TYPE_DAILY_SHARE_SQL,
    "order_size_distribution": R.ORDER_SIZE_DISTRIBUTION_SQL,
    "monthly_active_clients": R.MONTHLY_ACTIVE_CLIENTS_SQL,
    "referentially_closed_orders": R.REFERENTIALLY_CLOSED_ORDERS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf001, name):
    assert_same(getattr(R, name)(spark, sf001), duck_over(sf001), CASES[name])


@pytest.mark.parametrize("name", ["top_products_per_department", "aisle_quantity_share", "orders_during_oos"])
def test_report_matches_sql_on_odd_data(spark, odd, name):
    assert_same(getattr(R, name)(spark, odd), duck_over(odd), CASES[name])


def test_top_products_ranks_are_dense(spark, sf001):
    rows = R.top_products_per_department(spark, sf001).collect()
    by_dept = {}
    for r in rows:
        by_dept.setdefault(r.department_id, []).append(r.rank)
    for ranks in by_dept.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 10


def test_shares_add_up(spark, sf001):
    total = sum(r.share for r in R.aisle_quantity_share(spark, sf001).collect())
    assert abs(total - 1.0) < 1e-9
