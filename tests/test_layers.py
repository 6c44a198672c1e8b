"""Silver and warehouse tables against their SQL statement, on clean-ish and odd data."""

import pytest

from shoplake.plans import layers as L
from tests.conftest import assert_same, duck_over

CASES = {
    "silver_clients": L.SILVER_CLIENTS_SQL,
    "silver_store_types": L.SILVER_STORE_TYPES_SQL,
    "silver_products": L.SILVER_PRODUCTS_SQL,
    "silver_aisles": L.SILVER_AISLES_SQL,
    "silver_departments": L.SILVER_DEPARTMENTS_SQL,
    "silver_location_areas": L.SILVER_LOCATION_AREAS_SQL,
    "silver_stores": L.SILVER_STORES_SQL,
    "silver_orders": L.SILVER_ORDERS_SQL,
    "silver_oos": L.SILVER_OOS_RECORDS_SQL,
    "dim_aisles": L.DIM_AISLES_SQL,
    "dim_clients": L.DIM_CLIENTS_SQL,
    "dim_departments": L.DIM_DEPARTMENTS_SQL,
    "dim_location_areas": L.DIM_LOCATION_AREAS_SQL,
    "dim_products": L.DIM_PRODUCTS_SQL,
    "dim_store_types": L.DIM_STORE_TYPES_SQL,
    "dim_stores": L.DIM_STORES_SQL,
    "fct_orders": L.FCT_ORDERS_SQL,
    "fct_oos": L.FCT_OOS_NEWEST_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_table_matches_sql_on_odd_data(spark, odd, name):
    assert_same(getattr(L, name)(spark, odd), duck_over(odd), CASES[name])


@pytest.mark.parametrize("name", ["silver_orders", "silver_clients", "fct_orders", "silver_oos", "dim_products"])
def test_table_matches_sql_at_scale(spark, sf001, name):
    assert_same(getattr(L, name)(spark, sf001), duck_over(sf001), CASES[name])


def test_columns_and_types(spark, small):
    assert L.fct_orders(spark, small).dtypes == [
        ("order_id", "int"), ("product_id", "int"), ("client_id", "int"),
        ("store_id", "int"), ("quantity", "int"), ("order_date", "date"),
    ]
    assert L.silver_oos(spark, small).dtypes == [
        ("run_date", "date"), ("product_id", "bigint"), ("date", "string"), ("note", "string"),
    ]
    assert L.fct_oos(spark, small).dtypes == [("product_id", "int"), ("date", "date"), ("note", "string")]
    assert L.dim_clients(spark, small).dtypes == [("id", "int"), ("fullname", "string"), ("location_area_id", "int")]
