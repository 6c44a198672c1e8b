"""The silver and warehouse tables as queries over a folder of raw tables.

Each function takes ``(spark, folder)`` where ``folder`` holds the raw shop
tables and the landed feed replies, and returns the lazy table.  The SQL
constants beside them state the same tables for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.catalog import OOS
from shoplake.plans.reference_sql import FCT_OOS_SQL, SILVER_OOS_SQL, silver_sql, typed_sql
from shoplake.plans.warehouse import Snapshot


def _silver(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return Snapshot(spark, folder).silver(table)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return Snapshot(spark, folder).table(name)


def silver_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients without exact copies or rows lacking fullname; fullname edge spaces trimmed."""
    return _silver(spark, folder, "shop_clients")


def silver_store_types(spark: SparkSession, folder: str) -> DataFrame:
    """Store types without exact copies or rows lacking type; type edge spaces trimmed."""
    return _silver(spark, folder, "store_types")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products without exact copies or rows lacking product_name; name edge spaces trimmed."""
    return _silver(spark, folder, "products")


def silver_aisles(spark: SparkSession, folder: str) -> DataFrame:
    """Aisles without exact copies or rows lacking aisle; aisle edge spaces trimmed."""
    return _silver(spark, folder, "aisles")


def silver_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Departments without exact copies or rows lacking department; label edge spaces trimmed."""
    return _silver(spark, folder, "departments")


def silver_location_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Location areas without exact copies or rows lacking area; area edge spaces trimmed."""
    return _silver(spark, folder, "location_areas")


def silver_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Stores without exact copies; nothing else is filtered or changed."""
    return _silver(spark, folder, "stores")


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines without exact copies and without lines lacking a product id."""
    return _silver(spark, folder, "shop_orders")


def silver_oos(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct out-of-stock records of the accepted feed replies, per run date."""
    return _silver(spark, folder, OOS)


def dim_aisles(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_aisles")


def dim_clients(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_clients")


def dim_departments(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_departments")


def dim_location_areas(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_location_areas")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_products")


def dim_store_types(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_store_types")


def dim_stores(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "dim_stores")


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with ids and quantity as int and order_date as date."""
    return _table(spark, folder, "fct_orders")


def fct_oos(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-stock fact of the feed's newest run date, typed."""
    return _table(spark, folder, "fct_oos")


# Reference SQL of each table over the raw tables.
SILVER_CLIENTS_SQL = silver_sql("shop_clients")
SILVER_STORE_TYPES_SQL = silver_sql("store_types")
SILVER_PRODUCTS_SQL = silver_sql("products")
SILVER_AISLES_SQL = silver_sql("aisles")
SILVER_DEPARTMENTS_SQL = silver_sql("departments")
SILVER_LOCATION_AREAS_SQL = silver_sql("location_areas")
SILVER_STORES_SQL = silver_sql("stores")
SILVER_ORDERS_SQL = silver_sql("shop_orders")
SILVER_OOS_RECORDS_SQL = SILVER_OOS_SQL
DIM_AISLES_SQL = typed_sql("dim_aisles")
DIM_CLIENTS_SQL = typed_sql("dim_clients")
DIM_DEPARTMENTS_SQL = typed_sql("dim_departments")
DIM_LOCATION_AREAS_SQL = typed_sql("dim_location_areas")
DIM_PRODUCTS_SQL = typed_sql("dim_products")
DIM_STORE_TYPES_SQL = typed_sql("dim_store_types")
DIM_STORES_SQL = typed_sql("dim_stores")
FCT_ORDERS_SQL = typed_sql("fct_orders")
FCT_OOS_NEWEST_SQL = FCT_OOS_SQL
