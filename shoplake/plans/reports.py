"""Reports over the warehouse: quantities by day, department, store, client, aisle.

Every report reads the order fact and, where it needs an attribute, resolves
it from the dimension with :func:`shoplake.operators.lookup.attach`, which
keeps only unambiguous attributes (one distinct non-NULL value per key) and
never multiplies fact lines.  Aggregations are partial + final, so a hot
store or product is pre-aggregated in each task before the shuffle; distinct
counts go through Spark's two-level distinct rewrite, which spreads a hot
group over the (group, value) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators.lookup import attach
from shoplake.plans.history import history_pairs
from shoplake.plans.reference_sql import FCT_OOS_ALL_DATES_SQL, typed_sql
from shoplake.plans.warehouse import Snapshot

TOP_N = 10
ONLINE_STORE_TYPE = 4


def _sum_quantity() -> F.Column:
    return F.sum("quantity").cast("bigint").alias("total_quantity")


def _n_lines() -> F.Column:
    return F.count(F.lit(1)).alias("n_lines")


def _n_orders() -> F.Column:
    return F.count_distinct("order_id").alias("n_orders")


def with_product_attributes(fct: DataFrame, dim_products: DataFrame, attributes: list[str]) -> DataFrame:
    return attach(fct, "product_id", dim_products, "product_id", attributes)


def quantity_by_day_and_department(fct: DataFrame, dim_products: DataFrame) -> DataFrame:
    per_product = fct.groupBy("order_date", "product_id").agg(_n_lines(), _sum_quantity())
    return (
        with_product_attributes(per_product, dim_products, ["department_id"])
        .groupBy("order_date", "department_id")
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("total_quantity").alias("total_quantity"))
    )


def quantity_by_store_attributes(fct: DataFrame, dim_stores: DataFrame) -> DataFrame:
    per_order = fct.groupBy("store_id", "order_id").agg(_n_lines(), _sum_quantity())
    orders = attach(per_order, "store_id", dim_stores, "store_id", ["store_type_id", "location_area_id"])
    return orders.groupBy("store_type_id", "location_area_id").agg(
        _n_orders(), F.sum("n_lines").alias("n_lines"), F.sum("total_quantity").alias("total_quantity")
    )


def top_products(fct: DataFrame, dim_products: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` products with the largest quantity per department (ties: smaller id first).

    Quantities are summed per (department, product) first, so the window only
    ranks one row per product of a department.
    """
    lines = fct.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    per_product = with_product_attributes(
        lines.groupBy("product_id").agg(_sum_quantity()), dim_products, ["department_id"]
    )
    order = Window.partitionBy("department_id").orderBy(F.col("total_quantity").desc(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("department_id", "product_id", "total_quantity", "rank")


def client_summary(fct: DataFrame) -> DataFrame:
    return (
        fct.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            _n_orders(), _n_lines(), _sum_quantity(),
            F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        )
    )


def store_days(fct: DataFrame) -> DataFrame:
    return fct.groupBy("store_id", "order_date").agg(_n_orders(), _n_lines(), _sum_quantity())


def oos_days(history: DataFrame) -> DataFrame:
    h = history.where(F.col("product_id").isNotNull() & F.col("date").isNotNull())
    return h.groupBy("product_id").agg(
        F.count_distinct("date").alias("n_days"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def orders_on_oos_dates(fct: DataFrame, history: DataFrame) -> DataFrame:
    """Order quantity of (product, day) pairs that the feed reported out of stock.

    Lines are aggregated per (product, day) before the semi join, so the join
    sees one row per pair instead of every order line.
    """
    per_day = (
        fct.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("product_id", "order_date")
        .agg(_n_lines(), _sum_quantity())
    )
    pairs = (
        history.where(F.col("product_id").isNotNull() & F.col("date").isNotNull())
        .select("product_id", F.col("date").alias("order_date"))
        .distinct()
    )
    return per_day.join(pairs, ["product_id", "order_date"], "left_semi")


def aisle_shares(fct: DataFrame, dim_products: DataFrame) -> DataFrame:
    per_product = fct.where(F.col("quantity").isNotNull()).groupBy("product_id").agg(_sum_quantity())
    products = with_product_attributes(per_product, dim_products, ["aisle_id"])
    per_aisle = products.groupBy("aisle_id").agg(F.sum("total_quantity").alias("total_quantity"))
    grand_total = per_aisle.agg(F.sum("total_quantity")).scalar()
    return per_aisle.withColumn("share", F.col("total_quantity") / grand_total)


def store_type_days(fct: DataFrame, dim_stores: DataFrame, online_type: int = ONLINE_STORE_TYPE) -> DataFrame:
    """Each store type's quantity per day and its share of the day; a day has few types, so the window is small."""
    per_store = fct.where(F.col("quantity").isNotNull()).groupBy("order_date", "store_id").agg(_sum_quantity())
    per_type = (
        attach(per_store, "store_id", dim_stores, "store_id", ["store_type_id"])
        .groupBy("order_date", "store_type_id")
        .agg(F.sum("total_quantity").alias("total_quantity"))
    )
    day = F.sum("total_quantity").over(Window.partitionBy("order_date"))
    return per_type.select(
        "order_date",
        "store_type_id",
        (F.col("store_type_id") == online_type).alias("online"),
        "total_quantity",
        F.when(day != 0, F.col("total_quantity") / day).alias("share"),
    )


def order_sizes(fct: DataFrame) -> DataFrame:
    per_order = fct.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(_n_lines())
    return per_order.groupBy("n_lines").agg(F.count(F.lit(1)).alias("n_orders"))


def monthly_clients(fct: DataFrame) -> DataFrame:
    dated = fct.where(F.col("order_date").isNotNull()).withColumn("month", F.trunc("order_date", "month"))
    # One aggregate per distinct count: both in one would copy every line before the shuffle.
    clients = dated.select("month", "client_id").distinct().groupBy("month").agg(F.count("client_id").alias("n_clients"))
    orders = dated.groupBy("month", "order_id").agg(_n_lines()).groupBy("month").agg(
        F.count("order_id").alias("n_orders"), F.sum("n_lines").alias("n_lines")
    )
    return clients.join(orders, "month")


def closed_lines(fct: DataFrame, dim_clients: DataFrame, dim_products: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Fact lines whose client, product and store all exist; semi joins never multiply lines."""

    def keys(dim: DataFrame, key: str, as_: str) -> DataFrame:
        return dim.where(F.col(key).isNotNull()).select(F.col(key).alias(as_)).distinct()

    out = fct.join(keys(dim_clients, "id", "client_id"), "client_id", "left_semi")
    out = out.join(keys(dim_products, "product_id", "product_id"), "product_id", "left_semi")
    out = out.join(keys(dim_stores, "store_id", "store_id"), "store_id", "left_semi")
    return out.select(*fct.columns)


# ---- queries over a folder of raw tables --------------------------------------------------


def daily_quantity_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ordered quantity and line count per department."""
    s = Snapshot(spark, folder)
    return quantity_by_day_and_department(s.table("fct_orders"), s.table("dim_products"))


def quantity_by_store_type_and_area(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines and quantity per store type and location area."""
    s = Snapshot(spark, folder)
    return quantity_by_store_attributes(s.table("fct_orders"), s.table("dim_stores"))


def top_products_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the largest ordered quantity in each department."""
    s = Snapshot(spark, folder)
    return top_products(s.table("fct_orders"), s.table("dim_products"))


def client_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: orders, lines, quantity, first and last order date."""
    return client_summary(Snapshot(spark, folder).table("fct_orders"))


def store_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and day: orders, lines and quantity."""
    return store_days(Snapshot(spark, folder).table("fct_orders"))


def oos_days_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: distinct out-of-stock dates, first and last."""
    return oos_days(history_pairs(Snapshot(spark, folder).silver("oos")))


def orders_during_oos(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered quantity of products on the dates the feed reported them out of stock."""
    s = Snapshot(spark, folder)
    return orders_on_oos_dates(s.table("fct_orders"), history_pairs(s.silver("oos")))


def aisle_quantity_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each aisle's share of total ordered quantity."""
    s = Snapshot(spark, folder)
    return aisle_shares(s.table("fct_orders"), s.table("dim_products"))


def store_type_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, each store type's share of ordered quantity, the online warehouse marked."""
    s = Snapshot(spark, folder)
    return store_type_days(s.table("fct_orders"), s.table("dim_stores"))


def order_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders have each number of lines."""
    return order_sizes(Snapshot(spark, folder).table("fct_orders"))


def monthly_active_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clients and orders per calendar month."""
    return monthly_clients(Snapshot(spark, folder).table("fct_orders"))


def referentially_closed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose client, product and store exist in their dimensions."""
    s = Snapshot(spark, folder)
    return closed_lines(s.table("fct_orders"), s.table("dim_clients"), s.table("dim_products"), s.table("dim_stores"))



# ---- the same reports stated in SQL over the raw tables ----------------------------------

_FCT = typed_sql("fct_orders")
_PRODUCT_ATTRIBUTES = f"""
SELECT product_id,
  CASE WHEN count(DISTINCT department_id) = 1 THEN min(department_id) END AS department_id,
  CASE WHEN count(DISTINCT aisle_id) = 1 THEN min(aisle_id) END AS aisle_id
FROM ({typed_sql("dim_products")}) WHERE product_id IS NOT NULL GROUP BY product_id"""
_STORE_ATTRIBUTES = f"""
SELECT store_id,
  CASE WHEN count(DISTINCT store_type_id) = 1 THEN min(store_type_id) END AS store_type_id,
  CASE WHEN count(DISTINCT location_area_id) = 1 THEN min(location_area_id) END AS location_area_id
FROM ({typed_sql("dim_stores")}) WHERE store_id IS NOT NULL GROUP BY store_id"""
OOS_HISTORY_SQL = f"""
SELECT product_id, date, min(run_date) AS first_run_date, max(run_date) AS last_run_date,
  CAST(count(DISTINCT run_date) AS INTEGER) AS n_run_dates
FROM (SELECT DISTINCT run_date, product_id, date FROM ({FCT_OOS_ALL_DATES_SQL})) GROUP BY product_id, date"""

DAILY_QUANTITY_BY_DEPARTMENT_SQL = f"""
SELECT f.order_date, a.department_id, count(*) AS n_lines, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM ({_FCT}) f LEFT JOIN ({_PRODUCT_ATTRIBUTES}) a ON f.product_id = a.product_id GROUP BY 1, 2"""

QUANTITY_BY_STORE_TYPE_AND_AREA_SQL = f"""
SELECT s.store_type_id, s.location_area_id, count(DISTINCT f.order_id) AS n_orders, count(*) AS n_lines,
  CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM ({_FCT}) f LEFT JOIN ({_STORE_ATTRIBUTES}) s ON f.store_id = s.store_id GROUP BY 1, 2"""

TOP_PRODUCTS_PER_DEPARTMENT_SQL = f"""
SELECT department_id, product_id, total_quantity, CAST(rank AS INTEGER) AS rank FROM (
  SELECT department_id, product_id, total_quantity,
    row_number() OVER (PARTITION BY department_id ORDER BY total_quantity DESC, product_id ASC) AS rank
  FROM (SELECT a.department_id, f.product_id, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
        FROM ({_FCT}) f LEFT JOIN ({_PRODUCT_ATTRIBUTES}) a ON f.product_id = a.product_id
        WHERE f.product_id IS NOT NULL AND f.quantity IS NOT NULL GROUP BY 1, 2))
WHERE rank <= {TOP_N}"""

CLIENT_ORDER_SUMMARY_SQL = f"""
SELECT client_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
  CAST(sum(quantity) AS BIGINT) AS total_quantity, min(order_date) AS first_order_date,
  max(order_date) AS last_order_date
FROM ({_FCT}) WHERE client_id IS NOT NULL GROUP BY client_id"""

STORE_DAILY_ORDERS_SQL = f"""
SELECT store_id, order_date, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
  CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM ({_FCT}) GROUP BY store_id, order_date"""

OOS_DAYS_PER_PRODUCT_SQL = f"""
SELECT product_id, count(DISTINCT date) AS n_days, min(date) AS first_date, max(date) AS last_date
FROM ({OOS_HISTORY_SQL}) WHERE product_id IS NOT NULL AND date IS NOT NULL GROUP BY product_id"""

ORDERS_DURING_OOS_SQL = f"""
SELECT f.product_id, f.order_date, count(*) AS n_lines, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM ({_FCT}) f
WHERE (f.product_id, f.order_date) IN (SELECT (product_id, date) FROM ({OOS_HISTORY_SQL})
                                      WHERE product_id IS NOT NULL AND date IS NOT NULL)
GROUP BY 1, 2"""

AISLE_QUANTITY_SHARE_SQL = f"""
SELECT aisle_id, total_quantity, total_quantity / sum(total_quantity) OVER () AS share FROM (
  SELECT a.aisle_id, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
  FROM ({_FCT}) f LEFT JOIN ({_PRODUCT_ATTRIBUTES}) a ON f.product_id = a.product_id
  WHERE f.quantity IS NOT NULL GROUP BY 1)"""

STORE_TYPE_DAILY_SHARE_SQL = f"""
SELECT order_date, store_type_id, store_type_id = {ONLINE_STORE_TYPE} AS online, total_quantity,
  total_quantity / nullif(sum(total_quantity) OVER (PARTITION BY order_date), 0) AS share FROM (
  SELECT f.order_date, s.store_type_id, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
  FROM ({_FCT}) f LEFT JOIN ({_STORE_ATTRIBUTES}) s ON f.store_id = s.store_id
  WHERE f.quantity IS NOT NULL GROUP BY 1, 2)"""

ORDER_SIZE_DISTRIBUTION_SQL = f"""
SELECT n_lines, count(*) AS n_orders FROM (
  SELECT order_id, count(*) AS n_lines FROM ({_FCT}) WHERE order_id IS NOT NULL GROUP BY order_id)
GROUP BY n_lines"""

MONTHLY_ACTIVE_CLIENTS_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(DISTINCT client_id) AS n_clients,
  count(DISTINCT order_id) AS n_orders, count(*) AS n_lines
FROM ({_FCT}) WHERE order_date IS NOT NULL GROUP BY 1"""

REFERENTIALLY_CLOSED_ORDERS_SQL = f"""
SELECT * FROM ({_FCT}) f
WHERE f.client_id IN (SELECT id FROM ({typed_sql("dim_clients")}) WHERE id IS NOT NULL)
  AND f.product_id IN (SELECT product_id FROM ({typed_sql("dim_products")}) WHERE product_id IS NOT NULL)
  AND f.store_id IN (SELECT store_id FROM ({typed_sql("dim_stores")}) WHERE store_id IS NOT NULL)"""
