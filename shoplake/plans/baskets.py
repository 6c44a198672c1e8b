"""Which products are bought together, for shelf placement and substitutes.

An order is all lines sharing an order id, and a product counts once per
order.  Products in too few orders cannot be part of a frequent pair, so they
are dropped before any pair is formed; at most (mean products per order /
least share) products remain, whatever the size of the data.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.reference_sql import typed_sql
from shoplake.plans.warehouse import Snapshot
from shoplake.session import new_work_dir
from shoplake.sources.files import parquet_scan, parquet_sink

MIN_SUPPORT = 0.0001


def order_products(fct: DataFrame) -> DataFrame:
    """Distinct ``order_id, product_id`` of order lines that have both."""
    return fct.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "product_id"
    ).distinct()


def association_rules(items: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Rules ``antecedent, consequent, n_orders, confidence, lift`` in both directions.

    ``items`` holds distinct (order, product) rows and is read several times, so
    pass a written table.  A pair is kept if the share of all orders that hold
    both products is at least ``min_support``.  Each pair is formed once, with
    the smaller product first, and counted before the shuffle.
    """
    total = items.select("order_id").distinct().count()
    needed = max(1, math.ceil(Fraction(str(min_support)) * total))
    frequent = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= needed)
    kept = items.join(frequent, "product_id", "left_semi")
    pairs = (
        kept.withColumnRenamed("product_id", "a")
        .join(kept.withColumnRenamed("product_id", "b"), "order_id")
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .where(F.col("n_orders") >= needed)
        .join(frequent.select(F.col("product_id").alias("a"), F.col("n").alias("n_a")), "a")
        .join(frequent.select(F.col("product_id").alias("b"), F.col("n").alias("n_b")), "b")
        .withColumn("lift", F.col("n_orders") * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b")))
    )
    directions = F.array(
        F.struct(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), F.col("n_a").alias("n")),
        F.struct(F.col("b").alias("antecedent"), F.col("a").alias("consequent"), F.col("n_b").alias("n")),
    )
    return pairs.select(F.explode(directions).alias("rule"), "n_orders", "lift").select(
        "rule.antecedent", "rule.consequent", "n_orders", (F.col("n_orders") / F.col("rule.n")).alias("confidence"), "lift"
    )


def basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought together in at least one of ten thousand orders, with confidence and lift."""
    path = new_work_dir(spark, "baskets")
    parquet_sink(order_products(Snapshot(spark, folder).table("fct_orders")), path)
    return association_rules(parquet_scan(spark, path))


BASKET_RULES_SQL = f"""
WITH items AS (SELECT DISTINCT order_id, product_id FROM ({typed_sql("fct_orders")})
               WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
total AS (SELECT count(DISTINCT order_id) AS n FROM items),
products AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (SELECT a.product_id AS antecedent, b.product_id AS consequent, count(*) AS n_orders
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT p.antecedent, p.consequent, p.n_orders, p.n_orders / a.n AS confidence,
  p.n_orders * CAST(total.n AS DOUBLE) / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM pairs p JOIN products a ON a.product_id = p.antecedent JOIN products c ON c.product_id = p.consequent, total
WHERE p.n_orders * 10000 >= total.n"""
