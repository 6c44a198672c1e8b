"""Stock-out periods and the quantity that went unsold in them.

Only covered dates count: run dates for which the feed gave an accepted reply.
Neighbouring covered dates may lie days apart when the feed has gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.plans.feed import validate_replies
from shoplake.plans.history import history_pairs
from shoplake.plans.reference_sql import FCT_OOS_ALL_DATES_SQL, REPLY_CHECK_SQL, typed_sql
from shoplake.plans.warehouse import Snapshot
from shoplake.session import new_work_dir
from shoplake.sources.files import parquet_scan, parquet_sink


def covered_dates(replies: DataFrame) -> DataFrame:
    """``date, position``: the dates with an accepted reply, numbered in order.

    One row per calendar day of the feed, so the unpartitioned window stays small.
    """
    dates = validate_replies(replies).where("accepted").select(F.col("run_date").alias("date")).distinct()
    return dates.withColumn("position", F.row_number().over(Window.orderBy("date")))


def lost_sales(fct: DataFrame, history: DataFrame, covered: DataFrame) -> DataFrame:
    """One row per product and stock-out with its sold, expected and lost quantity.

    A product's daily rate is its mean quantity over the covered dates on which
    it was in stock.  Lines are summed per product and day before any join.
    """
    sold = (
        fct.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("product_id", F.col("order_date").alias("date"))
        .agg(F.sum("quantity").alias("sold"))
        .join(covered, "date", "left_semi")
    )
    out = (
        history.where(F.col("product_id").isNotNull())
        .select("product_id", "date", F.lit(True).alias("is_out")).distinct()
        .join(covered, "date")
    )
    # Written once, since both the rates and the periods are computed from it.
    path = new_work_dir(fct.sparkSession, "stock-out-days")
    parquet_sink(out.join(sold, ["product_id", "date"], "full"), path)
    days = parquet_scan(fct.sparkSession, path)
    in_stock = F.col("is_out").isNull()
    products = days.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(in_stock, F.col("sold"))), F.lit(0)).alias("in_stock_quantity"),
        F.count("is_out").alias("days_out"),
    ).where(F.col("days_out") > 0)
    run = F.col("position") - F.row_number().over(Window.partitionBy("product_id").orderBy("position"))
    periods = (
        days.where(~in_stock).withColumn("run", run)
        .groupBy("product_id", "run")
        .agg(
            F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_days"),
            F.coalesce(F.sum("sold"), F.lit(0)).cast("bigint").alias("sold_quantity"),
        )
    )
    days_in_stock = covered.agg(F.count(F.lit(1))).scalar() - F.col("days_out")
    rate = F.when(days_in_stock > 0, F.col("in_stock_quantity") / days_in_stock)
    lost = F.col("expected_quantity") - F.col("sold_quantity")
    return (
        periods.join(products.select("product_id", rate.alias("rate")), "product_id")
        .withColumn("expected_quantity", F.col("rate") * F.col("n_days"))
        .select(
            "product_id", "first_date", "last_date", "n_days", "sold_quantity", "expected_quantity",
            F.when(lost > 0, F.round(lost, 6)).when(lost <= 0, F.lit(0.0)).alias("lost_quantity"),
        )
    )


def stockout_lost_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's stock-out periods and the quantity estimated to have gone unsold."""
    s = Snapshot(spark, folder)
    return lost_sales(s.table("fct_orders"), history_pairs(s.silver("oos")), covered_dates(s.replies))


STOCKOUT_LOST_SALES_SQL = f"""
WITH covered AS (SELECT run_date AS date, row_number() OVER (ORDER BY run_date) AS position
                 FROM (SELECT DISTINCT run_date FROM ({REPLY_CHECK_SQL}) WHERE reason = 'ok')),
outs AS (SELECT DISTINCT o.product_id, o.date, c.position FROM ({FCT_OOS_ALL_DATES_SQL}) o JOIN covered c ON o.date = c.date
         WHERE o.product_id IS NOT NULL),
sales AS (SELECT product_id, order_date AS date, sum(quantity) AS sold FROM ({typed_sql("fct_orders")})
          WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND order_date IN (SELECT date FROM covered) GROUP BY 1, 2),
rates AS (
  SELECT p.product_id, coalesce((SELECT sum(sold) FROM sales s WHERE s.product_id = p.product_id
      AND s.date NOT IN (SELECT date FROM outs o WHERE o.product_id = p.product_id)), 0)
    / nullif((SELECT count(*) FROM covered) - p.n, 0) AS rate
  FROM (SELECT product_id, count(*) AS n FROM outs GROUP BY product_id) p),
periods AS (
  SELECT product_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
    CAST(coalesce(sum(sold), 0) AS BIGINT) AS sold_quantity
  FROM (SELECT o.*, s.sold, position - row_number() OVER (PARTITION BY o.product_id ORDER BY position) AS run
        FROM outs o LEFT JOIN sales s ON s.product_id = o.product_id AND s.date = o.date)
  GROUP BY product_id, run)
SELECT product_id, first_date, last_date, n_days, sold_quantity, rate * n_days AS expected_quantity,
  CASE WHEN rate IS NOT NULL THEN round(greatest(rate * n_days - sold_quantity, 0), 6) END AS lost_quantity
FROM periods JOIN rates USING (product_id)"""
