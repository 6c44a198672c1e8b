"""How many clients keep ordering in the months after their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.plans.reference_sql import typed_sql
from shoplake.plans.warehouse import Snapshot


def retention(fct: DataFrame) -> DataFrame:
    """Per month of first order and month since: clients who ordered, and their share of the cohort.

    Lines shrink to one row per client and month first; all that follows the
    count per cohort and month is as small as the calendar.
    """
    active = (
        fct.where(F.col("client_id").isNotNull() & F.col("order_date").isNotNull())
        .select("client_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("client_id"))
    counts = active.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n"))
    cohorts = counts.groupBy("cohort_month").agg(
        F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("n"))).alias("size"),
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("active"),
        F.max("month").alias("last_month"),
    )
    latest = F.max("last_month").over(Window.partitionBy(F.lit(0)))  # one row per cohort month
    months = F.explode(F.sequence("cohort_month", "latest", F.expr("INTERVAL 1 MONTH"))).alias("month")
    n_clients = F.coalesce(F.col("active")[F.col("month")], F.lit(0))
    return (
        cohorts.withColumn("latest", latest)
        .select("cohort_month", months, "size", "active")
        .select("cohort_month", "month", n_clients.alias("n_clients"), (n_clients / F.col("size")).alias("share"))
    )


def client_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many clients of each starting month still order in the months after it."""
    return retention(Snapshot(spark, folder).table("fct_orders"))


CLIENT_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT client_id, CAST(date_trunc('month', order_date) AS DATE) AS month
                FROM ({typed_sql("fct_orders")}) WHERE client_id IS NOT NULL AND order_date IS NOT NULL),
started AS (SELECT client_id, min(month) AS cohort_month FROM active GROUP BY client_id),
cohorts AS (SELECT cohort_month, count(*) AS size FROM started GROUP BY cohort_month),
months AS (SELECT cohort_month, size, CAST(unnest(generate_series(
    cohort_month, (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS month FROM cohorts)
SELECT m.cohort_month, m.month, count(a.client_id) AS n_clients, count(a.client_id) / m.size AS share
FROM months m LEFT JOIN (active JOIN started USING (client_id)) a ON a.cohort_month = m.cohort_month AND a.month = m.month
GROUP BY m.cohort_month, m.month, m.size"""
