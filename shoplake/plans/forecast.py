"""Daily demand per product for the coming week, with the last week as proof.

A forecast is the product's mean daily quantity over the four weeks before it,
times how the day of the week differs from the others over all products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.warehouse import Snapshot
from shoplake.session import new_work_dir
from shoplake.sources.files import parquet_scan, parquet_sink

LAST_DATE = dt.date(2026, 4, 4)
WEEK = 7
LEVEL_DAYS = 28
PROFILE_DAYS = 56  # whole weeks, so every day of the week counts equally often


def _sum_between(start: dt.date, days: int) -> Column:
    """Quantity sold on ``days`` days from ``start``; 0 without sales."""
    inside = F.col("order_date").between(start, start + dt.timedelta(days - 1))
    return F.coalesce(F.sum(F.when(inside, F.col("quantity"))), F.lit(0))


def weekday_profile(sales: DataFrame, start: dt.date) -> DataFrame:
    """``date, factor`` for the week from ``start``: each day's share of a week's sales before it, times seven."""
    before = sales.where(F.col("order_date").between(start - dt.timedelta(PROFILE_DAYS), start - dt.timedelta(1)))
    daily = before.groupBy("order_date").agg(F.sum("quantity").alias("sold"))
    ahead = F.pmod(F.datediff("order_date", F.lit(start)), F.lit(WEEK))
    means = daily.groupBy(ahead.alias("ahead")).agg(F.greatest(F.avg("sold"), F.lit(0.0)).alias("mean"))
    week = sales.sparkSession.createDataFrame([(i, start + dt.timedelta(i)) for i in range(WEEK)], "ahead int, date date")
    # A weekday without any sale in eight weeks has mean 0; without sales at all, days do not differ.
    overall = means.agg(F.sum("mean") / WEEK).scalar()
    factor = F.when(overall > 0, F.coalesce("mean", F.lit(0.0)) / overall).otherwise(1.0)
    return week.join(means, "ahead", "left").select("date", factor.alias("factor"))


def forecast_demand(fct: DataFrame, last_date: dt.date = LAST_DATE) -> DataFrame:
    """Actual and forecast quantity of every product, for the week up to ``last_date`` and the week after it.

    The forecast of the past week uses only sales before that week.  The order
    lines are read once: their sums per product and day are written to the
    shared work folder, and all else is computed from them.
    """
    lines = fct.where(
        F.col("product_id").isNotNull() & F.col("quantity").isNotNull() & (F.col("order_date") <= F.lit(last_date))
    )
    path = new_work_dir(fct.sparkSession, "daily-sales")
    parquet_sink(lines.groupBy("product_id", "order_date").agg(F.sum("quantity").alias("quantity")), path)
    sales = parquet_scan(fct.sparkSession, path)
    test, coming = last_date - dt.timedelta(WEEK - 1), last_date + dt.timedelta(1)

    def days(start: dt.date, known: bool) -> list[Column]:
        level = _sum_between(start - dt.timedelta(LEVEL_DAYS), LEVEL_DAYS) / LEVEL_DAYS
        dates = [start + dt.timedelta(i) for i in range(WEEK)]
        return [
            F.struct(
                F.lit(d).alias("date"),
                (_sum_between(d, 1) if known else F.lit(None)).cast("bigint").alias("actual_quantity"),
                F.greatest(level, F.lit(0.0)).alias("level"),
            )
            for d in dates
        ]

    products = sales.groupBy("product_id").agg(F.array(*days(test, True), *days(coming, False)).alias("days"))
    profile = weekday_profile(sales, test).unionByName(weekday_profile(sales, coming))
    return (
        products.select("product_id", F.inline("days"))
        .join(F.broadcast(profile), "date")  # fourteen rows
        .select("product_id", "date", "actual_quantity", (F.col("level") * F.col("factor")).alias("forecast_quantity"))
    )


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's daily demand in the week after the snapshot's last day, and how the last week was forecast."""
    return forecast_demand(Snapshot(spark, folder).table("fct_orders"))
