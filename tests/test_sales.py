"""The wide sales table, client retention and the demand forecast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.plans import forecast, retention
from shoplake.plans.warehouse import Snapshot
from tests.conftest import assert_same, data_dir, duck_over, rows_of


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_retention_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(retention.client_retention(spark, folder), duck_over(folder), retention.CLIENT_RETENTION_SQL)


def test_months_without_orders_are_listed(spark):
    day = dt.date
    lines = [(1, day(2026, 1, 31)), (1, day(2026, 3, 1)), (1, day(2026, 3, 1)), (2, day(2026, 1, 1)), (3, day(2026, 3, 9)),
             (None, day(2026, 5, 1)), (4, None)]
    got = rows_of(retention.retention(spark.createDataFrame(lines, "client_id int, order_date date")))
    first = [day(2026, m, 1) for m in range(4)[1:]]
    assert got == {(first[0], first[0], 2, 1.0): 1, (first[0], first[1], 0, 0.0): 1, (first[0], first[2], 1, 0.5): 1,
                   (first[2], first[2], 1, 1.0): 1}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_forecast_is_no_worse_than_the_plain_mean(spark, scale):
    fct = Snapshot(spark, data_dir(scale)).table("fct_orders")
    rows = forecast.forecast_demand(fct).collect()
    sales = fct.where("product_id IS NOT NULL AND quantity IS NOT NULL AND order_date <= DATE '2026-04-04'")
    daily = {(r[0], r[1]): r[2] for r in sales.groupBy("product_id", "order_date").agg(F.sum("quantity")).collect()}
    assert len(rows) == len({(r.product_id, r.date) for r in rows}) == 14 * len({p for p, _ in daily})
    test, before = dt.date(2026, 3, 29), {}
    for (product, date), quantity in daily.items():
        if test - dt.timedelta(28) <= date < test:
            before[product] = before.get(product, 0) + quantity / 28
    error = plain = 0
    for r in rows:
        assert r.forecast_quantity >= 0
        assert r.actual_quantity == (daily.get((r.product_id, r.date), 0) if r.date <= forecast.LAST_DATE else None)
        if r.actual_quantity is not None:
            error += (r.forecast_quantity - r.actual_quantity) ** 2
            plain += (before.get(r.product_id, 0) - r.actual_quantity) ** 2
    assert error <= 1.05 * plain


def test_later_sales_do_not_change_the_forecast_of_the_past_week(spark):
    fct = Snapshot(spark, data_dir("sf0.001")).table("fct_orders")
    changed = fct.withColumn("quantity", F.when(F.col("order_date") >= "2026-03-29", F.col("quantity") * 9).otherwise(F.col("quantity")))
    past = [rows_of(forecast.forecast_demand(f).where("date <= '2026-04-04'").drop("actual_quantity")) for f in (fct, changed)]
    assert past[0] == past[1]
