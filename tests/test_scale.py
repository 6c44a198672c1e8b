"""Order lines are read once and grouped a shuffle partition at a time, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.operators.cleaning import distinct_rows, gather_copies, row_counts
from shoplake.plans.forecast import forecast_demand
from shoplake.plans.stockouts import lost_sales

DAY = dt.date(2026, 4, 1)


@pytest.mark.parametrize("group", [distinct_rows, row_counts])
def test_rows_are_dealt_out_before_they_are_grouped(spark, capsys, group):
    table = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", None), ("2", None)], "id string, label string")
    found = group(table)
    assert found.count() == 2
    capsys.readouterr()
    found.explain()
    below_last_exchange = capsys.readouterr().out.rsplit("Exchange hashpartitioning", 1)[1]
    assert "Aggregate" not in below_last_exchange


def test_a_large_table_is_grouped_in_more_tasks(spark):
    table = spark.range(1000).selectExpr("id", "id % 3 AS label")
    parallel = spark.sparkContext.defaultParallelism
    found = gather_copies(table, rows=20 * parallel, rows_at_once=10)
    assert found.rdd.getNumPartitions() == 2 * parallel
    assert found.dropDuplicates().count() == 1000


def test_a_very_large_table_is_dealt_out_without_collecting_splits_in_memory(spark):
    table = spark.range(1000).selectExpr("id", "id % 3 AS label")
    found = gather_copies(table, rows=1_000_000, rows_at_once=10)
    assert found.rdd.getNumPartitions() == 200  # with more, tasks sort the rows they read in memory before writing them
    assert found.dropDuplicates().count() == 1000


def test_the_forecast_reads_order_lines_once(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.createDataFrame([(7, DAY, 2), (7, DAY, 3)], "product_id int, order_date date, quantity int").write.parquet(path)
    forecast = forecast_demand(spark.read.parquet(path))
    assert [r.actual_quantity for r in forecast.where(F.col("date") == DAY).collect()] == [5]
    assert not [f for f in forecast.inputFiles() if str(tmp_path) in f]


def test_lost_sales_read_order_lines_once(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.createDataFrame([(7, DAY, 2), (7, DAY, 3)], "product_id int, order_date date, quantity int").write.parquet(path)
    history = spark.createDataFrame([(7, DAY)], "product_id int, date date")
    covered = spark.createDataFrame([(DAY, 1)], "date date, position int")
    lost = lost_sales(spark.read.parquet(path), history, covered)
    assert [r.sold_quantity for r in lost.collect()] == [5]
    assert not [f for f in lost.inputFiles() if str(tmp_path) in f]
