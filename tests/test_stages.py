"""Daily stages against the SQL statement of their counts, and rerun behaviour."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shoplake.session import new_work_dir
from shoplake.sources.files import SILVER, read_dated, read_dates, write_dated, write_dates
from shoplake.sources.snapshot import read_feed_replies


GOOD = '[{"product_id": 7, "date": "2026-04-01"}, {"product_id": 8, "date": "2026-04-01"}]'
REPLY = "reply_id bigint, run_date date, fetched_at timestamp, status int, body string"


def _replies(spark, *rows):
    """Made-up API replies of (run date, status, body)."""
    return spark.createDataFrame(
        [(i, dt.date.fromisoformat(d), dt.datetime(2026, 4, 9), s, b) for i, (d, s, b) in enumerate(rows)], REPLY
    )


def _rows_per_date(spark, root, layer, table, fmt="parquet"):
    rows = read_dates(spark, root, layer, table, fmt)
    return {r.run_date: r["count"] for r in rows.groupBy("run_date").count().collect()}


def _failing(rows):
    """``rows`` with a partition that fails while it is written, after others are done."""
    broken = rows.limit(1).withColumn(rows.columns[0], F.raise_error(F.lit("made up for the test")).cast(rows.dtypes[0][1]))
    return rows.unionByName(broken)


def test_a_write_that_fails_halfway_leaves_the_earlier_copy(spark):
    root, day = new_work_dir(spark, "failed-write-test"), "2026-04-01"
    old, new = spark.range(5).toDF("id"), spark.range(9).toDF("id")
    write_dated(old, root, SILVER, "made_up", day)
    with pytest.raises(Exception, match="made up for the test"):
        write_dated(_failing(new), root, SILVER, "made_up", day)
    assert read_dated(spark, root, SILVER, "made_up", day).count() == 5
    days = old.withColumn("run_date", F.lit(day).cast("date"))
    write_dates(days, root, SILVER, "many_days", [day])
    with pytest.raises(Exception, match="made up for the test"):
        write_dates(_failing(days), root, SILVER, "many_days", [day])
    assert read_dates(spark, root, SILVER, "many_days").count() == 5
    write_dated(new, root, SILVER, "made_up", day)
    assert read_dated(spark, root, SILVER, "made_up", day).count() == 9
