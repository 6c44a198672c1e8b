"""Feed validation, records, lateness and the out-of-stock history."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoplake.plans import feed
from shoplake.plans import history as H
from shoplake.plans.reports import OOS_HISTORY_SQL
from shoplake.session import new_work_dir
from shoplake.streaming import feed as feed_stream
from tests.conftest import assert_same, duck_over, rows_of

CASES = {
    "oos_reply_validation": feed.OOS_REPLY_VALIDATION_SQL,
    "oos_reply_records": feed.OOS_REPLY_RECORDS_SQL,
    "late_feed_records": feed.LATE_FEED_RECORDS_SQL,
    "feed_fetch_retries": feed.FEED_FETCH_RETRIES_SQL,
    "feed_latency_by_hour": feed.FEED_LATENCY_BY_HOUR_SQL,
    "fct_oos_history": OOS_HISTORY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_query_matches_sql(spark, name, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(getattr(feed, name)(spark, folder), duck_over(folder), CASES[name])


def test_history_merge_is_order_free_and_idempotent(spark, sf001):
    silver = feed.silver_oos(feed.read_feed_replies(spark, sf001))
    pairs = H.day_pairs(silver)
    dates = sorted(r.run_date for r in pairs.select("run_date").distinct().collect())
    expected = rows_of(H.history_pairs(silver))

    store = H.HistoryStore(spark, new_work_dir(spark, "history-test"))
    for d in reversed(dates):
        store.replace_days(pairs.where(F.col("run_date") == d))
    store.replace_days(pairs.where(F.col("run_date") == dates[0]))  # rerun of one date
    assert rows_of(store.history()) == expected


def test_a_corrected_date_withdraws_its_pairs(spark):
    first, second, day = dt.date(2026, 4, 1), dt.date(2026, 4, 2), dt.date(2026, 3, 31)
    schema = "run_date date, product_id int, date date"
    store = H.HistoryStore(spark, new_work_dir(spark, "history-test"))
    assert store.history().isEmpty()
    store.replace_days(spark.createDataFrame([(first, 1, day), (first, 2, day), (second, 1, day)], schema))
    store.replace_days(spark.createDataFrame([(first, 2, day)], schema), [first])
    assert rows_of(store.history()) == {(1, day, second, second, 1): 1, (2, day, first, first, 1): 1}
    store.replace_days(spark.createDataFrame([], schema), [first])
    assert rows_of(store.history()) == {(1, day, second, second, 1): 1}


def test_late_reply_is_utc_based(spark):
    # Made-up replies: one fetched on its run date, one fetched two days later.
    replies = spark.createDataFrame(
        [
            (1, dt.date(2026, 1, 5), dt.datetime(2026, 1, 5, 23, 0), 200, '[{"product_id": 1, "date": "2026-01-05"}]'),
            (2, dt.date(2026, 1, 5), dt.datetime(2026, 1, 7, 9, 0), 200,
             '[{"product_id": 1, "date": "2026-01-05"}, {"product_id": 2, "date": "2026-01-05"}]'),
        ],
        "reply_id bigint, run_date date, fetched_at timestamp, status int, body string",
    )
    (r,) = feed.late_records(replies).collect()
    assert (r.n_replies, r.n_late_replies, r.n_records, r.n_late_only) == (2, 1, 2, 1)


@pytest.mark.parametrize("tail", [" junk", "]", "}", " []"])
def test_text_after_the_json_is_unparsable(spark, tail):
    body = '[{"product_id": 7, "date": "2026-04-01"}]'  # made up
    replies = spark.createDataFrame([(1, 200, body), (2, 200, body + tail)], "reply_id int, status int, body string")
    checked = replies.withColumn("run_date", F.lit(None).cast("date"))
    reasons = {r.reply_id: r.reason for r in feed.validate_replies(checked).collect()}
    assert reasons == {1: "ok", 2: "unparsable"}


def test_stream_batches_are_put_together(spark, monkeypatch):
    monkeypatch.setattr(H, "BATCHES_TOGETHER", 3)
    store, day = H.HistoryStore(spark, new_work_dir(spark, "batches-test")), dt.date(2026, 4, 1)
    pairs = lambda n: spark.createDataFrame([(day, n, day), (day, None, None)], "run_date date, product_id int, date date")
    for n in [0, 1, 2, 3, 3, 4, 5, 6, 6, 7]:  # a batch may come again after a restart
        store.add_batch(pairs(n), n)
    assert rows_of(store.history()) == {(n, day, day, day, 1): 1 for n in range(8)} | {(None, None, day, day, 1): 1}
    assert store._numbered("batches_to") == [3, 6]


def test_a_batch_adds_few_files_to_a_run_date(spark, tmp_path):
    day = dt.date(2026, 4, 1)
    # Made-up answers of the feed.
    bodies = [json.dumps([{"product_id": 10 * i + k, "date": "2026-04-01"} for k in range(10)]) for i in range(20)]
    rows = [(i, day, dt.datetime(2026, 4, 1, 8), 200, body) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, feed_stream.REPLIES_SCHEMA).write.parquet(str(tmp_path / "landing"))
    replies = feed_stream.replies_stream(spark, str(tmp_path / "landing"))
    feed_stream.start_silver(replies, str(tmp_path / "silver"), str(tmp_path / "checkpoint")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "silver")).distinct().count() == 200
    assert len(list((tmp_path / "silver/run_date=2026-04-01").glob("*.parquet"))) <= feed_stream.FILES_PER_DATE
