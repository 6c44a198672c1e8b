"""Reading the raw inputs: the shop database snapshot and the landed feed replies.

Raw tables are stored as one Parquet dataset per table under a folder
(``<folder>/<table>.parquet``).  ``landed`` views apply what text landing does
to them (empty text becomes NULL), so in-memory runs match runs that go
through bronze CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.catalog import SHOP_TABLES
from shoplake.functions.text import empty_as_null

FEED_REPLIES = "oos_replies"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table as stored (Parquet)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A shop table as bronze landing yields it: all strings, empty text as NULL."""
    df = read_raw(spark, folder, table)
    if table in SHOP_TABLES:
        return empty_as_null(df)
    return df


def read_feed_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Landed out-of-stock API replies: reply_id, run_date, fetched_at, status, body."""
    return read_raw(spark, folder, FEED_REPLIES)
