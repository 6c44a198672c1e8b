"""Continuous typing of order lines as the export appends them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplake.catalog import SHOP_TABLES, WAREHOUSE_TABLES
from shoplake.functions.text import empty_as_null
from shoplake.operators.cleaning import filter_not_null
from shoplake.operators.schema import apply_schema
from shoplake.sources.files import all_strings

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

ORDERS = SHOP_TABLES["shop_orders"]


def order_lines_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw order lines (Parquet files appended to ``landing``) as a stream."""
    reader = spark.readStream.schema(all_strings(ORDERS.columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def typed_lines_stream(lines: DataFrame) -> DataFrame:
    """Exact copies collapse across batches (state keyed by the whole line), lines
    without a product id are dropped, and columns are typed as in the order fact.

    No watermark: a copy appended long after its original must still collapse,
    and late-dated lines must still count.
    """
    landed = empty_as_null(lines)
    distinct = landed.dropDuplicates(list(ORDERS.columns))
    kept = filter_not_null(distinct, [ORDERS.required])
    return apply_schema(kept, WAREHOUSE_TABLES["fct_orders"].schema)


def start_fct_orders(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append typed lines to ``out``.

    The stream remembers every distinct line, so its state lives in RocksDB, on
    disk, rather than in executor memory; a query keeps the store it starts with.
    """
    writer = (
        typed_lines_stream(lines).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = lines.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start(out)
    finally:
        conf.set(STATE_STORE, before)
