"""Continuous cleaning of the out-of-stock feed as replies land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions import feed as J
from shoplake.plans import feed
from shoplake.plans.history import HistoryStore, day_pairs

#: Tasks that share the records of one run date in a batch, each of which writes one file.
FILES_PER_DATE = 4
REPLIES_SCHEMA = "reply_id bigint, run_date date, fetched_at timestamp, status int, body string"


def replies_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed replies (Parquet files appended to ``landing``) as a stream."""
    reader = spark.readStream.schema(REPLIES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _once(replies: DataFrame) -> DataFrame:
    """Each reply_id once, however many batches repeat it (state keyed by reply_id)."""
    return replies.dropDuplicates(["reply_id"])


def silver_records_stream(replies: DataFrame) -> DataFrame:
    """Distinct records of accepted replies: ``run_date, product_id, date, note``.

    Two keyed states: reply ids seen, and records seen; a record is emitted
    the first time it appears, whichever batch carries it.
    """
    ok = _once(replies).where(J.reply_reason(F.col("status"), F.col("body")) == J.OK)
    elements = ok.select("run_date", F.explode(J.elements(J.parsed(F.col("body")))).alias("e"))
    records = feed.records_of(elements, ["run_date"])
    return records.dropDuplicates(["run_date", *feed.RECORD_COLUMNS])


def quarantine_stream(replies: DataFrame) -> DataFrame:
    """Rejected replies once each: ``reply_id, run_date, status, reason``."""
    checked = _once(replies).select(
        "reply_id", "run_date", "status", J.reply_reason(F.col("status"), F.col("body")).alias("reason")
    )
    return checked.where(F.col("reason") != J.OK)


def start_silver(replies: DataFrame, silver: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append distinct records to ``silver`` partitioned by run_date (file sink, exactly once).

    Records are dealt out by date first, since every task writes a file for each date it has.
    """
    part = F.pmod(F.xxhash64("product_id"), F.lit(FILES_PER_DATE))
    writer = (
        silver_records_stream(replies).repartition("run_date", part).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).partitionBy("run_date").outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(silver)


def start_quarantine(replies: DataFrame, quarantine: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (
        quarantine_stream(replies).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(quarantine)


def start_history(replies: DataFrame, store: HistoryStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert each batch's typed records into the persisted history.

    Each batch has its own folder in the store, so a batch replayed after a
    restart replaces itself: no double counting, and no rewrite of older pairs.
    """
    records = feed.records_of(
        _once(replies).where(J.reply_reason(F.col("status"), F.col("body")) == J.OK).select(
            "run_date", F.explode(J.elements(J.parsed(F.col("body")))).alias("e")
        ),
        ["run_date"],
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.add_batch(day_pairs(batch), batch_id)

    writer = records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
