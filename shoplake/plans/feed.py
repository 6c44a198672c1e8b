"""Out-of-stock feed: reply validation, record extraction and the silver records.

Replies are landed rows ``reply_id, run_date, fetched_at, status, body``.  A
reply landed twice repeats its whole row, so replies are first made distinct
by ``reply_id`` (one shuffle on reply_id, partial aggregation first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.catalog import WAREHOUSE_TABLES
from shoplake.functions import feed as J
from shoplake.operators.cleaning import distinct_rows
from shoplake.operators.schema import apply_schema
from shoplake.plans.reference_sql import RECORDS_SQL, REPLY_CHECK_SQL
from shoplake.session import new_work_dir
from shoplake.sources.snapshot import read_feed_replies, read_raw

RECORD_COLUMNS = ["product_id", "date", "note"]


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One row per reply_id (a reply landed twice counts once)."""
    return replies.dropDuplicates(["reply_id"])


def validate_replies(replies: DataFrame) -> DataFrame:
    """``reply_id, run_date, status, accepted, reason, n_records`` per distinct reply.

    ``reason`` is the first of bad_status, unparsable, bad_shape that applies,
    else ok; ``n_records`` counts the records of an accepted reply (0 for [])
    and is NULL for a rejected one.
    """
    r = distinct_replies(replies)
    v = J.parsed(F.col("body"))
    reason = J.reply_reason(F.col("status"), F.col("body"))
    return r.select(
        "reply_id",
        "run_date",
        "status",
        (reason == J.OK).alias("accepted"),
        reason.alias("reason"),
        F.when(reason == J.OK, F.size(J.elements(v)).cast("bigint")).alias("n_records"),
    )


def accepted_elements(replies: DataFrame, keep=("reply_id", "run_date", "fetched_at")) -> DataFrame:
    """Accepted replies exploded to one VARIANT record ``e`` per element, copies kept."""
    r = distinct_replies(replies)
    v = J.parsed(F.col("body"))
    ok = r.where(J.reply_reason(F.col("status"), F.col("body")) == J.OK)
    return ok.select(*keep, F.explode(J.elements(v)).alias("e"))


def records_of(elements: DataFrame, keep, whole: bool = False) -> DataFrame:
    """Records as columns; with ``whole`` also ``extra``, all their other keys as JSON text."""
    e = F.col("e")
    return elements.select(
        *keep,
        J.record_product_id(e).alias("product_id"),
        J.record_text(e, "date").alias("date"),
        J.record_text(e, "note").alias("note"),
        *([J.other_keys(e, RECORD_COLUMNS).alias("extra")] if whole else []),
    )


def reply_records(replies: DataFrame) -> DataFrame:
    """``reply_id, run_date, fetched_at, product_id, date, note``: one row per record
    of an accepted reply, copies within and across replies kept."""
    keep = ["reply_id", "run_date", "fetched_at"]
    return records_of(accepted_elements(replies, keep), keep)


def rejected_replies(replies: DataFrame) -> DataFrame:
    """Rejected replies for the quarantine: ``reply_id, run_date, status, reason, body``."""
    r = distinct_replies(replies)
    reason = J.reply_reason(F.col("status"), F.col("body"))
    return r.select("reply_id", "run_date", "status", reason.alias("reason"), "body").where(
        F.col("reason") != J.OK
    )


def newest_accepted_date(replies: DataFrame):
    """The latest run date with an accepted reply (one value)."""
    return validate_replies(replies).where("accepted").agg(F.max("run_date")).first()[0]


def silver_records(records: DataFrame) -> DataFrame:
    """Distinct ``run_date, product_id, date, note`` records (NULL equals NULL)."""
    return distinct_rows(records.select("run_date", *RECORD_COLUMNS))


def silver_oos(replies: DataFrame) -> DataFrame:
    """Silver out-of-stock records of all run dates, from landed replies."""
    return silver_records(records_of(accepted_elements(replies, ["run_date"]), ["run_date"]))


def type_oos(silver: DataFrame) -> DataFrame:
    """Warehouse typing of silver records: product_id int (NULL beyond 32 bits), date by the date rule."""
    return apply_schema(silver, WAREHOUSE_TABLES["fct_oos"].schema)


def utc_date(ts: F.Column) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def late_records(replies: DataFrame) -> DataFrame:
    """Per run date: accepted replies, late ones, distinct records, and records only late replies carried.

    A reply is late when the UTC date it was fetched is after its run date.
    """
    r = distinct_replies(replies)
    ok = r.where(J.reply_reason(F.col("status"), F.col("body")) == J.OK).withColumn(
        "late", utc_date(F.col("fetched_at")) > F.col("run_date")
    )
    per_date = ok.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_replies"), F.count_if("late").alias("n_late_replies")
    )
    elements = ok.select("run_date", "late", F.explode(J.elements(J.parsed(F.col("body")))).alias("e"))
    recs = records_of(elements, ["run_date", "late"])
    per_record = recs.groupBy("run_date", *RECORD_COLUMNS).agg(F.bool_and("late").alias("late_only"))
    rec_counts = per_record.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if("late_only").alias("n_late_only")
    )
    joined = per_date.join(rec_counts, "run_date", "left")
    return joined.select(
        "run_date", "n_replies", "n_late_replies",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_late_only", F.lit(0)).cast("bigint").alias("n_late_only"),
    )


def oos_reply_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed reply classified as accepted or rejected, with the reason."""
    return validate_replies(read_feed_replies(spark, folder))


def oos_reply_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of an accepted reply, copies kept, with reply provenance."""
    return reply_records(read_feed_replies(spark, folder))


def late_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date, how much of the feed arrived late and which records only late replies carried."""
    return late_records(read_feed_replies(spark, folder))


def fct_oos_history(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-stock history keyed by (product, date), upserted into a persisted store.

    Every run date's typed records go to a store under a fresh folder of the
    shared work area, each date apart, so merging them together equals merging
    them one by one in any order.  Returns the history read back from it.
    """
    from shoplake.plans.history import HistoryStore, day_pairs

    store = HistoryStore(spark, new_work_dir(spark, "oos-history") + "/state")
    store.replace_days(day_pairs(silver_oos(read_feed_replies(spark, folder))))
    return store.history()


# ---- the feed queries stated in SQL over the raw tables ----------------------------------

OOS_REPLY_VALIDATION_SQL = f"""
SELECT reply_id, run_date, status, reason = 'ok' AS accepted, reason,
  CASE WHEN reason <> 'ok' THEN NULL WHEN json_type(body) = 'ARRAY' THEN CAST(json_array_length(body) AS BIGINT)
       ELSE 1 END AS n_records
FROM ({REPLY_CHECK_SQL})"""

OOS_REPLY_RECORDS_SQL = RECORDS_SQL

LATE_FEED_RECORDS_SQL = f"""
WITH ok AS (SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) > run_date AS late
            FROM ({REPLY_CHECK_SQL}) WHERE reason = 'ok'),
recs AS (SELECT r.run_date, r.product_id, r.date, r.note, ok.late
         FROM ({RECORDS_SQL}) r JOIN ok USING (reply_id)),
per_record AS (SELECT run_date, product_id, date, note, bool_and(late) AS late_only
               FROM recs GROUP BY run_date, product_id, date, note)
SELECT o.run_date, o.n_replies, o.n_late_replies, coalesce(p.n_records, 0) AS n_records,
       coalesce(p.n_late_only, 0) AS n_late_only
FROM (SELECT run_date, count(*) AS n_replies, count(*) FILTER (WHERE late) AS n_late_replies FROM ok GROUP BY run_date) o
LEFT JOIN (SELECT run_date, count(*) AS n_records, count(*) FILTER (WHERE late_only) AS n_late_only
           FROM per_record GROUP BY run_date) p USING (run_date)"""


def read_fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Requests sent to the out-of-stock API, answered or not."""
    return read_raw(spark, folder, "oos_fetch_log")


def fetch_attempts(log: DataFrame, replies: DataFrame) -> DataFrame:
    """Per requested date: attempts, failures, and attempts needed up to the first usable reply.

    An attempt is usable if its reply is accepted.  Requests logged twice count once.
    """
    usable = validate_replies(replies).where("accepted").select("reply_id", F.lit(True).alias("usable"))
    attempts = log.dropDuplicates(["request_id"]).join(usable, "reply_id", "left").withColumn(
        "number", F.row_number().over(Window.partitionBy("run_date").orderBy("requested_at", "request_id"))
    )
    return attempts.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("usable").isNull()).alias("n_failed"),
        F.min(F.when(F.col("usable"), F.col("number"))).cast("bigint").alias("attempts_needed"),
        F.coalesce(F.bool_or("usable"), F.lit(False)).alias("has_reply"),
    )


def feed_fetch_retries(spark: SparkSession, folder: str) -> DataFrame:
    """How often each date had to be requested before the API gave a usable reply."""
    return fetch_attempts(read_fetch_log(spark, folder), read_feed_replies(spark, folder))


FEED_FETCH_RETRIES_SQL = f"""
WITH a AS (
  SELECT l.run_date, r.reply_id IS NOT NULL AS usable,
    row_number() OVER (PARTITION BY l.run_date ORDER BY l.requested_at, l.request_id) AS number
  FROM (SELECT DISTINCT * FROM oos_fetch_log) l
  LEFT JOIN (SELECT DISTINCT reply_id FROM ({REPLY_CHECK_SQL}) WHERE reason = 'ok') r ON l.reply_id = r.reply_id)
SELECT run_date, count(*) AS n_attempts, count(*) FILTER (WHERE NOT usable) AS n_failed,
  min(number) FILTER (WHERE usable) AS attempts_needed, bool_or(usable) AS has_reply
FROM a GROUP BY run_date"""


def answer_times(log: DataFrame, replies: DataFrame) -> DataFrame:
    """How long the API takes to answer, per hour of the day (UTC) in which it was asked.

    Returns ``hour, n_requests, n_answered, median_seconds, p95_seconds,
    max_seconds``.  The middle two are the least time that 50% and 95% of the
    answered requests stay within.  Requests logged twice count once; a request
    is answered if its reply has landed.
    """
    fetched = distinct_replies(replies).select("reply_id", "fetched_at")
    micros = F.unix_micros("fetched_at") - F.unix_micros("requested_at")
    timed = log.dropDuplicates(["request_id"]).join(fetched, "reply_id", "left").select(
        F.pmod(F.floor(F.unix_micros("requested_at") / F.lit(3_600_000_000)), F.lit(24)).cast("int").alias("hour"),
        micros.alias("micros"),
    )
    within = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY micros)") / 1e6
    return timed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count("micros").alias("n_answered"),
        within(0.5).alias("median_seconds"),
        within(0.95).alias("p95_seconds"),
        (F.max("micros") / 1e6).alias("max_seconds"),
    )


def feed_latency_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """When the API answers fastest, and how long to wait for it."""
    return answer_times(read_fetch_log(spark, folder), read_feed_replies(spark, folder))


FEED_LATENCY_BY_HOUR_SQL = """
WITH timed AS (
  SELECT CAST(hour(timezone('UTC', requested_at)) AS INT) AS hour, epoch_us(fetched_at) - epoch_us(requested_at) AS micros
  FROM (SELECT DISTINCT * FROM oos_fetch_log) LEFT JOIN (SELECT DISTINCT reply_id, fetched_at FROM oos_replies) USING (reply_id))
SELECT hour, count(*) AS n_requests, count(micros) AS n_answered,
  quantile_disc(micros, 0.5) / 1e6 AS median_seconds, quantile_disc(micros, 0.95) / 1e6 AS p95_seconds,
  max(micros) / 1e6 AS max_seconds
FROM timed GROUP BY hour"""
