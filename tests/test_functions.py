"""The integer, date, trim and reply rules on small hand-made inputs, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from shoplake.catalog import SHOP_TABLES
from shoplake.functions.casts import cast_date, cast_int
from shoplake.functions.text import trim_spaces
from shoplake.operators.cleaning import clean_table, cleaning_reject_counts, cleaning_rejects
from shoplake.plans import feed

INT_CASES = {
    "7": 7, " 7 ": 7, "+7": 7, "007": 7, "7.": 7, "7.9": 7, "-7.9": -7, ".5": 0, "-.5": 0,
    "12.0": 12, "12.7": 12, "0012": 12, "\t12\n": 12, "-2147483648": -2147483648,
    "2147483647": 2147483647, "2147483648": None, "abc": None, "": None, "n/a": None,
    "12\u2028": None, "\u202812": None, "12\x85": None, "12.5\u2029": None, "12 \u2028": None,
    "\x0112": None, "12\x02": None, "1e2": None, "0x10": None, "1_000": None, ".": None, "+": None, "+-1": None, "1 2": None,
    " 12": None,
}

DATE_CASES = {
    "2021-07-15": dt.date(2021, 7, 15), " 2021-07-15 ": dt.date(2021, 7, 15),
    "2021-07-15 10:00:00": dt.date(2021, 7, 15), "2021-07-15T10:00:00Z": dt.date(2021, 7, 15),
    "2021-7-5": dt.date(2021, 7, 5), "2021-07": dt.date(2021, 7, 1), "2021": dt.date(2021, 1, 1),
    "2021-07-15 junk": dt.date(2021, 7, 15), "2021-02-30": None, "15.07.2021": None,
    "20210715": None, "2021/07/15": None, "unknown": None, "": None, "04.02.2026": None,
    "2026/02/04": None, "2021-13-01": None, "2021-07-15x": None, "2021-07 junk": None,
    "+2021-07-15": None, "12021-07-15": None, "-2021-07-15": None, "2021-7-5T": dt.date(2021, 7, 5),
    "2021-07-15\tX": None, "\t2021-07-15\n": dt.date(2021, 7, 15), "2021-": None, "2021-07-": None,
}


def _convert(spark, cases, fn):
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "x string")
    return {r.x: r.v for r in df.select("x", fn("x").alias("v")).collect()}


def test_integer_rule(spark):
    got = _convert(spark, INT_CASES, cast_int)
    assert got.pop(None) is None
    assert got == INT_CASES


def test_date_rule(spark):
    got = _convert(spark, DATE_CASES, cast_date)
    assert got.pop(None) is None
    assert got == DATE_CASES


def test_trim_only_spaces(spark):
    cases = {" a ": "a", "   ": "", "\ta\n": "\ta\n", " a ": " a ", "a  b": "a  b"}
    assert _convert(spark, cases, trim_spaces) | {None: None} == cases | {None: None}


def test_clean_order_dedupes_before_trim(spark):
    rows = [("1", "a"), ("1", "a"), ("1", " a"), ("2", None), ("3", "  "), ("4", "B"), ("4", "b")]
    df = spark.createDataFrame(rows, "aisle_id string, aisle string")
    out = sorted(tuple(r) for r in clean_table(df, SHOP_TABLES["aisles"]).collect())
    assert out == [("1", "a"), ("1", "a"), ("3", ""), ("4", "B"), ("4", "b")]


def test_rejects_balance(spark):
    rows = [("1", "a")] * 5 + [("2", None)] * 3 + [("3", "c")]
    df = spark.createDataFrame(rows, "aisle_id string, aisle string")
    spec = SHOP_TABLES["aisles"]
    counts = {r.reason: r.n_rows for r in cleaning_reject_counts(df, spec).collect()}
    assert counts == {"copy": 6, "missing_required": 1}
    rejected = sorted(tuple(r) for r in cleaning_rejects(df, spec).collect())
    assert rejected == [("1", "a", "copy")] * 4 + [("2", None, "copy")] * 2 + [("2", None, "missing_required")]
    assert df.count() - sum(counts.values()) == clean_table(df, spec).count()


def test_rejects_of_a_hot_row_spread_in_chunks(spark):
    df = spark.range(20000).select(F.lit("9").alias("aisle_id"), F.lit("x").alias("aisle"))
    rejected = cleaning_rejects(df, SHOP_TABLES["aisles"])
    assert rejected.count() == 19999


# Replies below are made up for the test: a good array, a single object, an
# empty array, copies of one reply, and each kind of rejected reply.
REPLIES = [
    (1, dt.date(2026, 1, 5), 200, '[{"product_id": 1, "date": "2026-01-05"}, {"product_id": 1, "date": "2026-01-05"}]'),
    (1, dt.date(2026, 1, 5), 200, '[{"product_id": 1, "date": "2026-01-05"}, {"product_id": 1, "date": "2026-01-05"}]'),
    (2, dt.date(2026, 1, 5), 200, '{"product_id": 2147483648, "date": "2026-1-5", "note": "late"}'),
    (3, dt.date(2026, 1, 6), 200, "[]"),
    (4, dt.date(2026, 1, 6), 500, '{"message": "internal server error"}'),
    (5, dt.date(2026, 1, 6), 200, '{"message": "none"}'),
    (6, dt.date(2026, 1, 6), 200, '[{"product_id": 3, "date": "2026-01-06"'),
    (7, dt.date(2026, 1, 6), 200, None),
    (8, dt.date(2026, 1, 6), 200, '[{"product_id": null, "date": null}, {"product_id": 99999999999999999999, "date": "x"}, {"product_id": 1.5, "date": "y"}]'),
    (9, dt.date(2026, 1, 6), 200, "[1, 2]"),
    (10, dt.date(2026, 1, 6), 401, "[]"),
]


def _replies(spark):
    return spark.createDataFrame(
        [(i, d, dt.datetime(2026, 1, 7, 8, 0), s, b) for i, d, s, b in REPLIES],
        "reply_id bigint, run_date date, fetched_at timestamp, status int, body string",
    )


def test_reply_validation(spark):
    got = {r.reply_id: (r.reason, r.accepted, r.n_records) for r in feed.validate_replies(_replies(spark)).collect()}
    assert got == {
        1: ("ok", True, 2), 2: ("ok", True, 1), 3: ("ok", True, 0), 4: ("bad_status", False, None),
        5: ("bad_shape", False, None), 6: ("unparsable", False, None), 7: ("unparsable", False, None),
        8: ("ok", True, 3), 9: ("bad_shape", False, None), 10: ("bad_status", False, None),
    }


def test_reply_records_and_silver(spark):
    recs = sorted(((r.reply_id, r.product_id, r.date, r.note) for r in feed.reply_records(_replies(spark)).collect()), key=repr)
    assert recs == sorted([
        (1, 1, "2026-01-05", None), (1, 1, "2026-01-05", None), (2, 2147483648, "2026-1-5", "late"),
        (8, None, None, None), (8, None, "x", None), (8, None, "y", None),
    ], key=repr)
    silver = feed.silver_oos(_replies(spark))
    assert silver.count() == 5
    typed = {(r.product_id, r.date) for r in feed.type_oos(silver).collect()}
    assert (None, dt.date(2026, 1, 5)) in typed and (1, dt.date(2026, 1, 5)) in typed
