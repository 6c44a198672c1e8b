"""Data-quality reports: key violations, conversion audits, cleaning effects, profiles.

All of them are single-pass aggregates per table, unioned; wide tables are
unpivoted with ``inline`` so one scan serves every column of a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.catalog import (
    DIMENSION_KEY,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    DIMENSIONS,
    LABEL_TABLES,
    OOS,
    SHOP_TABLES,
    WAREHOUSE_TABLES,
)
from shoplake.functions.casts import cast_date, cast_int
from shoplake.functions.text import has_edge_space, has_edge_whitespace, is_blank, trim_spaces
from shoplake.operators import integrity
from shoplake.operators.cleaning import distinct_rows, filter_not_null, row_counts
from shoplake.operators.schema import conversion
from shoplake.plans.reference_sql import SILVER_OOS_SQL, date_sql, int_sql, landed_sql, silver_sql, warehouse_sql
from shoplake.plans.warehouse import Snapshot
from shoplake.sources.snapshot import read_raw


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unpivot(df: DataFrame, columns: list[str], value_name: str) -> DataFrame:
    """One row per (input row, column): ``column_name, <value_name>``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias(value_name)) for c in columns])
    return df.select(F.inline(pairs))


# ---- keys ---------------------------------------------------------------------------------


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every NULL or repeated key value of the seven dimension primary keys."""
    return integrity.primary_key_violations(Snapshot(spark, folder).tables(DIMENSIONS))


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Every orphan value of the eight warehouse foreign keys, with its child row count."""
    return integrity.foreign_key_orphans(Snapshot(spark, folder).tables())


def duplicate_key_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension keys held by several rows, with how many distinct rows they carry."""
    s = Snapshot(spark, folder)
    parts = []
    for name in DIMENSIONS:
        key = DIMENSION_KEY[name]
        dim = s.table(name)
        # rows -> distinct rows with counts -> per key: rows and distinct rows
        versions = dim.groupBy(*dim.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = versions.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_variants")
        )
        parts.append(
            per_key.where(F.col("n_rows") > 1).select(
                F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "n_rows", "n_variants"
            )
        )
    return _union(parts)


# ---- conversions --------------------------------------------------------------------------


def _int_columns(table: str) -> tuple[str, list[str]]:
    for spec in WAREHOUSE_TABLES.values():
        if spec.source == table:
            return spec.name, [c for c, k in spec.schema if k == "int"]
    raise KeyError(table)


def int_cast_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw text of the integer columns, its converted value and row count."""
    s = Snapshot(spark, folder)
    parts = []
    for table in SHOP_TABLES:
        _, cols = _int_columns(table)
        counted = (
            _unpivot(s.silver(table), cols, "raw_text")
            .where(F.col("raw_text").isNotNull())
            .groupBy("column_name", "raw_text")
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        parts.append(
            counted.select(
                F.lit(table).alias("table_name"), "column_name", "raw_text",
                cast_int("raw_text").alias("value"), "n_rows",
            )
        )
    return _union(parts)


def date_cast_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw date text of the order lines and feed records, converted, with counts."""
    s = Snapshot(spark, folder)
    sources = [("shop_orders", s.silver("shop_orders"), "order_date"), (OOS, s.silver(OOS), "date")]
    parts = []
    for table, df, column in sources:
        counted = (
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("raw_text"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        parts.append(
            counted.select(
                F.lit(table).alias("table_name"), "raw_text", cast_date("raw_text").alias("value"), "n_rows"
            )
        )
    return _union(parts)


def cast_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per warehouse table and converted column: silver rows, NULL raw values, failed conversions."""
    s = Snapshot(spark, folder)
    parts = []
    for name, spec in WAREHOUSE_TABLES.items():
        raw = s.silver_behind(name)
        typed = spec.typed_columns
        kinds = dict(spec.schema)
        types = dict(raw.dtypes)
        both = raw.select(
            *[F.col(c).alias(f"r_{c}") for c in typed],
            *[conversion(c, kinds[c], types[c]).alias(f"t_{c}") for c in typed],
        )
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for c in typed:
            aggs += [
                F.count_if(F.col(f"r_{c}").isNull()).alias(f"null_{c}"),
                F.count_if(F.col(f"r_{c}").isNotNull() & F.col(f"t_{c}").isNull()).alias(f"fail_{c}"),
            ]
        totals = both.agg(*aggs)
        rows = F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"null_{c}").cast("bigint").alias("n_null_raw"),
                F.col(f"fail_{c}").cast("bigint").alias("n_failed"),
            )
            for c in typed
        ])
        parts.append(
            totals.select(F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint").alias("n_rows"), F.inline(rows))
            .select("table_name", "column_name", "n_rows", "n_null_raw", "n_failed")
        )
    return _union(parts)


# ---- cleaning effects and raw profiles ----------------------------------------------------


def label_trim_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Per label table: labels changed by trimming, blank after it, and other edge whitespace left."""
    s = Snapshot(spark, folder)
    parts = []
    for table in LABEL_TABLES:
        spec = SHOP_TABLES[table]
        before_trim = filter_not_null(distinct_rows(s.landed(table)), [spec.required])
        label = F.col(spec.label)
        trimmed = trim_spaces(label)
        parts.append(
            before_trim.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(has_edge_space(label)).alias("n_trimmed"),
                F.count_if(trimmed == "").alias("n_blank"),
                F.count_if(has_edge_whitespace(trimmed)).alias("n_other_edge"),
            ).select(F.lit(table).alias("table_name"), "n_rows", "n_trimmed", "n_blank", "n_other_edge")
        )
    return _union(parts)


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw shop column: NULL or empty, whitespace-only, and edge-whitespace values."""
    parts = []
    for table, spec in SHOP_TABLES.items():
        raw = read_raw(spark, folder, table)
        v = F.col("value")
        counted = _unpivot(raw, list(spec.columns), "value").groupBy("column_name").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(v.isNull() | (v == "")).alias("n_null"),
            F.count_if(is_blank(v)).alias("n_blank"),
            F.count_if(~is_blank(v) & has_edge_whitespace(v)).alias("n_padded"),
        )
        parts.append(counted.select(F.lit(table).alias("table_name"), "column_name", "n_rows", "n_null", "n_blank", "n_padded"))
    return _union(parts)


def exact_duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table: rows, distinct rows and rows that occur more than once."""
    s = Snapshot(spark, folder)
    parts = []
    for table in [*SHOP_TABLES, "oos_replies"]:
        df = s.replies if table == "oos_replies" else s.landed(table)
        parts.append(
            row_counts(df).agg(
                F.sum("_n").cast("bigint").alias("n_rows"),
                F.count(F.lit(1)).alias("n_distinct"),
                F.count_if(F.col("_n") > 1).alias("n_groups_repeated"),
            ).select(F.lit(table).alias("table_name"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                     "n_distinct", "n_groups_repeated")
        )
    return _union(parts)


# ---- cheap estimates ----------------------------------------------------------------------

# Relative standard deviation asked of the HyperLogLog++ sketches: small enough
# that estimates stay within 5% of the exact distinct count.
SKETCH_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values of every warehouse int column, with exact row counts.

    Columns are unpivoted and sketched per column name, so each aggregation
    buffer holds one sketch; a wide row of many sketches would leave
    whole-stage code generation and run several times slower.
    """
    s = Snapshot(spark, folder)
    parts = []
    for name, spec in WAREHOUSE_TABLES.items():
        cols = [c for c, k in spec.schema if k == "int"]
        t = s.table(name)
        n_rows = t.agg(F.count(F.lit(1))).scalar()
        sketched = _unpivot(t, cols, "value").groupBy("column_name").agg(
            F.approx_count_distinct("value", SKETCH_RSD).alias("approx_distinct")
        )
        parts.append(
            sketched.select(F.lit(name).alias("table_name"), "column_name", n_rows.alias("n_rows"), "approx_distinct")
        )
    return _union(parts)


# Small groups are exact up to hash collisions, which 2 ** 14 registers make rare.
CLIENT_SKETCH_BITS = 14


def approx_distinct_clients_per_store_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying clients per store and month, with exact line counts."""
    fct = Snapshot(spark, folder).table("fct_orders")
    lines = fct.where(F.col("store_id").isNotNull() & F.col("client_id").isNotNull() & F.col("order_date").isNotNull())
    return lines.groupBy("store_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", CLIENT_SKETCH_BITS)).alias("approx_clients"),
    )


def approx_quantity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line quantity per department."""
    from shoplake.plans.reports import with_product_attributes

    s = Snapshot(spark, folder)
    lines = with_product_attributes(
        s.table("fct_orders").where(F.col("quantity").isNotNull()), s.table("dim_products"), ["department_id"]
    )
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lines.groupBy("department_id").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q")).select(
        "department_id", "n_lines",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


# ---- the exact reports stated in SQL over the raw tables ---------------------------------


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{pk.name}' AS constraint_name, {pk.column} AS key_value,
  CASE WHEN {pk.column} IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS violation, count(*) AS n_rows
FROM ({warehouse_sql(pk.table)}) GROUP BY {pk.column} HAVING {pk.column} IS NULL OR count(*) > 1"""
    for pk in PRIMARY_KEYS
)

FOREIGN_KEY_ORPHANS_SQL = " UNION ALL ".join(
    f"""SELECT '{fk.name}' AS constraint_name, c.{fk.column} AS key_value, count(*) AS n_rows
FROM ({warehouse_sql(fk.table)}) c
WHERE c.{fk.column} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({warehouse_sql(fk.parent_table)}) p WHERE p.{fk.parent_column} = c.{fk.column})
GROUP BY c.{fk.column}"""
    for fk in FOREIGN_KEYS
)

DUPLICATE_KEY_VARIANTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {DIMENSION_KEY[name]} AS key_value, count(*) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM ({warehouse_sql(name)}) d
                         WHERE d.{DIMENSION_KEY[name]} = t.{DIMENSION_KEY[name]})) AS n_variants
FROM ({warehouse_sql(name)}) t WHERE {DIMENSION_KEY[name]} IS NOT NULL
GROUP BY {DIMENSION_KEY[name]} HAVING count(*) > 1"""
    for name in DIMENSIONS
)

INT_CAST_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS raw_text, {int_sql(c)} AS value,
  count(*) AS n_rows
FROM ({silver_sql(table)}) WHERE {c} IS NOT NULL GROUP BY {c}"""
    for table in SHOP_TABLES
    for c in _int_columns(table)[1]
)

DATE_CAST_VALUES_SQL = f"""
SELECT 'shop_orders' AS table_name, order_date AS raw_text, {date_sql('order_date')} AS value, count(*) AS n_rows
FROM ({silver_sql('shop_orders')}) WHERE order_date IS NOT NULL GROUP BY order_date
UNION ALL
SELECT 'oos', date, {date_sql('date')}, count(*) FROM ({SILVER_OOS_SQL}) WHERE date IS NOT NULL GROUP BY date"""


def _failure_sql(name: str) -> str:
    spec = WAREHOUSE_TABLES[name]
    if name == "fct_oos":
        source = f"SELECT product_id, date FROM ({SILVER_OOS_SQL}) WHERE run_date = (SELECT max(run_date) FROM oos_replies)"
        converted = {"product_id": "TRY_CAST(product_id AS INTEGER)", "date": date_sql("date")}
    else:
        source = silver_sql(spec.source)
        converted = {c: int_sql(c) if k == "int" else date_sql(c) for c, k in spec.schema if k != "string"}
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE {c} IS NULL) AS n_null_raw,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {converted[c]} IS NULL) AS n_failed
FROM ({source})"""
        for c in spec.typed_columns
    )


CAST_FAILURE_COUNTS_SQL = " UNION ALL ".join(_failure_sql(n) for n in WAREHOUSE_TABLES)

LABEL_TRIM_EFFECTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS n_rows,
  count(*) FILTER (WHERE {SHOP_TABLES[t].label} LIKE ' %' OR {SHOP_TABLES[t].label} LIKE '% ') AS n_trimmed,
  count(*) FILTER (WHERE trim({SHOP_TABLES[t].label}, ' ') = '') AS n_blank,
  count(*) FILTER (WHERE regexp_matches(trim({SHOP_TABLES[t].label}, ' '),
     '^[\\s\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{FEFF}}\\x0B]|[\\s\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{FEFF}}\\x0B]$')) AS n_other_edge
FROM (SELECT DISTINCT * FROM ({landed_sql(t)})) WHERE {SHOP_TABLES[t].required} IS NOT NULL"""
    for t in LABEL_TABLES
)

EXACT_DUPLICATE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, count(*) AS n_distinct,
  count(*) FILTER (WHERE n > 1) AS n_groups_repeated
FROM (SELECT count(*) AS n FROM ({src}) GROUP BY ALL_COLUMNS)"""
    .replace("GROUP BY ALL_COLUMNS", f"GROUP BY {cols}")
    for t, src, cols in [
        *[(t, landed_sql(t), ", ".join(SHOP_TABLES[t].columns)) for t in SHOP_TABLES],
        ("oos_replies", "SELECT * FROM oos_replies", "reply_id, run_date, fetched_at, status, body"),
    ]
)
