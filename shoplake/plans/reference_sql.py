"""SQL fragments that state the cleaning and typing rules for DuckDB.

They are the independent statement of what the silver and warehouse tables
hold, used by the SQL constants next to each query to check the Spark jobs
over the same raw tables (registered as views under their table names).
"""

from __future__ import annotations

from shoplake.catalog import SHOP_TABLES, WAREHOUSE_TABLES

# ASCII whitespace stripped around ids, quantities and dates.
_WS = r"[ \t\n\r\f\x0B]"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def int_sql(x: str) -> str:
    """Integer rule: sign, digits, optional fraction; truncated; NULL outside 32 bits."""
    t = strip_sql(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || '0' || regexp_extract({t}, '^[+-]?([0-9]*)', 1) AS INTEGER) END)"
    )


def date_sql(x: str) -> str:
    """Date rule: 'YYYY-M-D' with optional ' ...' or 'T...' suffix, or 'YYYY-MM', or 'YYYY'."""
    t = strip_sql(x)
    y = f"regexp_extract({t}, '^([0-9]{{4}})', 1)"
    m = f"regexp_extract({t}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1)"
    d = f"regexp_extract({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T](.|\\n)*)?') "
        f"THEN TRY_CAST({y} || '-' || {m} || '-' || {d} AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}(-[0-9]{{1,2}})?') "
        f"THEN TRY_CAST({y} || '-' || coalesce(nullif({m}, ''), '1') || '-1' AS DATE) END)"
    )


def landed_sql(table: str) -> str:
    """The table as bronze landing yields it: empty text becomes NULL."""
    cols = ", ".join(f"nullif({c}, '') AS {c}" for c in SHOP_TABLES[table].columns)
    return f"SELECT {cols} FROM {table}"


def silver_sql(table: str) -> str:
    """Copies removed, rows without the required column dropped, label spaces trimmed."""
    spec = SHOP_TABLES[table]
    cols = ", ".join(
        f"trim({c}, ' ') AS {c}" if c == spec.label else c for c in spec.columns
    )
    where = f" WHERE {spec.required} IS NOT NULL" if spec.required else ""
    return f"SELECT {cols} FROM (SELECT DISTINCT * FROM ({landed_sql(table)})){where}"


def typed_sql(name: str) -> str:
    """A warehouse dimension or the order fact, typed from its silver table."""
    spec = WAREHOUSE_TABLES[name]
    exprs = []
    for c, kind in spec.schema:
        if kind == "int":
            exprs.append(f"{int_sql(c)} AS {c}")
        elif kind == "date":
            exprs.append(f"{date_sql(c)} AS {c}")
        else:
            exprs.append(c)
    return f"SELECT {', '.join(exprs)} FROM ({silver_sql(spec.source)})"


# Distinct replies, their validity and their records, for the feed tables.
REPLIES_SQL = "SELECT DISTINCT ON (reply_id) * FROM oos_replies"

REPLY_CHECK_SQL = f"""
SELECT reply_id, run_date, fetched_at, status, body,
  CASE WHEN status IS NULL OR status <> 200 THEN 'bad_status'
       WHEN body IS NULL OR NOT json_valid(body) THEN 'unparsable'
       WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$.product_id') AND json_exists(body, '$.date') THEN 'ok'
       WHEN json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(
              CAST(json_extract(body, '$[*]') AS JSON[]),
              lambda e: json_type(e) = 'OBJECT' AND json_exists(e, '$.product_id') AND json_exists(e, '$.date'))), true) THEN 'ok'
       ELSE 'bad_shape' END AS reason
FROM ({REPLIES_SQL})
"""

RECORDS_SQL = f"""
SELECT reply_id, run_date, fetched_at,
  CASE WHEN json_type(e, '$.product_id') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(e, '$.product_id') AS BIGINT) END AS product_id,
  json_extract_string(e, '$.date') AS date,
  json_extract_string(e, '$.note') AS note
FROM (
  SELECT reply_id, run_date, fetched_at,
    unnest(CASE WHEN json_type(body) = 'ARRAY' THEN CAST(json_extract(body, '$[*]') AS JSON[])
                ELSE [CAST(body AS JSON)] END) AS e
  FROM ({REPLY_CHECK_SQL}) WHERE reason = 'ok'
)
"""

SILVER_OOS_SQL = f"SELECT DISTINCT run_date, product_id, date, note FROM ({RECORDS_SQL})"

FCT_OOS_SQL = f"""
SELECT TRY_CAST(product_id AS INTEGER) AS product_id, {date_sql('date')} AS date, note
FROM ({SILVER_OOS_SQL}) WHERE run_date = (SELECT max(run_date) FROM oos_replies)
"""

FCT_OOS_ALL_DATES_SQL = f"""
SELECT run_date, TRY_CAST(product_id AS INTEGER) AS product_id, {date_sql('date')} AS date, note
FROM ({SILVER_OOS_SQL})
"""


def warehouse_sql(name: str) -> str:
    return FCT_OOS_SQL if name == "fct_oos" else typed_sql(name)
