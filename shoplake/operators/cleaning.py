"""Silver cleaning: exact-copy removal, required-column filter, label trim.

The order matters and is part of the contract of the silver layer: copies are
removed first (on the raw text), then rows missing the required column, then
the label loses its edge spaces.  So ``'a'`` and ``'a '`` both survive and can
end up equal; the key audit reports such keys later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.catalog import ShopTable
from shoplake.functions.text import trim_spaces
from shoplake.operators.replicate import expand_counts

# Names of the reasons a landed row does not reach silver.
COPY = "copy"
MISSING_REQUIRED = "missing_required"

#: Rows of a large table that one task groups at a time.
ROWS_AT_ONCE = 500_000


def gather_copies(
    df: DataFrame, columns: list[str] | None = None, rows: int | None = None, rows_at_once: int = ROWS_AT_ONCE
) -> DataFrame:
    """``df`` with rows that are equal in ``columns`` (all by default) in the same partition.

    Grouping rows right where they are read would keep the distinct rows of a
    whole file split in memory, however large the split.  Rows dealt out first
    are grouped a shuffle partition at a time; of a row repeated many times a
    task keeps only one.  If the number of ``rows`` is given, a large table gets
    as many partitions as it takes to group about ``rows_at_once`` in a task,
    but no more than Spark writes to without first collecting the rows of a
    whole file split in memory (``spark.shuffle.sort.bypassMergeThreshold``).
    """
    keys = columns or df.columns
    context = df.sparkSession.sparkContext
    if (rows or 0) > rows_at_once * context.defaultParallelism:
        most = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
        return df.repartition(max(1, min(-(-rows // rows_at_once), most)), *keys)
    return df.repartition(*keys)


def distinct_rows(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Keep one row of each group of rows equal in every column (NULL equals NULL), with one shuffle."""
    return gather_copies(df, rows=rows).dropDuplicates()


def filter_not_null(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def trim_text(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Strip leading and trailing U+0020 spaces of ``columns`` in place."""
    return df.withColumns({c: trim_spaces(c) for c in columns})


def clean_table(df: DataFrame, spec: ShopTable) -> DataFrame:
    """Landed table -> silver table by the table's cleaning rule."""
    out = distinct_rows(df, df.count())
    if spec.required:
        out = filter_not_null(out, [spec.required])
    if spec.label:
        out = trim_text(out, [spec.label])
    return out


def row_counts(df: DataFrame) -> DataFrame:
    """Each distinct row once, with its number of copies in ``_n``."""
    return gather_copies(df, rows=df.count()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def cleaning_reject_counts(df: DataFrame, spec: ShopTable | None) -> DataFrame:
    """Rows removed by cleaning per reason: ``reason, n_rows`` (reasons with 0 rows omitted).

    ``copy`` counts all but one row of each group of equal rows;
    ``missing_required`` counts surviving rows whose required column is NULL.
    One aggregate over the table, no row-level output.
    """
    groups = row_counts(df)
    required = spec.required if spec is not None else None
    missing = F.col(required).isNull() if required else F.lit(False)
    totals = groups.agg(
        F.sum(F.col("_n") - 1).alias(COPY),
        F.count_if(missing).alias(MISSING_REQUIRED),
    )
    report = totals.select(
        F.inline(
            F.array(
                F.struct(F.lit(COPY).alias("reason"), F.col(COPY).cast("bigint").alias("n_rows")),
                F.struct(F.lit(MISSING_REQUIRED).alias("reason"), F.col(MISSING_REQUIRED).cast("bigint").alias("n_rows")),
            )
        )
    )
    return report.where(F.col("n_rows") > 0)


def cleaning_rejects(df: DataFrame, spec: ShopTable | None) -> DataFrame:
    """The landed rows that cleaning removes, with the reason (``copy`` or ``missing_required``).

    Built from (row, count) groups: copies are re-expanded in bounded chunks
    (see :func:`shoplake.operators.replicate.expand_counts`), so a row copied
    millions of times is written by many tasks, never gathered in one.
    """
    cols = df.columns
    groups = row_counts(df)
    copies = expand_counts(groups.select(*cols, (F.col("_n") - 1).alias("_copies")), "_copies").select(
        *cols, F.lit(COPY).alias("reason")
    )
    if spec is None or not spec.required:
        return copies
    missing = groups.where(F.col(spec.required).isNull()).select(
        *cols, F.lit(MISSING_REQUIRED).alias("reason")
    )
    return copies.unionByName(missing)
