"""Resolve a fact's dimension attribute when the dimension may repeat keys.

The warehouse keeps every silver row, so a dimension key can occur in several
rows (re-exports, renames).  An attribute is attached to a fact line only when
it is unambiguous: the single distinct non-NULL value among the dimension
rows with that key.  No value, or several, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def single_valued(dim: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per non-NULL ``key`` with each attribute resolved or NULL.

    The result has at most one row per key, so joining it to a fact never
    multiplies fact lines; it is as large as the key domain of the dimension,
    and adaptive execution broadcasts it when its measured size allows.
    """
    aggs = []
    for a in attributes:
        aggs += [F.count_distinct(a).alias(f"_nd_{a}"), F.min(a).alias(f"_v_{a}")]
    grouped = dim.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    return grouped.select(
        key, *[F.when(F.col(f"_nd_{a}") == 1, F.col(f"_v_{a}")).alias(a) for a in attributes]
    )


def attach(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, attributes: list[str]) -> DataFrame:
    """Left-join resolved attributes onto ``fact`` by ``fact_key``."""
    resolved = single_valued(dim, dim_key, attributes).withColumnRenamed(dim_key, "_dim_key")
    joined = fact.join(resolved, fact[fact_key] == resolved["_dim_key"], "left")
    return joined.drop("_dim_key")
