"""Typing a silver table by a declared warehouse schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.casts import cast_date, cast_int


class MissingColumnError(ValueError):
    """A declared column is absent from the table being typed."""


def conversion(column: str, kind: str, source_type: str):
    """The expression that converts ``column`` (of ``source_type``) to ``kind``."""
    c = F.col(column)
    if kind == "int":
        # Integers already typed by a JSON reader are narrowed, text goes through the rule.
        if source_type in ("bigint", "int", "smallint", "tinyint"):
            return c.try_cast("int")
        return cast_int(c)
    if kind == "date":
        return c if source_type == "date" else cast_date(c)
    if kind == "string":
        return c.cast("string")
    raise ValueError(f"unknown column kind {kind!r} for {column}")


def apply_schema(df: DataFrame, schema) -> DataFrame:
    """Convert the declared columns in place; other columns pass through in their place.

    ``schema`` is a sequence of (column, kind) pairs with kind 'int', 'date' or
    'string'.  A declared column missing from ``df`` raises
    :class:`MissingColumnError` instead of silently producing NULLs.
    """
    types = dict(df.dtypes)
    missing = [c for c, _ in schema if c not in types]
    if missing:
        raise MissingColumnError(f"columns {missing} are declared but missing; table has {df.columns}")
    return df.withColumns({c: conversion(c, kind, types[c]) for c, kind in schema})
