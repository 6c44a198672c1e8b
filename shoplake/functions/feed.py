"""Parsing and validation of out-of-stock API replies, as Spark expressions.

A reply body is parsed once into a VARIANT (``try_parse_json``) and inspected
with variant functions, so validation and record extraction run in the JVM
without a Python round trip and without inferring a schema from the data.

A reply is accepted when its status is 200 and its body is a JSON array of
objects, or a single object, where every object has the keys ``product_id``
and ``date`` (their values may be null).  ``[]`` is accepted with no records.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rejection reasons, in the order they are tested.
BAD_STATUS = "bad_status"
UNPARSABLE = "unparsable"
BAD_SHAPE = "bad_shape"
OK = "ok"

REQUIRED_KEYS = ("product_id", "date")


def parsed(body: Column) -> Column:
    """The body as a VARIANT, or NULL when it is NULL or not valid JSON.

    The parser stops after the first value and ignores what follows it.  A body
    is therefore also parsed as the only element of an array and as the value
    of a key; text after the value breaks at least one of the two.
    """
    element = _as_array(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))))
    keyed = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return F.when((F.size(element) == 1) & keyed.isNotNull(), F.try_parse_json(body))


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _is_record(e: Column) -> Column:
    obj = _as_object(e)
    has_keys = F.lit(True)
    for key in REQUIRED_KEYS:
        has_keys = has_keys & F.map_contains_key(obj, key)
    return F.coalesce(obj.isNotNull() & has_keys, F.lit(False))


def elements(v: Column) -> Column:
    """The records of a parsed body: the array itself, or a one-element array for an object."""
    return F.when(_as_array(v).isNotNull(), _as_array(v)).when(
        _as_object(v).isNotNull(), F.array(v)
    )


def reply_reason(status: Column, body: Column) -> Column:
    """'bad_status', 'unparsable', 'bad_shape' or 'ok' for one landed reply."""
    v = parsed(body)
    records = elements(v)
    well_formed = records.isNotNull() & F.coalesce(F.forall(records, _is_record), F.lit(False))
    return (
        F.when(status.isNull() | (status != 200), F.lit(BAD_STATUS))
        .when(v.isNull(), F.lit(UNPARSABLE))
        .when(~well_formed, F.lit(BAD_SHAPE))
        .otherwise(F.lit(OK))
    )


def record_product_id(e: Column) -> Column:
    """A JSON integer as bigint; null, non-integer or beyond 64 bits gives NULL."""
    field = _as_object(e)["product_id"]
    return F.when(F.schema_of_variant(field) == "BIGINT", F.try_variant_get(field, "$", "bigint"))


def record_text(e: Column, key: str) -> Column:
    """A field of a record as text as it was sent; null or absent gives NULL."""
    return F.try_variant_get(_as_object(e)[key], "$", "string")


def record_json(e: Column) -> Column:
    """The record as one line of JSON text, all keys kept."""
    return F.to_json(e)


def other_keys(e: Column, keys: Iterable[str]) -> Column:
    """All keys of a record but ``keys``, with their values, as JSON text in the order of the keys; NULL if none."""
    others = F.map_filter(_as_object(e), lambda key, _: ~key.isin(list(keys)))
    return F.when(F.size(others) > 0, F.to_json(others))
