"""Column expressions (JVM-side, codegen-friendly) used by the operators."""

from shoplake.functions.casts import cast_date, cast_int, strip_whitespace, to_int_rule
from shoplake.functions.text import empty_as_null, trim_spaces

__all__ = [
    "cast_date",
    "cast_int",
    "empty_as_null",
    "strip_whitespace",
    "to_int_rule",
    "trim_spaces",
]
