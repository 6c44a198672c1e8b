"""Text helpers for labels and raw export values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters that count as whitespace when profiling raw values: ASCII
# whitespace plus the no-break and other Unicode space separators.
_ANY_SPACE = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def has_edge_space(c: Column | str) -> Column:
    """True when the text starts or ends with a U+0020 space."""
    x = _col(c)
    return x.startswith(" ") | x.endswith(" ")


def is_blank(c: Column | str) -> Column:
    """True for non-empty text made only of whitespace (any kind)."""
    return _col(c).rlike(f"^{_ANY_SPACE}+$")


def has_edge_whitespace(c: Column | str) -> Column:
    """True when the text starts or ends with any whitespace character."""
    return _col(c).rlike(f"^{_ANY_SPACE}|{_ANY_SPACE}$")


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty text by NULL in every string column, as text landing does."""
    return df.select(
        [
            F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
