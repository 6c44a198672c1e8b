"""shoplake: a Spark library that turns a grocery chain's daily shop-database
snapshot and out-of-stock API feed into a typed, audited retail warehouse.

Layers: raw (as exported) -> bronze (landed CSV / JSON lines) -> silver
(cleaned Parquet) -> warehouse (typed dimension and fact tables published over
JDBC) -> key audit.  Every step is a DataFrame job; the table catalog in
:mod:`shoplake.catalog` drives the cleaning and typing rules.
"""

__all__ = ["catalog"]
