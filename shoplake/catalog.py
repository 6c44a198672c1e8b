"""Declarative table catalog: the shop tables, their cleaning rules, the
warehouse schemas and the warehouse keys.

Everything the stages do per table is looked up here, so adding a table means
adding a spec, not another copy of a cleaning block.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ShopTable:
    """A table of the shop database as its text export lands it (all strings)."""

    name: str
    columns: tuple[str, ...]
    required: str | None = None  # rows with NULL here are dropped by cleaning
    label: str | None = None  # free-text column whose edge spaces are trimmed


@dataclass(frozen=True)
class WarehouseTable:
    """A typed warehouse table built from one silver table.

    ``schema`` lists (column, kind) with kind in {'int', 'date', 'string'};
    columns of the silver table that are not listed pass through unchanged.
    """

    name: str
    source: str
    schema: tuple[tuple[str, str], ...]

    @property
    def typed_columns(self) -> list[str]:
        return [c for c, kind in self.schema if kind in ("int", "date")]


@dataclass(frozen=True)
class PrimaryKey:
    name: str
    table: str
    column: str


@dataclass(frozen=True)
class ForeignKey:
    name: str
    table: str
    column: str
    parent_table: str
    parent_column: str


# The eight shop tables, their required column and their trimmed label column.
SHOP_TABLES: dict[str, ShopTable] = {
    t.name: t
    for t in (
        ShopTable("shop_clients", ("id", "fullname", "location_area_id"), "fullname", "fullname"),
        ShopTable("store_types", ("store_type_id", "type"), "type", "type"),
        ShopTable(
            "products",
            ("product_id", "product_name", "aisle_id", "department_id"),
            "product_name",
            "product_name",
        ),
        ShopTable("aisles", ("aisle_id", "aisle"), "aisle", "aisle"),
        ShopTable("departments", ("department_id", "department"), "department", "department"),
        ShopTable("location_areas", ("area_id", "area"), "area", "area"),
        ShopTable("stores", ("store_id", "location_area_id", "store_type_id")),
        ShopTable(
            "shop_orders",
            ("order_id", "product_id", "client_id", "store_id", "quantity", "order_date"),
            "product_id",
            None,
        ),
    )
}

LABEL_TABLES = [t.name for t in SHOP_TABLES.values() if t.label]

# Name of the out-of-stock feed in the bronze and silver layers.
OOS = "oos"

# Silver out-of-stock record schema (one row per distinct record per run date).
SILVER_OOS_SCHEMA = "run_date date, product_id bigint, date string, note string"

# The nine warehouse tables and the columns each one types.
WAREHOUSE_TABLES: dict[str, WarehouseTable] = {
    t.name: t
    for t in (
        WarehouseTable("dim_clients", "shop_clients",
                       (("id", "int"), ("fullname", "string"), ("location_area_id", "int"))),
        WarehouseTable("dim_store_types", "store_types",
                       (("store_type_id", "int"), ("type", "string"))),
        WarehouseTable("dim_products", "products",
                       (("product_id", "int"), ("product_name", "string"),
                        ("aisle_id", "int"), ("department_id", "int"))),
        WarehouseTable("dim_aisles", "aisles", (("aisle_id", "int"), ("aisle", "string"))),
        WarehouseTable("dim_departments", "departments",
                       (("department_id", "int"), ("department", "string"))),
        WarehouseTable("dim_location_areas", "location_areas",
                       (("area_id", "int"), ("area", "string"))),
        WarehouseTable("dim_stores", "stores",
                       (("store_id", "int"), ("location_area_id", "int"), ("store_type_id", "int"))),
        WarehouseTable("fct_orders", "shop_orders",
                       (("order_id", "int"), ("product_id", "int"), ("client_id", "int"),
                        ("store_id", "int"), ("quantity", "int"), ("order_date", "date"))),
        WarehouseTable("fct_oos", OOS, (("product_id", "int"), ("date", "date"))),
    )
}

DIMENSIONS = [n for n in WAREHOUSE_TABLES if n.startswith("dim_")]

# Warehouse constraint names, as the warehouse DDL names them.
PRIMARY_KEYS: tuple[PrimaryKey, ...] = (
    PrimaryKey("dim_aisles_pk", "dim_aisles", "aisle_id"),
    PrimaryKey("products_pk", "dim_products", "product_id"),
    PrimaryKey("clients_pkey", "dim_clients", "id"),
    PrimaryKey("stores_pkey", "dim_stores", "store_id"),
    PrimaryKey("departments_pk", "dim_departments", "department_id"),
    PrimaryKey("location_areas_pkey", "dim_location_areas", "area_id"),
    PrimaryKey("store_types_pkey", "dim_store_types", "store_type_id"),
)

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("orders_clients_id_fk", "fct_orders", "client_id", "dim_clients", "id"),
    ForeignKey("orders_products_id_fk", "fct_orders", "product_id", "dim_products", "product_id"),
    ForeignKey("products_department_id_fk", "dim_products", "department_id",
               "dim_departments", "department_id"),
    ForeignKey("products_aisle_id_fk", "dim_products", "aisle_id", "dim_aisles", "aisle_id"),
    ForeignKey("stores_id_fk", "fct_orders", "store_id", "dim_stores", "store_id"),
    ForeignKey("stores_location_areas_id_fk", "dim_stores", "location_area_id",
               "dim_location_areas", "area_id"),
    ForeignKey("stores_types_store_id_fk", "dim_stores", "store_type_id",
               "dim_store_types", "store_type_id"),
    ForeignKey("oos_product_id_fk", "fct_oos", "product_id", "dim_products", "product_id"),
)

# Key column of each dimension (its primary key column).
DIMENSION_KEY = {pk.table: pk.column for pk in PRIMARY_KEYS}
