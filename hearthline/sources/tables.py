"""Declared schemas, keys and relationships of the twelve insurer tables.

Every table is read with its declared schema, never an inferred one, so zip
codes stay text and money stays decimal(19,4).  The order of ``TABLE_ORDER``
is a valid load order: each table comes after the tables it refers to.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAX_TEXT = 40  # every string column is declared as text of at most 40 characters
MONEY = T.DecimalType(19, 4)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    text: bool = False  # text keys compare on lower case without trailing blanks

    @property
    def rule(self) -> str:
        """Rule name used when a batch breaks this relationship."""
        base = self.column[:-3] if self.column.endswith("_id") else self.column
        return f"foreign_key_{base}"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    identity: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def string_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, T.StringType)]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType

    def is_text(self, column: str) -> bool:
        return isinstance(self.type_of(column), T.StringType)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, I, S, D, F = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.DoubleType()

TABLES: dict[str, TableSpec] = {
    "customer_source": TableSpec(
        "customer_source",
        _schema(("customer_source_id", L), ("source_name", S)),
        key=("customer_source_id",), identity="customer_source_id"),
    "community_environment": TableSpec(
        "community_environment",
        _schema(("zipcode", S), ("crime_rate", I), ("population", I),
                ("earthquake_rate", I), ("fire_rate", I), ("flood_freq", I)),
        key=("zipcode",)),
    "coverage_options": TableSpec(
        "coverage_options",
        _schema(("coverage_id", L), ("coverage_name", S)),
        key=("coverage_id",), identity="coverage_id"),
    "address": TableSpec(
        "address",
        _schema(("address_id", L), ("address_line1", S), ("address_line2", S),
                ("city", S), ("state", S), ("zipcode", S)),
        key=("address_id",), identity="address_id",
        foreign_keys=(ForeignKey("zipcode", "community_environment", "zipcode", text=True),)),
    "house_info": TableSpec(
        "house_info",
        _schema(("house_id", L), ("build_year", I), ("renovated_year", I), ("floors", I),
                ("house_area", I), ("replacement_cost", MONEY), ("construction_type", S),
                ("address_id", L), ("condition_level", I), ("main_road_distance", F),
                ("fire_station_distance", F), ("river_distance", F)),
        key=("house_id",), identity="house_id",
        foreign_keys=(ForeignKey("address_id", "address", "address_id"),)),
    "internal_possession": TableSpec(
        "internal_possession",
        _schema(("house_id", L), ("item_name", S), ("value", MONEY)),
        key=("house_id", "item_name"),
        foreign_keys=(ForeignKey("house_id", "house_info", "house_id"),)),
    "security_system": TableSpec(
        "security_system",
        _schema(("house_id", L), ("system_type", S)),
        key=("house_id", "system_type"),
        foreign_keys=(ForeignKey("house_id", "house_info", "house_id"),)),
    "customer_info": TableSpec(
        "customer_info",
        _schema(("customer_id", L), ("ssn", S), ("first_name", S), ("middle_name", S),
                ("last_name", S), ("sex", S), ("birth_date", D), ("address_id", L),
                ("phone", S), ("smoking", S), ("highest_education", S), ("credit_score", I),
                ("credit_date", D), ("customer_source_id", L)),
        key=("customer_id",), identity="customer_id",
        foreign_keys=(ForeignKey("address_id", "address", "address_id"),
                      ForeignKey("customer_source_id", "customer_source", "customer_source_id"))),
    "case_portal": TableSpec(
        "case_portal",
        _schema(("case_id", L), ("customer_id", L), ("house_id", L), ("start_date", D),
                ("end_date", D), ("deductible_amount", I), ("limit", I)),
        key=("case_id",), identity="case_id",
        foreign_keys=(ForeignKey("customer_id", "customer_info", "customer_id"),
                      ForeignKey("house_id", "house_info", "house_id"))),
    "case_coverage": TableSpec(
        "case_coverage",
        _schema(("case_id", L), ("coverage_id", L)),
        key=("case_id", "coverage_id"),
        foreign_keys=(ForeignKey("case_id", "case_portal", "case_id"),
                      ForeignKey("coverage_id", "coverage_options", "coverage_id"))),
    "claim_history": TableSpec(
        "claim_history",
        _schema(("claim_id", L), ("house_id", L), ("customer_id", L), ("claim_date", D)),
        key=("claim_id",), identity="claim_id",
        foreign_keys=(ForeignKey("house_id", "house_info", "house_id"),
                      ForeignKey("customer_id", "customer_info", "customer_id"))),
    "payment": TableSpec(
        "payment",
        _schema(("payment_id", L), ("claim_id", L), ("coverage_id", L),
                ("amount_paid", MONEY), ("payment_status", S)),
        key=("payment_id",), identity="payment_id",
        foreign_keys=(ForeignKey("claim_id", "claim_history", "claim_id"),
                      ForeignKey("coverage_id", "coverage_options", "coverage_id"))),
}

TABLE_ORDER: tuple[str, ...] = tuple(TABLES)

# Lists and feeds from other systems.  They are read like tables, but are not loaded or audited.
FEEDS: dict[str, T.StructType] = {
    "coverage_price": _schema(("price_id", L), ("coverage_id", L), ("valid_from", D), ("yearly_price", MONEY)),
    "email_directory": _schema(("business_entity_id", L), ("email_address", S)),
    "journal": _schema(("entry_id", L), ("entry_date", D), ("claim_id", L), ("payment_id", L),
                       ("customer_source_id", L), ("amount", MONEY)),
    "possession_change": _schema(("change_id", L), ("house_id", L), ("item_name", S), ("action", S),
                                 ("value", MONEY)),
}

# The lookup tables hold a fixed catalogue and do not grow with the business.
LOOKUP_TABLES = ("customer_source", "coverage_options", "community_environment")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table or feed from ``root/<name>.parquet`` with its declared schema."""
    schema = TABLES[name].schema if name in TABLES else FEEDS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables and feeds under one folder: ``Tables(spark, root).payment``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or (name not in TABLES and name not in FEEDS):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in TABLE_ORDER}
