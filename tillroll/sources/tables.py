"""Declared schemas and a validating Parquet loader for the retail tables.

Each table lives at ``<root>/<name>.parquet``. The loader resolves names before it
touches storage, reads only file footers to validate columns and types, and returns
lazy DataFrames: projections and filters applied later still reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ID = T.LongType()
_MONEY = T.DoubleType()
_TEXT = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Declared column names and Spark types of the eight retail tables, in stored order.
SCHEMAS: dict[str, T.StructType] = {
    "transaction_lines": _schema(
        ("household_id", _ID),
        ("store_id", _ID),
        ("basket_id", _ID),
        ("product_id", _ID),
        ("quantity", _ID),
        ("sales_value", _MONEY),
        ("retail_disc", _MONEY),
        ("coupon_disc", _MONEY),
        ("coupon_match_disc", _MONEY),
        ("week", _ID),
        ("transaction_timestamp", T.TimestampNTZType()),
    ),
    "demographics": _schema(
        ("household_id", _ID),
        ("age", _TEXT),
        ("income", _TEXT),
        ("home_ownership", _TEXT),
        ("marital_status", _TEXT),
        ("household_size", _TEXT),
        ("household_comp", _TEXT),
        ("kids_count", _TEXT),
    ),
    "products": _schema(
        ("product_id", _ID),
        ("manufacturer_id", _ID),
        ("department", _TEXT),
        ("brand", _TEXT),
        ("product_category", _TEXT),
        ("product_type", _TEXT),
        ("package_size", _TEXT),
    ),
    "campaigns": _schema(("campaign_id", _ID), ("household_id", _ID)),
    "campaign_descriptions": _schema(
        ("campaign_id", _ID),
        ("campaign_type", _TEXT),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
    ),
    "coupons": _schema(("coupon_upc", _ID), ("product_id", _ID), ("campaign_id", _ID)),
    "coupon_redemptions": _schema(
        ("household_id", _ID),
        ("coupon_upc", _ID),
        ("campaign_id", _ID),
        ("redemption_date", T.DateType()),
    ),
    "promotions": _schema(
        ("product_id", _ID),
        ("store_id", _ID),
        ("display_location", _TEXT),
        ("mailer_location", _TEXT),
        ("week", _ID),
    ),
}

RETAIL_TABLES: tuple[str, ...] = tuple(SCHEMAS)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType) + _INTEGRAL


class UnknownTableError(FileNotFoundError, KeyError):
    """Raised when a requested table is not one of the retail tables."""


class SchemaMismatchError(ValueError):
    """Raised when a stored table lacks a declared column or has an incompatible type."""


def _resolve_names(which: str | Iterable[str] | None) -> list[str]:
    if which is None:
        names = list(RETAIL_TABLES)
    elif isinstance(which, str):
        names = [which]
    elif isinstance(which, Iterable) and not isinstance(which, (bytes, bytearray)):
        names = list(which)
        if not all(isinstance(n, str) for n in names):
            raise TypeError("table names must be strings")
    else:
        raise TypeError(f"expected a table name or a list of names, got {type(which).__name__}")
    unknown = [n for n in names if n not in SCHEMAS]
    if unknown:
        raise UnknownTableError(f"unknown retail table(s): {', '.join(map(str, unknown))}")
    # A name asked for twice is loaded once, in first-seen order.
    return list(dict.fromkeys(names))


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.LongType):
        return isinstance(stored, _INTEGRAL)
    if isinstance(declared, T.DoubleType):
        return isinstance(stored, _FRACTIONAL)
    if isinstance(declared, T.StringType):
        return isinstance(stored, (T.StringType, T.VarcharType, T.CharType))
    if isinstance(declared, T.DateType):
        return isinstance(stored, T.DateType)
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(stored, (T.TimestampNTZType, T.TimestampType))
    return stored == declared


def conform(column: str, stored: T.DataType, declared: T.DataType) -> Column:
    c = F.col(column)
    if stored != declared:
        c = c.cast(declared)
    if isinstance(declared, T.DoubleType):
        # A floating not-a-number is a missing value.
        c = F.nanvl(c, F.lit(None).cast(declared))
    return c.alias(column)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one retail table with its declared schema.

    Only the footer is read here. Missing columns and incompatible types fail at once;
    compatible types are cast, NaN becomes null and undeclared columns are not exposed.
    """
    _resolve_names(name)
    declared = SCHEMAS[name]
    raw = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    stored = {f.name: f.dataType for f in raw.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in stored]
    if missing:
        raise SchemaMismatchError(f"{name}: missing column(s) {', '.join(missing)}")
    bad = [
        f"{f.name} ({stored[f.name].simpleString()} is not {f.dataType.simpleString()})"
        for f in declared.fields
        if not _compatible(stored[f.name], f.dataType)
    ]
    if bad:
        raise SchemaMismatchError(f"{name}: incompatible column type(s) {', '.join(bad)}")
    return raw.select(*[conform(f.name, stored[f.name], f.dataType) for f in declared.fields])


def load_tables(
    spark: SparkSession, root: str, which: str | Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Load retail tables by name: ``None`` for all eight, one name, or a list of names.

    Names are checked before any file is opened, so a bad name fails the job at once.
    """
    names = _resolve_names(which)
    return {name: read_table(spark, root, name) for name in names}


def size_class(rows: Column) -> Column:
    """'Large' above a million rows, 'Medium' above ten thousand, else 'Small'."""
    return (
        F.when(rows > 1_000_000, "Large").when(rows > 10_000, "Medium").otherwise("Small")
    )


def table_overview(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, declared columns and size class per loaded table."""
    schema = "table_name STRING, row_count BIGINT, column_count INT"
    if not tables:
        return spark.createDataFrame([], schema + ", size_class STRING")
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("size_class", size_class(F.col("row_count")))
