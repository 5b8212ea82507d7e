"""Loader behaviour: names, types, validation and the table overview."""

import pytest
from pyspark.sql import types as T

from tests.conftest import data_dir
from tillroll.sources.tables import (
    RETAIL_TABLES,
    SchemaMismatchError,
    UnknownTableError,
    load_tables,
    read_table,
    table_overview,
)


def test_all_tables_load_with_declared_schema(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    assert list(tables) == list(RETAIL_TABLES)
    for df in tables.values():
        assert df.columns
        assert not all(isinstance(f.dataType, T.StringType) for f in df.schema.fields)
    lines = tables["transaction_lines"]
    assert isinstance(lines.schema["transaction_timestamp"].dataType, T.TimestampNTZType)
    assert isinstance(lines.schema["sales_value"].dataType, T.DoubleType)


def test_one_name_and_lists(spark):
    root = data_dir("sf0.001")
    assert list(load_tables(spark, root, "products")) == ["products"]
    assert list(load_tables(spark, root, ["products", "campaigns"])) == ["products", "campaigns"]
    assert list(load_tables(spark, root, ("coupons",))) == ["coupons"]
    assert load_tables(spark, root, []) == {}


def test_unknown_names_fail_before_reading(spark):
    with pytest.raises(UnknownTableError):
        load_tables(spark, "/nonexistent-folder", "nope")
    with pytest.raises((FileNotFoundError, KeyError)):
        load_tables(spark, "/nonexistent-folder", ["products", "nope"])


def test_non_iterable_argument_fails(spark):
    with pytest.raises(TypeError):
        load_tables(spark, data_dir("sf0.001"), 42)


def test_nan_becomes_null_and_types_are_checked(spark, tmp_path):
    folder = str(tmp_path)
    # Made-up rows for the test: one NaN price and an integer week stored as INT.
    spark.createDataFrame(
        [(1, 2, 3, 4, 1, float("nan"), 0.0, 0.0, 0.0, 1)],
        "household_id long, store_id long, basket_id long, product_id long, quantity long, "
        "sales_value double, retail_disc double, coupon_disc double, coupon_match_disc double, week int",
    ).selectExpr("*", "timestamp_ntz'2017-01-01 00:00:00' as transaction_timestamp").write.parquet(
        f"{folder}/transaction_lines.parquet"
    )
    df = read_table(spark, folder, "transaction_lines")
    row = df.collect()[0]
    assert row.sales_value is None
    assert isinstance(df.schema["week"].dataType, T.LongType)
    spark.createDataFrame([(1, "x")], "coupon_upc long, product_id string").write.parquet(
        f"{folder}/coupons.parquet"
    )
    with pytest.raises(SchemaMismatchError):
        read_table(spark, folder, "coupons")


def test_overview_counts_and_dedups_names(spark):
    root = data_dir("sf0.001")
    out = table_overview(spark, load_tables(spark, root, ["products", "products", "campaign_descriptions"]))
    rows = {r.table_name: r for r in out.collect()}
    assert set(rows) == {"products", "campaign_descriptions"}
    assert rows["products"].column_count == 7
    assert rows["campaign_descriptions"].size_class == "Small"
