"""Typed table schemas and Parquet loading for the retail star schema.

Tables are read lazily; Catalyst prunes columns and pushes filters into the
Parquet scan, so a job that needs two columns of the sales fact reads two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 4)

SCHEMAS: dict[str, T.StructType] = {
    "sku_dim": T.StructType([
        T.StructField("sku", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("base_price", MONEY),
        T.StructField("base_margin_rate", RATE),
        T.StructField("sku_name", T.StringType()),
    ]),
    "store_dim": T.StructType([
        T.StructField("store", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("opened_on", T.DateType()),
    ]),
    "fact_sales": T.StructType([
        T.StructField("order_date", T.DateType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("units", T.LongType()),
        T.StructField("sales", MONEY),
        T.StructField("discount_amt", MONEY),
        T.StructField("gross_margin_amt", MONEY),
        T.StructField("return_flag", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("discount_rate", RATE),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    "stock_snapshots": T.StructType([
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("sku", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField("on_hand_units", T.LongType()),
    ]),
    "stock_openings": T.StructType([
        T.StructField("sku", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField("opening_date", T.DateType()),
        T.StructField("opening_units", T.LongType()),
    ]),
    "stock_receipts": T.StructType([
        T.StructField("receipt_id", T.LongType()),
        T.StructField("receipt_date", T.DateType()),
        T.StructField("sku", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField("received_units", T.LongType()),
        T.StructField("posted_at", T.TimestampType()),
    ]),
    "pos_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("units", T.LongType()),
        T.StructField("price_multiplier", T.DoubleType()),
        T.StructField("promo_rate", T.DoubleType()),
        T.StructField("margin_adjustment", T.DoubleType()),
    ]),
    "flat_orders": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("segment", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("sales", MONEY),
        T.StructField("quantity", T.LongType()),
        T.StructField("discount", RATE),
        T.StructField("profit", MONEY),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    """Path of ``<name>.parquet`` (a file or a folder of part files) in a folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Star:
    """The sales and stock star schema as lazy DataFrames."""

    sku_dim: DataFrame
    store_dim: DataFrame
    fact_sales: DataFrame
    stock_snapshots: DataFrame


def read_star(spark: SparkSession, base_dir: str) -> Star:
    """The four star tables of a folder."""
    return Star(
        sku_dim=read_table(spark, base_dir, "sku_dim"),
        store_dim=read_table(spark, base_dir, "store_dim"),
        fact_sales=read_table(spark, base_dir, "fact_sales"),
        stock_snapshots=read_table(spark, base_dir, "stock_snapshots"),
    )


def table_stream_path(base_dir: str, name: str) -> str:
    """Path pattern for reading a table as a file stream.

    The one-character class makes the path a glob, which the file stream source
    accepts whether ``<name>.parquet`` is a single file or a folder of part files."""
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"
