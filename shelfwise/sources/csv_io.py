"""Headered CSV exchange for the star schema and the flat order export.

Readers bind columns **by header name**, never by position: the file is read
with every column as text, the header is checked against the required columns
(a missing one fails the read and is named), and only then are the known
columns renamed to snake_case and cast to their declared types. Unknown extra
columns are dropped. Writers keep blanks and case, write nulls as empty fields
and dates as yyyy-MM-dd, and replace earlier output at the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.tables import SCHEMAS

# Source headers of each exported star table, mapped to the library's column names.
STAR_HEADERS: dict[str, dict[str, str]] = {
    "fact_sales": {
        "OrderDate": "order_date", "OrderID": "order_id", "SKU": "sku", "Store": "store", "Channel": "channel",
        "Units": "units", "Sales": "sales", "DiscountAmt": "discount_amt", "GrossMarginAmt": "gross_margin_amt",
        "ReturnFlag": "return_flag", "UnitPrice": "unit_price", "DiscountRate": "discount_rate",
    },
    "sku_dim": {"SKU": "sku", "Category": "category", "Brand": "brand", "BasePrice": "base_price",
                "BaseMarginRate": "base_margin_rate", "SKUName": "sku_name"},
    "store_dim": {"Store": "store", "Region": "region", "StoreName": "store_name", "OpenedOn": "opened_on"},
    "stock_snapshots": {"SnapshotDate": "snapshot_date", "SKU": "sku", "Store": "store",
                        "OnHandUnits": "on_hand_units"},
    "calendar": {"Date": "date", "Year": "year", "Month": "month", "MonthName": "month_name",
                 "WeekOfYear": "week_of_year", "WeekStart": "week_start", "DayName": "day_name"},
    "channel": {"Channel": "channel"},
}

# Headers a star table must carry; the others are optional.
STAR_REQUIRED: dict[str, tuple[str, ...]] = {
    "fact_sales": ("OrderDate", "OrderID", "SKU", "Store", "Channel", "Units", "Sales", "DiscountAmt",
                   "GrossMarginAmt", "ReturnFlag"),
    "sku_dim": ("SKU", "Category", "Brand", "BasePrice"),
    "store_dim": ("Store", "Region"),
    "stock_snapshots": ("SnapshotDate", "SKU", "Store", "OnHandUnits"),
    "calendar": ("Date", "WeekStart"),
    "channel": ("Channel",),
}

# Headers of the flat order export.
FLAT_ORDER_HEADERS: dict[str, str] = {
    "Order ID": "order_id", "Order Date": "order_date", "Segment": "segment", "Region": "region",
    "Category": "category", "Sub Category": "sub_category", "Ship Mode": "ship_mode",
    "Customer Name": "customer_name", "Sales": "sales", "Quantity": "quantity", "Discount": "discount",
    "Profit": "profit",
}

CALENDAR_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("month_name", T.StringType()),
    T.StructField("week_of_year", T.IntegerType()), T.StructField("week_start", T.DateType()),
    T.StructField("day_name", T.StringType()),
])
CHANNEL_SCHEMA = T.StructType([T.StructField("channel", T.StringType())])

# A quote inside a quoted text is written twice, as other CSV tools read and write it.
QUOTING = {"quote": '"', "escape": '"'}
# Tables whose free text may hold line breaks; their files are read whole, the others in splits.
FREE_TEXT = ("sku_dim", "store_dim")

READ_OPTIONS = {"header": "true", "inferSchema": "false", "mode": "FAILFAST",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", **QUOTING}
WRITE_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd",
                 "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", **QUOTING}


class MissingColumnsError(ValueError):
    """A CSV file lacks required columns; the message names them."""


def _schema(table: str) -> T.StructType:
    """Declared schema of a star table, including the derived calendar and channel tables."""
    if table == "calendar":
        return CALENDAR_SCHEMA
    if table == "channel":
        return CHANNEL_SCHEMA
    return SCHEMAS[table]


def read_csv_by_header(spark: SparkSession, path: str, headers: dict[str, str], schema: T.StructType,
                       required: tuple[str, ...] = (), multi_line: bool = False, partial: bool = False) -> DataFrame:
    """Read a headered CSV, binding columns by header name and casting to ``schema``.

    Columns of ``schema`` whose header is absent (and not required) come back null.
    A missing required column fails the read; with ``partial`` it is left out of the
    result instead, so that a later validation can report it with all other errors.
    ``multi_line`` allows quoted line breaks but makes each file one task.
    """
    raw = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)
    present = set(raw.columns)
    missing = [h for h in required if h not in present]
    if missing and not partial:
        raise MissingColumnsError(f"{path}: missing required column(s) {', '.join(missing)}")
    by_name = {v: k for k, v in headers.items()}
    cols = []
    for field in schema.fields:
        header = by_name.get(field.name)
        if header is not None and header in present:
            cols.append(F.col(f"`{header}`").cast(field.dataType).alias(field.name))
        elif header not in missing:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_star_table(spark: SparkSession, path: str, table: str, partial: bool = False) -> DataFrame:
    """Read one star table exported with the source's headers (``fact_sales`` without ingested_at)."""
    schema = _schema(table)
    headers = STAR_HEADERS[table]
    fields = [f for f in schema.fields if f.name in headers.values()]
    return read_csv_by_header(spark, path, headers, T.StructType(fields), STAR_REQUIRED[table],
                              multi_line=table in FREE_TEXT, partial=partial)


def read_flat_orders(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read the flat order export (headers with spaces) into typed snake_case columns.

    A large file is read in splits. Should quoted texts hold line breaks, the read fails
    and needs ``multi_line``, which makes each file one task."""
    return read_csv_by_header(spark, path, FLAT_ORDER_HEADERS, SCHEMAS["flat_orders"],
                              tuple(FLAT_ORDER_HEADERS), multi_line=multi_line)


def with_headers(df: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Rename library columns back to the source's headers (columns without one are dropped)."""
    return df.select(*[F.col(name).alias(header) for header, name in headers.items() if name in df.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write headered CSV text, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


LOAD_STAR_CSV_SQL = """
SELECT order_date, order_id, sku, store, channel, units, sales, discount_amt, gross_margin_amt, return_flag,
       unit_price, discount_rate FROM fact_sales
"""

LOAD_FLAT_ORDERS_CSV_SQL = "SELECT * FROM flat_orders"


# File or folder names of the star tables in a CSV export, by table.
STAR_EXPORT_NAMES = {"sku_dim": "DimSKU", "store_dim": "DimStore", "fact_sales": "FactSales",
                     "stock_snapshots": "FactInventorySnapshot", "calendar": "DimDate", "channel": "DimChannel"}


def read_star_csv(spark: SparkSession, folder: str, partial: bool = False) -> dict[str, DataFrame]:
    """Read all six star tables of a CSV export folder (``DimSKU``, ``DimStore``,
    ``FactSales``, ``FactInventorySnapshot``, ``DimDate``, ``DimChannel``; each a
    file or a folder of part files), bound by header name and typed. With ``partial``,
    a table that lacks required columns is read without them."""
    base = folder.rstrip("/")
    return {table: read_star_table(spark, f"{base}/{name}", table, partial)
            for table, name in STAR_EXPORT_NAMES.items()}
