"""Data-quality checks: required columns, sign checks, orphans, repeats, lateness and nulls.

Each check is one aggregate pass per table; only the small summary rows (one per
check or per column) are ever produced, never the offending fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.expr import money_sum0, utc_date

# Required columns of each star table; extra columns pass.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "sku_dim": ("sku", "category", "brand", "base_price"),
    "store_dim": ("store", "region"),
    "fact_sales": ("order_date", "order_id", "sku", "store", "channel", "units", "sales", "discount_amt",
                   "gross_margin_amt", "return_flag"),
    "stock_snapshots": ("snapshot_date", "sku", "store", "on_hand_units"),
    "calendar": ("date", "week_start"),
    "channel": ("channel",),
}

# Sign checks: (table, column, check name). Nulls pass; a check is skipped when its column is absent.
SIGN_CHECKS = (
    ("fact_sales", "units", "negative_units"),
    ("fact_sales", "sales", "negative_sales"),
    ("stock_snapshots", "on_hand_units", "negative_on_hand"),
)

VALIDATION_SCHEMA = "table_name string, check_name string, violations long"


def missing_columns(tables: dict[str, DataFrame]) -> dict[str, list[str]]:
    """Required columns each table lacks (case-sensitive), from the schemas alone."""
    out = {}
    for name, required in REQUIRED_COLUMNS.items():
        df = tables.get(name)
        have = set(df.columns) if df is not None else set()
        lacking = [c for c in required if c not in have]
        if lacking:
            out[name] = lacking
    return out


def validate_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Every validation error as (table_name, check_name, violations); no rows means valid.

    Missing columns are found from the schemas; the sign checks run as one
    aggregate per fact table. All errors are collected before anyone fails."""
    missing = [(name, "missing_columns", len(cols)) for name, cols in missing_columns(tables).items()]
    parts = [spark.createDataFrame(missing, VALIDATION_SCHEMA)]
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, check in SIGN_CHECKS:
        df = tables.get(table)
        if df is not None and column in df.columns:
            by_table.setdefault(table, []).append((column, check))
    for table, checks in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.col(c) < 0).alias(check) for c, check in checks])
        rows = counts.unpivot([], [check for _, check in checks], "check_name", "violations")
        parts.append(rows.select(F.lit(table).alias("table_name"), "check_name",
                                 F.col("violations").cast("long").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0)


def referential_integrity_check(sales: DataFrame, snapshots: DataFrame, receipts: DataFrame,
                                sku_dim: DataFrame, store_dim: DataFrame) -> DataFrame:
    """Orphan rows, orphan keys and null keys of each fact's SKU and store against its dimension.

    Each fact is first reduced to one row per distinct key with its row count, so
    the join to the dimension carries keys, not fact rows."""
    parts = []
    for table, fact in (("fact_sales", sales), ("stock_snapshots", snapshots), ("stock_receipts", receipts)):
        for column, dim in (("sku", sku_dim), ("store", store_dim)):
            keys = fact.groupBy(F.col(column).alias("k")).agg(F.count(F.lit(1)).alias("n"))
            dim_keys = dim.select(F.col(column).alias("k"), F.lit(True).alias("known")).distinct()
            j = keys.join(dim_keys, "k", "left")
            orphan = F.col("k").isNotNull() & F.col("known").isNull()
            parts.append(j.agg(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
                F.count_if(orphan).cast("long").alias("orphan_keys"),
                F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ri_sql(table: str, column: str, dim: str) -> str:
    """Reference SQL of one referential check."""
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
       count(*) FILTER (WHERE f.{column} IS NOT NULL AND d.{column} IS NULL)::BIGINT AS orphan_rows,
       count(DISTINCT f.{column}) FILTER (WHERE f.{column} IS NOT NULL AND d.{column} IS NULL)::BIGINT AS orphan_keys,
       count(*) FILTER (WHERE f.{column} IS NULL)::BIGINT AS null_keys
FROM {table} f LEFT JOIN (SELECT DISTINCT {column} FROM {dim}) d ON f.{column} = d.{column}"""


REFERENTIAL_INTEGRITY_CHECK_SQL = "\nUNION ALL\n".join(
    _ri_sql(t, c, d) for t in ("fact_sales", "stock_snapshots", "stock_receipts")
    for c, d in (("sku", "sku_dim"), ("store", "store_dim")))


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: total rows, distinct rows over all columns (nulls equal) and repeated rows.

    One aggregate per table: group by every column, then count groups and rows."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(groups.agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS distinct_rows, "
    f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS repeated_rows"
    for t in ("fact_sales", "stock_snapshots", "stock_receipts", "flat_orders"))


def late_line_report(sales: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per UTC load day: lines, late lines (loaded more than a day after the order), the
    largest delay and the sales of late lines."""
    d = sales.select(utc_date("ingested_at").alias("load_date"), "order_date", "sales")
    d = d.withColumn("delay", F.datediff("load_date", "order_date"))
    late = F.col("delay") > late_after_days
    return d.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).cast("long").alias("late_lines"),
        F.max("delay").cast("int").alias("max_delay_days"),
        money_sum0(F.when(late, F.col("sales"))).alias("late_sales"))


LATE_LINE_REPORT_SQL = """
WITH d AS (SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS load_date, order_date, sales FROM fact_sales),
e AS (SELECT *, (load_date - order_date) AS delay FROM d)
SELECT load_date, count(*)::BIGINT AS lines, count(*) FILTER (WHERE delay > 1)::BIGINT AS late_lines,
       max(delay)::INTEGER AS max_delay_days,
       coalesce(sum(sales) FILTER (WHERE delay > 1), 0)::DECIMAL(38,2) AS late_sales
FROM e GROUP BY 1
"""


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: number of nulls and their share of all rows (0.0 for an empty table)."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot(["__rows"], cols, "column_name", "nulls")
    return long.select("column_name", F.col("nulls").cast("long").alias("nulls"),
                       F.when(F.col("__rows") > 0, F.col("nulls") / F.col("__rows")).otherwise(F.lit(0.0))
                       .alias("null_share"))


SALES_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
    f"CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {c} IS NULL))::DOUBLE / count(*) ELSE 0.0 END AS null_share "
    f"FROM fact_sales"
    for c in ("order_date", "order_id", "sku", "store", "channel", "units", "sales", "discount_amt",
              "gross_margin_amt", "return_flag", "unit_price", "discount_rate", "ingested_at"))


def brand_spelling_variants(sku_dim: DataFrame) -> DataFrame:
    """Brands stored in more than one spelling that differ only in case or outer blanks."""
    b = sku_dim.where(F.col("brand").isNotNull()).select(
        F.lower(F.regexp_replace("brand", r"^\s+|\s+$", "")).alias("brand_key"), "brand")
    agg = b.groupBy("brand_key").agg(F.count_distinct("brand").cast("long").alias("spellings"),
                                     F.count(F.lit(1)).cast("long").alias("skus"))
    return agg.where(F.col("spellings") >= 2)


BRAND_SPELLING_VARIANTS_SQL = """
SELECT lower(regexp_replace(brand, '^\\s+|\\s+$', '', 'g')) AS brand_key, count(DISTINCT brand)::BIGINT AS spellings,
       count(*)::BIGINT AS skus
FROM sku_dim WHERE brand IS NOT NULL GROUP BY 1 HAVING count(DISTINCT brand) >= 2
"""


VALIDATE_STAR_SQL = """
SELECT * FROM (
    SELECT 'fact_sales' AS table_name, 'negative_units' AS check_name,
           count(*) FILTER (WHERE units < 0)::BIGINT AS violations FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'negative_sales', count(*) FILTER (WHERE sales < 0)::BIGINT FROM fact_sales
    UNION ALL SELECT 'stock_snapshots', 'negative_on_hand', count(*) FILTER (WHERE on_hand_units < 0)::BIGINT
    FROM stock_snapshots)
WHERE violations > 0
"""
