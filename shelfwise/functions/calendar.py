"""Calendar and channel dimensions derived from the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expr import week_start


def calendar_between(fact: DataFrame, start: F.Column, end: F.Column) -> DataFrame:
    """One row per day from ``start`` to ``end`` (columns of a one-row frame ``fact``).

    The days are generated on an executor by ``sequence``; the frame holds one
    row per day, so it is small and bounded by the span, not by the data.
    """
    days = fact.select(
        F.explode(F.when(start <= end, F.sequence(start, end, F.expr("interval 1 day")))).alias("date")
    )
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.date_format("date", "MMM").alias("month_name"),
        F.weekofyear("date").alias("week_of_year"),
        week_start("date").alias("week_start"),
        F.date_format("date", "EEE").alias("day_name"),
    )


def calendar_dim(fact_sales: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Date dimension over the first through the last date of a fact, both included.

    Columns: date, year (calendar), month, month_name (Jan..Dec), week_of_year
    (ISO), week_start (Monday on or before), day_name (Mon..Sun).
    """
    bounds = fact_sales.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return calendar_between(bounds, F.col("lo"), F.col("hi"))


def channel_dim(fact_sales: DataFrame) -> DataFrame:
    """Distinct non-null sales channels, compared exactly."""
    return fact_sales.where(F.col("channel").isNotNull()).select("channel").distinct()


CALENDAR_DIM_SQL = """
WITH b AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM fact_sales),
d AS (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY))::DATE AS date FROM b)
SELECT date, year(date)::INTEGER AS year, month(date)::INTEGER AS month, strftime(date, '%b') AS month_name,
       weekofyear(date)::INTEGER AS week_of_year, date_trunc('week', date)::DATE AS week_start,
       strftime(date, '%a') AS day_name
FROM d
"""

CHANNEL_DIM_SQL = "SELECT DISTINCT channel FROM fact_sales WHERE channel IS NOT NULL"
