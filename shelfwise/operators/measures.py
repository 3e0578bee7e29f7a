"""Dashboard measures over the sales and stock star, at any grain and slicer selection.

Dashboard semantics differ from the report: an aggregate over no non-null value
is blank (null), a division by zero or blank is blank, null groups are kept,
stock is summed over every selected snapshot, weekly units always cover whole
Monday weeks, and stockout days count calendar days. Each fact is aggregated on
its own before the two meet (drill-across), so no join pairs raw rows of two facts.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expr import MONEY, blank_add, blank_divide, month_start, orders_with_blank, week_start
from shelfwise.operators.dims import attach
from shelfwise.sources.tables import Star

SKU_ATTRS = ("category", "brand")
STORE_ATTRS = ("region",)
DATE_ATTRS = ("date", "week_start", "month")

SALES_MEASURES = ("sales", "units", "orders", "aov", "gross_margin", "gm_pct", "markdown", "gross_sales",
                  "markdown_rate")
STOCK_MEASURES = ("on_hand_units", "sell_through", "weekly_units", "avg_weekly_units", "weeks_of_supply",
                  "stockout_days")


def _date_attrs(d: str) -> list[Column]:
    """Calendar attributes of a fact date: the day, its Monday week and its month."""
    return [F.col(d).alias("date"), week_start(d).alias("week_start"), month_start(d).alias("month")]


def _with_attributes(fact: DataFrame, star: Star, attrs: Sequence[str] | None) -> DataFrame:
    """Attach the SKU and store attributes named in ``attrs`` (all when ``None``).

    A dimension is joined only when one of its attributes is asked for, so a
    grouping by category never touches the store dimension."""
    want = set(SKU_ATTRS + STORE_ATTRS) if attrs is None else set(attrs)
    sku_cols = [c for c in SKU_ATTRS if c in want]
    store_cols = [c for c in STORE_ATTRS if c in want]
    if sku_cols:
        fact = attach(fact, star.sku_dim, "sku", sku_cols)
    if store_cols:
        fact = attach(fact, star.store_dim, "store", store_cols)
    return fact


def sales_lines(star: Star, attrs: Sequence[str] | None = None) -> DataFrame:
    """Sales lines with the attributes slicers and groupings use; unknown keys give null."""
    f = star.fact_sales.select("order_date", "order_id", "sku", "store", "channel", "units", "sales",
                               "gross_margin_amt", "discount_amt")
    return _with_attributes(f, star, attrs).select("*", *_date_attrs("order_date"))


def stock_rows(star: Star, attrs: Sequence[str] | None = None) -> DataFrame:
    """Snapshot rows with SKU, store and calendar attributes (channel does not apply)."""
    s = star.stock_snapshots.select("snapshot_date", "sku", "store", "on_hand_units")
    return _with_attributes(s, star, attrs).select("*", *_date_attrs("snapshot_date"))


def _apply(df: DataFrame, filters: dict | None, skip: Sequence[str] = ()) -> DataFrame:
    """Apply slicer filters (column -> allowed values) that the frame can take."""
    for c, values in (filters or {}).items():
        if c in skip or c not in df.columns:
            continue
        df = df.where(F.col(c).isin(list(values)))
    return df


def _in_range(df: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """The date slicer: rows whose ``date`` lies in [start, end] (either end open)."""
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end))
    return df


class DaySelection:
    """The days that date slicers leave: a range, and the dates, weeks and months chosen within it.

    Measures over whole weeks need the weeks that these days touch, and measures that
    count days need to know how many fall into each period.
    """

    def __init__(self, start: dt.date, end: dt.date, filters: dict | None = None):
        chosen = {c: {_as_date(v) for v in values} for c, values in (filters or {}).items() if c in DATE_ATTRS}
        every = (start + dt.timedelta(days=k) for k in range((end - start).days + 1))
        self.days = [d for d in every if all(self.period(d, c) in values for c, values in chosen.items())]

    @staticmethod
    def period(day: dt.date, name: str) -> dt.date:
        """The day itself, its Monday or the first of its month."""
        return {"date": day, "week_start": day - dt.timedelta(days=day.weekday()), "month": day.replace(day=1)}[name]

    @property
    def weeks(self) -> list[dt.date]:
        """Mondays of the weeks that hold a selected day."""
        return sorted({self.period(d, "week_start") for d in self.days})

    def counts(self, periods: Sequence[str]) -> dict[tuple[dt.date, ...], int]:
        """Selected days in each combination of these periods."""
        return Counter(tuple(self.period(d, c) for c in periods) for d in self.days)


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    return value.date() if isinstance(value, dt.datetime) else value


def _listed(rows: Iterable[Sequence], names: Sequence[str]) -> Column:
    """A constant list of rows, to be turned into rows with ``inline``."""
    return F.array(*[F.struct(*[F.lit(v).alias(c) for v, c in zip(row, names, strict=True)]) for row in rows])


def sales_measure_columns() -> list[Column]:
    """Dashboard sales aggregates; sums over no non-null value stay blank."""
    return [
        F.sum("sales").cast(MONEY).alias("sales"),
        F.sum("units").cast("long").alias("units"),
        orders_with_blank("order_id").cast("long").alias("orders"),
        F.sum("gross_margin_amt").cast(MONEY).alias("gross_margin"),
        F.sum("discount_amt").cast(MONEY).alias("markdown"),
    ]


def sales_measure_ratios() -> list[Column]:
    """AOV, GM %, gross sales and markdown rate from the aggregates, blank on blank or zero."""
    gross = blank_add("sales", "markdown").cast(MONEY)
    return [
        blank_divide("sales", "orders").alias("aov"),
        blank_divide("gross_margin", "sales").alias("gm_pct"),
        gross.alias("gross_sales"),
        blank_divide("markdown", gross).alias("markdown_rate"),
    ]


def sales_measures(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sales-side dashboard measures per group of ``by`` (null groups kept)."""
    agg = lines.groupBy(*by).agg(*sales_measure_columns())
    return agg.select("*", *sales_measure_ratios())


def weekly_units(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Units per group and whole Monday week (day-level date filters must not reach ``lines``)."""
    return lines.groupBy(*by, "week_start").agg(F.sum("units").cast("long").alias("weekly_units"))


def avg_weekly_units(lines: DataFrame, by: Sequence[str], selection: DaySelection,
                     periods: Sequence[str] = ()) -> DataFrame:
    """Mean over touched weeks with sales of the group's whole-week units.

    With ``periods`` (dates, weeks or months), each takes the whole weeks that its selected days touch.
    ``lines`` must not be filtered by date."""
    weeks = selection.weeks
    if not weeks:
        return weekly_units(lines.limit(0), by).groupBy(*by, *[F.col("week_start").alias(c) for c in periods]).agg(
            F.avg("weekly_units").alias("avg_weekly_units"))
    # The touched weeks as a range of days, which the scan of the sales can prune by.
    wanted = _in_range(lines, weeks[0], weeks[-1] + dt.timedelta(days=6))
    if len(weeks) <= (weeks[-1] - weeks[0]).days // 7:
        wanted = wanted.where(F.col("week_start").isin(weeks))
    wk = weekly_units(wanted, by)
    if periods:
        touched = selection.counts(["week_start", *periods])
        names = ["week", *[f"_{c}" for c in periods]]
        calendar = lines.sparkSession.range(1).select(F.inline(_listed(touched, names)))
        wk = wk.join(F.broadcast(calendar), F.col("week_start") == F.col("week")).select(
            *by, *[F.col(f"_{c}").alias(c) for c in periods], "weekly_units")
    return wk.groupBy(*by, *periods).agg(F.avg("weekly_units").alias("avg_weekly_units"))


def stock_on_hand(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Stock summed over every selected snapshot."""
    return rows.groupBy(*by).agg(F.sum("on_hand_units").cast("long").alias("on_hand_units"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` where null matches null (blank groups meet), keeping one copy of each key."""
    if not keys:
        return left.join(right, F.lit(True), how)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    j = left.join(r, cond, how)
    return j.select(*[F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) for k in keys],
                    *[c for c in j.columns if c not in keys and not c.startswith("__r_")])


# ---------------------------------------------------------------- fixed dashboard views

def dashboard_sales_measures(star: Star, by: Sequence[str] = ("category", "channel")) -> DataFrame:
    """Sales, units, orders, AOV, margin, GM %, markdown, gross sales and markdown rate per group."""
    m = sales_measures(sales_lines(star, by), by)
    return m.select(*by, "sales", "units", "orders", "aov", "gross_margin", "gm_pct", "markdown",
                    "gross_sales", "markdown_rate")


DASHBOARD_SALES_MEASURES_SQL = """
WITH l AS (SELECT f.*, d.category FROM fact_sales f LEFT JOIN sku_dim d ON f.sku = d.sku),
g AS (SELECT category, channel, sum(sales)::DECIMAL(38,2) AS sales, sum(units)::BIGINT AS units,
             (count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS orders,
             sum(gross_margin_amt)::DECIMAL(38,2) AS gross_margin, sum(discount_amt)::DECIMAL(38,2) AS markdown
      FROM l GROUP BY 1, 2),
h AS (SELECT *, coalesce(sales + markdown, sales, markdown)::DECIMAL(38,2) AS gross_sales FROM g)
SELECT category, channel, sales, units, orders,
       CASE WHEN orders <> 0 THEN sales::DOUBLE / orders END AS aov, gross_margin,
       CASE WHEN sales <> 0 THEN gross_margin::DOUBLE / sales::DOUBLE END AS gm_pct, markdown, gross_sales,
       CASE WHEN gross_sales <> 0 THEN markdown::DOUBLE / gross_sales::DOUBLE END AS markdown_rate
FROM h
"""


def dashboard_on_hand(star: Star) -> DataFrame:
    """On-hand units per category and week: stock summed over every snapshot of the week."""
    return stock_on_hand(stock_rows(star, ["category"]), ["category", "week_start"])


DASHBOARD_ON_HAND_SQL = """
SELECT d.category, date_trunc('week', s.snapshot_date)::DATE AS week_start, sum(s.on_hand_units)::BIGINT AS on_hand_units
FROM stock_snapshots s LEFT JOIN sku_dim d ON s.sku = d.sku GROUP BY 1, 2
"""


def dashboard_weekly_units(star: Star) -> DataFrame:
    """Units per category and whole Monday week."""
    w = weekly_units(sales_lines(star, ["category"]), ["category"])
    return w.select("category", "week_start", F.col("weekly_units").alias("units"))


DASHBOARD_WEEKLY_UNITS_SQL = """
SELECT d.category, date_trunc('week', f.order_date)::DATE AS week_start, sum(f.units)::BIGINT AS units
FROM fact_sales f LEFT JOIN sku_dim d ON f.sku = d.sku GROUP BY 1, 2
"""


def dashboard_avg_weekly_units(star: Star, start: dt.date = dt.date(2024, 10, 1),
                               end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Per category, the mean of whole-week units over the weeks the date range touches."""
    return avg_weekly_units(sales_lines(star, ["category"]), ["category"], DaySelection(start, end))


DASHBOARD_AVG_WEEKLY_UNITS_SQL = """
WITH w AS (SELECT d.category, date_trunc('week', f.order_date)::DATE AS wk, sum(f.units) AS u
           FROM fact_sales f LEFT JOIN sku_dim d ON f.sku = d.sku GROUP BY 1, 2)
SELECT category, avg(u)::DOUBLE AS avg_weekly_units FROM w
WHERE wk BETWEEN date_trunc('week', DATE '2024-10-01')::DATE AND DATE '2024-12-31' GROUP BY 1
"""


def dashboard_sell_through(star: Star, start: dt.date = dt.date(2024, 1, 1),
                           end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Units over units plus all selected stock per category and channel; channel does
    not filter stock, so a category's stock repeats on each of its channel rows."""
    units = _in_range(sales_lines(star, ["category"]), start, end).groupBy("category", "channel").agg(
        F.sum("units").cast("long").alias("units"))
    stock = stock_on_hand(_in_range(stock_rows(star, ["category"]), start, end), ["category"])
    out = _null_safe_join(units, stock, ["category"], "left")
    den = F.coalesce("units", F.lit(0)) + F.coalesce("on_hand_units", F.lit(0))
    return out.select("category", "channel", "units", "on_hand_units",
                      blank_divide("units", den).alias("sell_through"))


DASHBOARD_SELL_THROUGH_SQL = """
WITH u AS (SELECT d.category, f.channel, sum(f.units)::BIGINT AS units
           FROM fact_sales f LEFT JOIN sku_dim d ON f.sku = d.sku
           WHERE f.order_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1, 2),
h AS (SELECT d.category, sum(s.on_hand_units)::BIGINT AS on_hand_units
      FROM stock_snapshots s LEFT JOIN sku_dim d ON s.sku = d.sku
      WHERE s.snapshot_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1)
SELECT u.category, u.channel, u.units, h.on_hand_units,
       CASE WHEN coalesce(u.units, 0) + coalesce(h.on_hand_units, 0) <> 0
            THEN u.units::DOUBLE / (coalesce(u.units, 0) + coalesce(h.on_hand_units, 0)) END AS sell_through
FROM u LEFT JOIN h ON u.category IS NOT DISTINCT FROM h.category
"""


def dashboard_wos(star: Star, start: dt.date = dt.date(2024, 12, 1),
                  end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Per category: stock dated in the range over the mean whole-week units of touched weeks."""
    lines = sales_lines(star, ["category"])
    stock = stock_on_hand(_in_range(stock_rows(star, ["category"]), start, end), ["category"])
    avg = avg_weekly_units(lines, ["category"], DaySelection(start, end))
    active = _in_range(lines, start, end).select("category").distinct()
    cats = stock.select("category").unionByName(active).distinct()
    out = _null_safe_join(cats, stock, ["category"], "left")
    out = _null_safe_join(out, avg, ["category"], "left")
    return out.select("category", "on_hand_units", "avg_weekly_units",
                      blank_divide("on_hand_units", "avg_weekly_units").alias("weeks_of_supply"))


DASHBOARD_WOS_SQL = """
WITH l AS (SELECT f.*, d.category FROM fact_sales f LEFT JOIN sku_dim d ON f.sku = d.sku),
h AS (SELECT d.category, sum(s.on_hand_units)::BIGINT AS on_hand_units
      FROM stock_snapshots s LEFT JOIN sku_dim d ON s.sku = d.sku
      WHERE s.snapshot_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY 1),
w AS (SELECT category, date_trunc('week', order_date)::DATE AS wk, sum(units) AS u FROM l GROUP BY 1, 2),
a AS (SELECT category, avg(u)::DOUBLE AS avg_weekly_units FROM w
      WHERE wk BETWEEN date_trunc('week', DATE '2024-12-01')::DATE AND DATE '2024-12-31' GROUP BY 1),
c AS (SELECT category FROM h UNION SELECT category FROM l WHERE order_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31')
SELECT c.category, h.on_hand_units, a.avg_weekly_units,
       CASE WHEN a.avg_weekly_units <> 0 THEN h.on_hand_units / a.avg_weekly_units END AS weeks_of_supply
FROM c LEFT JOIN h ON c.category IS NOT DISTINCT FROM h.category
       LEFT JOIN a ON c.category IS NOT DISTINCT FROM a.category
"""


def stockout_calendar_days(star: Star, by: Sequence[str] = ("store",), start: dt.date = dt.date(2024, 1, 1),
                           end: dt.date = dt.date(2024, 12, 31), filters: dict | None = None) -> DataFrame:
    """Selected calendar days on which a group's stock is zero, blank or missing.

    Counted as the number of selected days minus the days with a non-zero total,
    so no calendar-by-group grid is materialized. Groups are the dimension's rows, or
    the stocked pairs if ``by`` names both dimensions; a group with no stockout day
    gets blank. ``by`` may also hold ``date``, ``week_start`` and ``month``, whose selected days
    then count. ``filters`` select SKUs, stores, dates, weeks and months within the range."""
    filters = {c: v for c, v in (filters or {}).items() if c != "channel"}
    selection = DaySelection(start, end, filters)
    rows = _in_range(_apply(stock_rows(star, {*by, *filters}), filters), start, end)
    daily = rows.groupBy(*{*by, "date"}).agg(F.sum("on_hand_units").alias("total"))
    nonzero = daily.groupBy(*by).agg(F.count_if(F.col("total") != 0).alias("stocked_days"))
    if not by:
        days = F.lit(len(selection.days)) - F.coalesce(F.max("stocked_days"), F.lit(0))
        return nonzero.agg(F.nullif(days, F.lit(0)).cast("long").alias("stockout_days"))
    periods = [c for c in by if c in DATE_ATTRS]
    names = [c for c in by if c not in DATE_ATTRS]
    source = next((dim for dim in (star.store_dim, star.sku_dim) if set(names) <= set(dim.columns)), None)
    if source is None:
        source = stock_rows(star, {*names, *filters})
    groups = _apply(source, filters).select(*names).distinct() if names else star.fact_sales.sparkSession.range(1).select()
    length = F.lit(len(selection.days))
    if periods:
        counts = [(*period, n) for period, n in selection.counts(periods).items()]
        if not counts:
            return nonzero.select(*by, F.col("stocked_days").alias("stockout_days")).limit(0)
        groups = groups.select(*names, F.inline(_listed(counts, [*periods, "period_days"])))
        length = F.col("period_days")
    out = _null_safe_join(groups, nonzero, list(by), "left")
    days = length - F.coalesce("stocked_days", F.lit(0))
    return out.select(*by, F.nullif(days, F.lit(0)).cast("long").alias("stockout_days"))


def dashboard_stockout_days(star: Star, start: dt.date = dt.date(2024, 1, 1),
                            end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Per store of the store dimension, calendar days in range with zero, blank or no stock."""
    return stockout_calendar_days(star, ("store",), start, end)


DASHBOARD_STOCKOUT_DAYS_SQL = """
WITH d AS (SELECT store, snapshot_date, sum(on_hand_units) AS t FROM stock_snapshots
           WHERE snapshot_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1, 2),
n AS (SELECT store, count(*) FILTER (WHERE t <> 0) AS k FROM d GROUP BY 1)
SELECT s.store, nullif(366 - coalesce(n.k, 0), 0)::BIGINT AS stockout_days
FROM store_dim s LEFT JOIN n ON s.store = n.store
"""


def stockout_days_by_region(star: Star, start: dt.date = dt.date(2024, 1, 1),
                            end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Per region (the null group for stores without one), calendar days in range on
    which the region's total stock is zero, blank or has no snapshot; blank if none."""
    return stockout_calendar_days(star, ("region",), start, end)


STOCKOUT_DAYS_BY_REGION_SQL = """
WITH x AS (SELECT st.region, s.snapshot_date, s.on_hand_units
           FROM stock_snapshots s LEFT JOIN store_dim st ON s.store = st.store),
d AS (SELECT region, snapshot_date, sum(on_hand_units) AS t FROM x
      WHERE snapshot_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1, 2),
n AS (SELECT region, count(*) FILTER (WHERE t <> 0) AS k FROM d GROUP BY 1),
g AS (SELECT DISTINCT region FROM store_dim)
SELECT g.region, nullif(366 - coalesce(n.k, 0), 0)::BIGINT AS stockout_days
FROM g LEFT JOIN n ON g.region IS NOT DISTINCT FROM n.region
"""


def drill_across_region_channel(star: Star) -> DataFrame:
    """Sales per (region, channel) beside stock per region through the shared store dimension."""
    lines = sales_lines(star, ["region"])
    sales = lines.groupBy("region", "channel").agg(
        F.sum("sales").cast(MONEY).alias("sales"), F.sum("units").cast("long").alias("units"))
    stock = stock_on_hand(stock_rows(star, ["region"]), ["region"])
    out = _null_safe_join(sales, stock, ["region"], "full")
    den = F.coalesce("units", F.lit(0)) + F.coalesce("on_hand_units", F.lit(0))
    return out.select("region", "channel", "sales", "units", "on_hand_units",
                      blank_divide("units", den).alias("sell_through"))


DRILL_ACROSS_REGION_CHANNEL_SQL = """
WITH s AS (SELECT st.region, f.channel, sum(f.sales)::DECIMAL(38,2) AS sales, sum(f.units)::BIGINT AS units
           FROM fact_sales f LEFT JOIN store_dim st ON f.store = st.store GROUP BY 1, 2),
h AS (SELECT st.region, sum(x.on_hand_units)::BIGINT AS on_hand_units
      FROM stock_snapshots x LEFT JOIN store_dim st ON x.store = st.store GROUP BY 1)
SELECT coalesce(s.region, h.region) AS region, s.channel, s.sales, s.units, h.on_hand_units,
       CASE WHEN coalesce(s.units, 0) + coalesce(h.on_hand_units, 0) <> 0
            THEN s.units::DOUBLE / (coalesce(s.units, 0) + coalesce(h.on_hand_units, 0)) END AS sell_through
FROM s FULL JOIN h ON s.region IS NOT DISTINCT FROM h.region
"""


def dashboard_orders_by_region(star: Star) -> DataFrame:
    """Orders, sales and AOV per (region, month) and per region for the whole year.

    The two grains come from one grouping-sets pass; the region row's distinct
    count is computed on its own, so it is not the sum of the month rows."""
    lines = sales_lines(star, ["region"])
    agg = lines.groupingSets([["region", "month"], ["region"]], "region", "month").agg(
        orders_with_blank("order_id").cast("long").alias("orders"), F.sum("sales").cast(MONEY).alias("sales"))
    return agg.select("region", "month", "orders", "sales", blank_divide("sales", "orders").alias("aov"))


DASHBOARD_ORDERS_BY_REGION_SQL = """
WITH l AS (SELECT f.*, st.region, date_trunc('month', f.order_date)::DATE AS month
           FROM fact_sales f LEFT JOIN store_dim st ON f.store = st.store),
g AS (SELECT region, month, (count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS orders,
             sum(sales)::DECIMAL(38,2) AS sales
      FROM l GROUP BY GROUPING SETS ((region, month), (region)))
SELECT region, month, orders, sales, CASE WHEN orders <> 0 THEN sales::DOUBLE / orders END AS aov FROM g
"""


# ---------------------------------------------------------------- any measure, any grain

def _span(fact: DataFrame, column: str, start: dt.date | None, end: dt.date | None) -> tuple:
    """First and last day of a fact, unless given."""
    first, last = fact.agg(F.min(column), F.max(column)).first()
    return start or first, end or last


def dashboard_measures(star: Star, names: Sequence[str] = SALES_MEASURES + STOCK_MEASURES,
                       by: Sequence[str] = ("category",), start: dt.date | None = None,
                       end: dt.date | None = None, filters: dict | None = None) -> DataFrame:
    """Any dashboard measure for any grouping and slicer selection.

    ``by`` may name category, brand, sku, store, region, channel, week_start or
    month; ``filters`` maps any of those, or ``date``, to allowed values; ``start``/``end`` is the
    date slicer. Stock measures ignore channel (they repeat on each channel row).
    Weekly units take whole weeks: of all date slicers only one on weeks counts. Their
    average runs over the weeks that the selected days touch. Stockout days count the
    selected calendar days. Returns one row per group present in either fact.
    """
    by, filters = list(by), dict(filters or {})
    known = {"sku", "store", "channel", *SKU_ATTRS, *STORE_ATTRS, *DATE_ATTRS}
    if unknown := (set(by) | set(filters)) - known:
        raise ValueError(f"unknown grouping or filter: {', '.join(sorted(unknown))}")
    if unknown := set(names) - set(SALES_MEASURES + STOCK_MEASURES):
        raise ValueError(f"unknown measure: {', '.join(sorted(unknown))}")
    periods = [c for c in by if c in DATE_ATTRS]
    attrs = set(by) | set(filters)
    undated = {c: v for c, v in filters.items() if c not in DATE_ATTRS}
    whole_weeks = _apply(sales_lines(star, attrs), undated)
    lines = _apply(sales_lines(star, attrs), filters)
    rows = _apply(stock_rows(star, attrs), filters, skip=("channel",))
    stock_by = [c for c in by if c != "channel"]
    want = set(names)
    parts: list[tuple[DataFrame, list[str]]] = []
    if want & set(SALES_MEASURES) or "sell_through" in want:
        parts.append((sales_measures(_in_range(lines, start, end), by), by))
    if want & {"on_hand_units", "sell_through", "weeks_of_supply"}:
        parts.append((stock_on_hand(_in_range(rows, start, end), stock_by), stock_by))
    nondate_by = [c for c in by if c not in DATE_ATTRS]
    if "weekly_units" in want:
        weeks = _apply(whole_weeks, {c: v for c, v in filters.items() if c == "week_start"})
        if "week_start" in by:
            parts.append((weekly_units(weeks, nondate_by), [*nondate_by, "week_start"]))
        else:
            parts.append((weeks.groupBy(*nondate_by).agg(F.sum("units").cast("long").alias("weekly_units")),
                          nondate_by))
    if want & {"avg_weekly_units", "weeks_of_supply"}:
        # Without a date slicer the selection is the data's own span of days.
        lo, hi = (start, end) if start and end else _span(star.fact_sales, "order_date", start, end)
        if lo is not None:
            parts.append((avg_weekly_units(whole_weeks, nondate_by, DaySelection(lo, hi, filters), periods),
                          [*nondate_by, *periods]))
    if "stockout_days" in want:
        lo, hi = (start, end) if start and end else _span(star.stock_snapshots, "snapshot_date", start, end)
        if lo is not None:
            parts.append((stockout_calendar_days(star, tuple(stock_by), lo, hi, filters), stock_by))
    if not parts:
        return star.fact_sales.sparkSession.createDataFrame([], ", ".join(f"`{c}` string" for c in [*by, *names]))
    out, keys = parts[0]
    for df, k in parts[1:]:
        out = _null_safe_join(out, df, k, "full")
    cols = out.columns
    if "sell_through" in want and "units" in cols and "on_hand_units" in cols:
        den = F.coalesce("units", F.lit(0)) + F.coalesce("on_hand_units", F.lit(0))
        out = out.withColumn("sell_through", blank_divide("units", den))
    if "weeks_of_supply" in want and "on_hand_units" in cols and "avg_weekly_units" in cols:
        out = out.withColumn("weeks_of_supply", blank_divide("on_hand_units", "avg_weekly_units"))
    out = out.select("*", *[F.lit(None).cast("string").alias(c) for c in by if c not in out.columns])
    keep = [c for c in by] + [m for m in names if m in out.columns and m not in by]
    return out.select(*keep)
