"""shelfwise: retail sales and inventory analytics on Spark.

From a star schema of sales lines, daily stock snapshots and their dimensions,
the library validates inputs, computes sales, margin, markdown and order-value
KPIs at any grain, reports trends and top products, builds daily stock from
openings, receipts and sales, and measures sell-through, weeks of supply and
stockouts. Every operator is a DataFrame transformation that runs on Spark.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
