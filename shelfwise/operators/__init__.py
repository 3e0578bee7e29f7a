"""DataFrame-in, DataFrame-out operators: sales, stock, dashboard measures, revenue."""
