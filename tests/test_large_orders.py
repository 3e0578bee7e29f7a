"""Orders with very many SKUs are paired in blocks, with the same result."""

from itertools import combinations

from shelfwise.operators import customers


def test_pairs_of_large_orders(spark, monkeypatch):
    monkeypatch.setattr(customers, "BASKET", 4)
    baskets = {"placeholder": range(30), "a": [1, 2], "b": [2, 29, 7, 8], "c": [5]}
    rows = [(order, f"s{k:02}") for order, skus in baskets.items() for k in skus] + [("a", "s01"), ("a", None), (None, "s01")]
    sales = spark.createDataFrame(rows, "order_id string, sku string")
    want: dict[tuple[str, str], int] = {}
    for skus in baskets.values():
        for a, b in combinations(sorted(skus), 2):
            want[f"s{a:02}", f"s{b:02}"] = want.get((f"s{a:02}", f"s{b:02}"), 0) + 1
    found = customers.skus_bought_together(sales).collect()
    assert {(r.sku_a, r.sku_b): r.orders_together for r in found} == want and len(found) == len(want)
    blocks = customers.basket_blocks(sales.where("order_id = 'placeholder'")).groupBy("low", "high").count().collect()
    assert len(blocks) > 20 and max(r["count"] for r in blocks) < 30
