"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of an order that one task pairs with all products of the order; larger orders are split.
PRODUCTS_PER_PART = 200


def products_bought_together(lines: DataFrame, per_part: int = PRODUCTS_PER_PART) -> DataFrame:
    """Pairs of products that share an order, with how much more often than chance they do.

    ``lines`` has order_id and product_id. Repeated lines count once, lines without either id don't
    count. A lift of 1 is chance. The pairs of a very large order are dealt over tasks, and
    each task adds up its pairs before they are moved.
    """
    baskets = lines.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    orders = baskets.groupBy("order_id").agg(F.ceil(F.count("*") / per_part).alias("parts"))
    placed = baskets.join(orders, "order_id")
    one = placed.select("order_id", F.pmod(F.xxhash64("product_id"), "parts").alias("part"), F.col("product_id").alias("product_a"))
    other = placed.select("order_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("product_b"))
    pairs = (one.join(other, ["order_id", "part"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both")))
    each = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = orders.agg(F.count("*").alias("n"))  # one row
    return (pairs.join(each.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(each.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .crossJoin(F.broadcast(total))
            .select("product_a", "product_b", "orders_both", "orders_a", "orders_b",
                    (F.col("orders_both").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
