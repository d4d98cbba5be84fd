"""Facts, baskets, restores and truncation on small tables."""

from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from landfall.operators import baskets
from landfall.plans import csv_sales, facts, facts_sql
from landfall.schemas import CSV_LINES, SALES_TABLE
from landfall.session import configure, new_workspace
from landfall.sinks.warehouse import Warehouse
from tests.conftest import tables
from tests.oracle import spark_rows, sql_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [(facts.order_item_facts, facts_sql.ORDER_ITEM_FACTS_SQL),
                                        (facts.products_bought_together, facts_sql.PRODUCTS_BOUGHT_TOGETHER_SQL)])
def test_matches_reference_sql(spark, scale, query, sql):
    assert spark_rows(query(spark, tables(scale))) == sql_rows(tables(scale), sql)


def test_an_order_of_most_products_is_split(spark):
    orders = {1: list(range(60)), 2: [1, 2], 3: [2], 4: [1, 2, 70]}
    lines = spark.createDataFrame([(o, p) for o, products in orders.items() for p in products * 2] + [(None, 1), (5, None)], "order_id long, product_id long")
    wanted = Counter(pair for products in orders.values() for pair in combinations(sorted(products), 2))
    found = {(r.product_a, r.product_b): r for r in baskets.products_bought_together(lines, per_part=7).collect()}
    assert {pair: r.orders_both for pair, r in found.items()} == wanted
    assert found[1, 2].lift == 3 * 4 / (3 * 4)


def test_quarantine_load_fills_both_tables_and_truncation_empties_one(spark):
    configure(spark)
    wh = Warehouse(spark, new_workspace(spark, "t-quarantine"))
    good = "1," + ",".join(f"c{i}" for i in range(16)) + ",2.5"
    lines = spark.createDataFrame([(i, "f.csv", i, text) for i, text in enumerate(["header", good, "x", "", good], 1)], CSV_LINES)
    report = csv_sales.load_sales_csv(lines, wh, strict=False)
    assert (report.valid, report.quarantined) == (wh.table(csv_sales.SALES).count(), wh.table(csv_sales.QUARANTINE).count()) == (2, 1)
    wh.truncate(csv_sales.SALES)
    assert wh.table(csv_sales.SALES).count() == 0 and wh.table(csv_sales.SALES).schema.names == SALES_TABLE.names
