"""Jobs that build tables from the loaded shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import baskets, facts
from landfall.plans.reports import shop_tables
from landfall.session import configure, new_workspace, shared_dir
from landfall.sinks.warehouse import Warehouse

FACTS = "order_item_facts"
ORPHANS = "order_item_quarantine"
FACT_COLUMNS = ["item_id", "order_id", "product_id", "order_date", "status", "customer_id", "region", "product_name", "category",
                "quantity", "line_total"]


def load_order_item_facts(tables: dict[str, DataFrame], warehouse: Warehouse) -> None:
    """Replaces the fact table and the quarantine of lines whose order or product is missing."""
    shared_dir(warehouse.spark)
    joined = facts.order_item_facts(tables["order_items"], tables["orders"], tables["customers"], tables["products"]).checkpoint()
    warehouse.replace(FACTS, joined.where("reason IS NULL").select(*FACT_COLUMNS))
    warehouse.replace(ORPHANS, joined.where("reason IS NOT NULL").select(*tables["order_items"].columns, "reason"))


def order_item_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after it was built from the shop tables."""
    configure(spark)
    warehouse = Warehouse(spark, new_workspace(spark, "order-facts"))
    load_order_item_facts(shop_tables(spark, folder), warehouse)
    return warehouse.table(FACTS)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in the same orders, with their lift."""
    configure(spark)
    return baskets.products_bought_together(shop_tables(spark, folder)["order_items"])
