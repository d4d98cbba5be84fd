"""Inputs as large tables have them: many part files, very long fields, rows in any order."""

import csv

import pytest
from pyspark.sql import functions as F

from landfall.functions.csv import split_fields
from landfall.operators import shop
from landfall.sources.tables import read_table
from tests.conftest import tables


# Long and unclosed fields made up for the test.
@pytest.mark.parametrize("line", ['1,"' + 'x""y,' * 200_000 + '",2', '1,"never closed, 2', '"a"b,c'])
def test_long_quoted_fields(spark, line):
    csv.field_size_limit(10_000_000)
    found = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0]
    assert found == next(csv.reader([line]))


def test_latest_customer_does_not_depend_on_row_order(spark):
    customers = read_table(spark, tables("odd"), "shop_customers")
    names = [c for c in customers.columns if c != "customer_id"]
    tied = customers.union(customers.withColumn("name", F.reverse("name")))
    forward = shop.customer_latest_view(tied.coalesce(1).orderBy(*names))
    backward = shop.customer_latest_view(tied.coalesce(1).orderBy(*[F.col(c).desc() for c in names]))
    assert forward.exceptAll(backward).isEmpty() and backward.exceptAll(forward).isEmpty()
