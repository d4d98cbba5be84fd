from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from landfall.operators import routing, transforms, windows
from landfall.session import configure

# Made-up messages: two good ones in one minute, one with a negative sale, one malformed.
ROWS = [
    (1, b'{"product":" Mouse ","sales":10.5}', datetime(2024, 3, 1, 0, 0, 5)),
    (2, b'{"product":"Laptop","sales":"4.5"}', datetime(2024, 3, 1, 0, 0, 30)),
    (3, b'{"product":"Laptop","sales":-3}', datetime(2024, 3, 1, 0, 1, 0)),
    (4, b'{"product":', datetime(2024, 3, 1, 0, 1, 1)),
]


def _classified(spark):
    configure(spark)
    df = spark.createDataFrame(ROWS, "msg_id long, value binary, ts timestamp")
    return routing.classify_messages(df)


def test_caller_rules_run_after_the_built_in_checks(spark):
    rules = [(lambda df: F.col("sales") < 0, "Negative sales")]
    routed = {r.msg_id: r for r in routing.route_with_rules(_classified(spark), rules).collect()}
    assert routed[3].error == "Negative sales" and routed[3].product is None and routed[3].sales is None
    assert routed[3].raw_message == '{"product":"Laptop","sales":-3}'
    assert routed[4].error == "Malformed JSON"
    assert routed[1].error is None and routed[1].sales == 10.5


def test_caller_aggregate_set_per_window(spark):
    good = routing.good_messages(_classified(spark))
    out = {r.window_end: r for r in windows.windowed(good, [F.max("sales").alias("top"),
                                                            F.count(F.lit(1)).alias("n")]).collect()}
    assert out["2024-03-01 00:01:00"].top == 10.5 and out["2024-03-01 00:01:00"].n == 2
    assert out["2024-03-01 00:02:00"].top == -3.0


def test_row_functions(spark):
    good = routing.good_messages(_classified(spark)).select("msg_id", "product", "sales", "ts")
    rows = {r.msg_id: r for r in transforms.apply_row_function(good, transforms.normalise_sale).collect()}
    assert rows[1].product_key == "mouse" and rows[1].sales_cents == 1050 and rows[2].sales_cents == 450

    def doubled(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(sales=pdf["sales"] * 2)[["msg_id", "sales"]]

    out = {r.msg_id: r.sales for r in transforms.apply_pandas_function(
        good.select("msg_id", "sales"), doubled, "msg_id long, sales double").collect()}
    assert out == {1: 21.0, 2: 9.0, 3: -6.0}
