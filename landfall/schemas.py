"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Envelope of one message as delivered by the stream: id, payload, publish time.
MESSAGE_ENVELOPE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("ts", T.TimestampType()),
])

# Typed sales row written by the message jobs.
STREAMING_SALES = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("sales", T.DoubleType()),
])

# The delivery that a row of the stream tables came from; a micro-batch can hold copies of one message.
DELIVERY = [T.StructField("msg_id", T.LongType()), T.StructField("batch_id", T.IntegerType())]

ROUTED_SALES = T.StructType(DELIVERY + STREAMING_SALES.fields)

# Rejected message: lossily decoded payload and the reason.
DEAD_LETTER = T.StructType(DELIVERY + [
    T.StructField("raw_message", T.StringType()),
    T.StructField("error", T.StringType()),
])

# Sales with what the shop catalog says about their product.
ENRICHED_SALES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    *STREAMING_SALES.fields,
    T.StructField("product_id", T.LongType()),
    T.StructField("category", T.StringType()),
])

# One row per closed window, with the number of its messages.
WINDOWED_SALES = T.StructType([
    T.StructField("window_end", T.StringType()),
    T.StructField("total_sales", T.DoubleType()),
    T.StructField("messages", T.LongType()),
])

# Dead letters of an hour so far, as counted after a micro-batch that had any.
ERROR_COUNT_CHANGES = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("error", T.StringType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("batch_id", T.IntegerType()),
])

# Column names of the exported sales CSV files, in header order.
SALES_CSV_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code",
    "region", "product_id", "category", "sub_category", "product_name", "sales",
]

SALES_TABLE = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SALES_CSV_COLUMNS[1:-1]]
    + [T.StructField("sales", T.DoubleType())]
)

CSV_QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

CSV_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("is_premium", T.BooleanType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("stock_qty", T.LongType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("line_total", T.DoubleType()),
])

# Audit row of one file load.
LOAD_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("source_uri", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("duration_sec", T.DoubleType()),
    T.StructField("triggered_by", T.StringType()),
])

# Object-store notification for a landing folder.
LANDING_EVENT = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("is_directory", T.BooleanType()),
    T.StructField("generation", T.LongType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("dest_name", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

# Landing file name -> target table of the marker-gated loader.
LANDING_FILE_TABLES = {
    "customers.parquet": "customers",
    "orders.parquet": "orders",
    "order_items.parquet": "order_items",
    "products.parquet": "products",
}

# Shop export tables by target table name.
SHOP_SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
}

MARKER_NAME = "complete.txt"
LANDING_PREFIX = "landing/"
MARKER_PATH = LANDING_PREFIX + MARKER_NAME
