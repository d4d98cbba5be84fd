"""Reference SQL (DuckDB dialect) stating what several reports return.

Each constant runs over views named after the input tables and is used by the
tests to cross-check the Spark plans.
"""

TABLE_ROW_RECONCILIATION_SQL = """
SELECT 'customers' AS Table_Name, COUNT(*) AS Row_Count FROM shop_customers
UNION ALL SELECT 'products', COUNT(*) FROM shop_products
UNION ALL SELECT 'orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM order_lines
"""

DAILY_ORDER_REVENUE_SQL = """
SELECT order_date, lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS status_key,
       COUNT(DISTINCT order_id) AS orders, SUM(total_amount) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders) o
WHERE order_date IS NOT NULL
GROUP BY 1, 2
"""

PRODUCT_LINE_SALES_SQL = """
WITH names AS (
  SELECT product_id,
         CASE WHEN MIN(product_name) = MAX(product_name) AND COUNT(*) = COUNT(product_name)
              THEN MIN(product_name) END AS product_name
  FROM shop_products WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT l.product_id, n.product_name, COUNT(*) AS lines, SUM(l.quantity) AS quantity,
       SUM(l.line_total) AS value
FROM order_lines l LEFT JOIN names n ON l.product_id = n.product_id
GROUP BY l.product_id, n.product_name
"""

ORDERS_WITHOUT_CUSTOMER_SQL = """
SELECT order_id, customer_id, order_date
FROM (SELECT DISTINCT * FROM shop_orders) o
WHERE customer_id IS NULL
   OR customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT item_id, order_id, product_id,
       (order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS missing_order,
       (product_id IS NULL OR product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)) AS missing_product
FROM (SELECT DISTINCT * FROM order_lines) l
WHERE (order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
   OR (product_id IS NULL OR product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL))
"""

PREMIUM_CUSTOMER_REVENUE_SQL = """
WITH flags AS (
  SELECT customer_id,
         CASE WHEN COUNT(is_premium) > 0 AND BOOL_AND(is_premium) THEN 'premium'
              WHEN COUNT(is_premium) > 0 AND NOT BOOL_OR(is_premium) THEN 'standard' END AS seg
  FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT COALESCE(f.seg, 'unknown') AS segment, COUNT(DISTINCT o.order_id) AS orders,
       COUNT(DISTINCT o.customer_id) AS customers, SUM(o.total_amount) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN flags f ON o.customer_id = f.customer_id
GROUP BY 1
"""

ORDER_TOTAL_RECONCILIATION_SQL = """
WITH s AS (
  SELECT order_id,
         CASE WHEN MIN(total_amount) = MAX(total_amount) AND COUNT(*) = COUNT(total_amount)
              THEN MIN(total_amount) END AS stated
  FROM (SELECT DISTINCT * FROM shop_orders) o WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (
  SELECT order_id, SUM(line_total) AS lines_total, COUNT(*) AS lines
  FROM (SELECT DISTINCT * FROM order_lines) x WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT COALESCE(s.order_id, l.order_id) AS order_id, s.stated, l.lines_total, COALESCE(l.lines, 0) AS lines
FROM s FULL OUTER JOIN l ON s.order_id = l.order_id
WHERE NOT (s.stated IS NOT NULL AND l.lines_total IS NOT NULL AND abs(s.stated - l.lines_total) <= 0.005)
"""

FAILED_LOAD_TABLES_SQL = """
SELECT run_id, table_name, MIN(error_message) AS error_message
FROM load_log_history WHERE status = 'FAILED' GROUP BY run_id, table_name
"""

LOAD_DURATION_BY_TABLE_SQL = """
WITH r AS (SELECT DISTINCT * FROM load_log_history),
e AS (SELECT *, (epoch_us(completed_at) - epoch_us(started_at)) / 1000000.0 AS sec FROM r)
SELECT table_name, COUNT(*) AS loads, COUNT(*) FILTER (WHERE status = 'FAILED') AS failures,
       AVG(sec) AS mean_sec, MAX(sec) AS max_sec,
       CASE WHEN SUM(sec) FILTER (WHERE status = 'SUCCESS') <> 0
            THEN SUM(rows_loaded) FILTER (WHERE status = 'SUCCESS') / SUM(sec) FILTER (WHERE status = 'SUCCESS') END
         AS rows_per_sec
FROM e GROUP BY table_name
"""

DAILY_LOAD_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM load_log_history),
runs AS (SELECT run_id, CAST(MIN(started_at) AT TIME ZONE 'UTC' AS DATE) AS day,
                MAX(CASE WHEN status = 'FAILED' THEN 1 ELSE 0 END) AS failed, SUM(rows_loaded) AS rows_loaded
         FROM r GROUP BY run_id)
SELECT day, COUNT(*) AS runs, SUM(failed) AS failed_runs, SUM(rows_loaded) AS rows_loaded
FROM runs GROUP BY day
"""

MARKER_EVENTS_SQL = """
SELECT event_id, bucket, name, event_type, generation, ts
FROM landing_events WHERE name = 'landing/complete.txt' AND NOT is_directory
"""

WATCHER_TRIGGER_EVENTS_SQL = """
SELECT event_id, bucket, event_type, path, ts FROM (
  SELECT *, CASE WHEN event_type = 'moved' THEN dest_name ELSE name END AS path FROM landing_events
  WHERE NOT is_directory AND event_type IN ('created', 'modified', 'moved')) t
WHERE regexp_extract(path, '[^/]*$') = 'complete.txt'
"""

DUPLICATE_TRIGGER_SUPPRESSION_SQL = """
SELECT event_id, bucket, name, generation, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket, name, generation ORDER BY ts, event_id) AS rn
  FROM landing_events
  WHERE name = 'landing/complete.txt' AND NOT is_directory AND generation IS NOT NULL) t
WHERE rn = 1
"""

LANDING_MANIFEST_SQL = """
WITH f AS (
  SELECT * FROM landing_events
  WHERE NOT is_directory AND event_type IN ('created', 'modified') AND regexp_matches(name, '^landing/[^/]+$'))
SELECT bucket, name AS path, regexp_extract(name, '[^/]*$') AS name,
       COALESCE(arg_max(size_bytes, (ts, event_id)) FILTER (WHERE size_bytes IS NOT NULL), 0) AS size_bytes,
       MAX(ts) AS modified_at
FROM f GROUP BY bucket, f.name
HAVING regexp_extract(f.name, '[^/]*$') <> 'complete.txt'
"""

ARCHIVED_FILES_BY_DATE_SQL = """
WITH m AS (
  SELECT DISTINCT event_id, bucket, dest_name, ts FROM landing_events
  WHERE event_type = 'moved' AND NOT is_directory
    AND regexp_matches(dest_name, '^archive/[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+$')),
d AS (SELECT *, TRY_CAST(try_strptime(regexp_extract(dest_name, '^archive/([0-9-]+)/', 1), '%Y-%m-%d') AS DATE) AS archive_date,
             regexp_extract(dest_name, '[^/]*$') AS file_name FROM m)
SELECT bucket, archive_date, file_name, COUNT(DISTINCT event_id) AS moves, MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM d WHERE archive_date IS NOT NULL GROUP BY 1, 2, 3
"""

MESSAGE_REDELIVERY_DEDUP_SQL = """
SELECT DISTINCT msg_id, value, ts FROM sales_messages
"""

CUSTOMER_ORDER_COUNTS_SQL = """
WITH r AS (
  SELECT customer_id,
         upper(substr(t, 1, 1)) || lower(substr(t, 2)) AS region
  FROM (SELECT customer_id, regexp_replace(region, '^\\s+|\\s+$', '', 'g') AS t FROM shop_customers) c
  WHERE customer_id IS NOT NULL),
reg AS (SELECT customer_id, CASE WHEN MIN(region) = MAX(region) THEN MIN(region) END AS region
        FROM r GROUP BY customer_id),
o AS (SELECT customer_id, COUNT(DISTINCT order_id) AS orders, SUM(total_amount) AS spend
      FROM (SELECT DISTINCT * FROM shop_orders) x WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT o.customer_id, reg.region, o.orders, o.spend FROM o LEFT JOIN reg ON o.customer_id = reg.customer_id
"""


def _duplicate_keys_sql(label: str, table: str, key: str) -> str:
    return f"""
SELECT '{label}' AS table_name,
       (SELECT COUNT(*) FROM {table}) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
       (SELECT COUNT(*) FROM {table} WHERE {key} IS NULL) AS null_keys,
       (SELECT COUNT(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) d
                              WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) >= 2)) AS repeated_keys"""


# Loaded table name, export table and key column of the four shop tables.
_SHOP = [("customers", "shop_customers", "customer_id"), ("products", "shop_products", "product_id"),
         ("orders", "shop_orders", "order_id"), ("order_items", "order_lines", "item_id")]

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL".join(_duplicate_keys_sql(*t) for t in _SHOP)

# Columns of the four shop tables, in table order.
_SHOP_COLUMNS = {
    "shop_customers": ["customer_id", "name", "email", "region", "signup_date", "is_premium"],
    "shop_products": ["product_id", "product_name", "category", "unit_price", "stock_qty"],
    "shop_orders": ["order_id", "customer_id", "order_date", "status", "payment_method", "total_amount"],
    "order_lines": ["item_id", "order_id", "product_id", "quantity", "unit_price", "line_total"],
}

NULL_PROFILE_SQL = "\nUNION ALL".join(
    f"\nSELECT '{label}' AS table_name, '{col}' AS column_name, COUNT(*) AS row_count, "
    f"COUNT(*) - COUNT({col}) AS nulls FROM {table}"
    for label, table, _ in _SHOP for col in _SHOP_COLUMNS[table])

RUN_VERDICT_SQL = """
WITH f AS (SELECT DISTINCT ON (run_id, file_name) * FROM load_log_history)
SELECT run_id, CAST(COUNT(DISTINCT file_name) AS INTEGER) AS files,
       BOOL_AND(status = 'SUCCESS')
         AND COUNT(DISTINCT file_name) FILTER (WHERE file_name IN
             ('customers.parquet', 'orders.parquet', 'order_items.parquet', 'products.parquet')) = 4 AS ok,
       COALESCE(list_sort(list_distinct(list(table_name) FILTER (WHERE status = 'FAILED'))),
                CAST([] AS VARCHAR[])) AS failed_tables,
       SUM(rows_loaded) AS total_rows, MIN(started_at) AS started_at, MAX(completed_at) AS completed_at
FROM f GROUP BY run_id
"""

LINE_TOTAL_CHECK_SQL = """
SELECT item_id, order_id, quantity, unit_price, line_total,
       CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL AND line_total IS NOT NULL
            THEN round(quantity * unit_price, 2) END AS expected
FROM order_lines
WHERE quantity IS NULL OR unit_price IS NULL OR line_total IS NULL
   OR abs(line_total - quantity * unit_price) > 0.005
"""

TABLE_LOAD_FRESHNESS_SQL = """
WITH r AS (SELECT DISTINCT * FROM load_log_history),
l AS (SELECT table_name,
             MAX(completed_at) FILTER (WHERE status = 'SUCCESS') AS last_success_at,
             arg_max(rows_loaded, (completed_at, run_id)) FILTER (WHERE status = 'SUCCESS') AS last_success_rows,
             MAX(completed_at) FILTER (WHERE status = 'FAILED') AS last_failure_at
      FROM r GROUP BY table_name)
SELECT l.table_name, l.last_success_at, l.last_success_rows, l.last_failure_at,
       (SELECT COUNT(*) FROM r WHERE r.table_name = l.table_name AND r.status = 'FAILED'
          AND (l.last_success_at IS NULL OR r.completed_at > l.last_success_at)) AS failures_since_success
FROM l
"""

BATCH_COMPLETENESS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM landing_events),
b AS (SELECT event_id, bucket, ts FROM (
        SELECT *, row_number() OVER (PARTITION BY bucket, name, generation ORDER BY ts, event_id) AS rn
        FROM e WHERE name = 'landing/complete.txt' AND NOT is_directory AND generation IS NOT NULL) x
      WHERE rn = 1),
bi AS (SELECT *, lag(ts) OVER (PARTITION BY bucket ORDER BY ts, event_id) AS prev_ts FROM b),
c AS (SELECT bucket, name, ts FROM e
      WHERE event_type = 'created' AND NOT is_directory AND regexp_matches(name, '^landing/[^/]+$')
        AND name <> 'landing/complete.txt'),
j AS (SELECT bi.event_id, c.name FROM bi JOIN c
        ON c.bucket = bi.bucket AND c.ts <= bi.ts AND (bi.prev_ts IS NULL OR c.ts > bi.prev_ts)),
m AS (SELECT event_id,
             list_distinct(list(regexp_extract(name, '[^/]*$')) FILTER (WHERE name IN
               ('landing/customers.parquet', 'landing/orders.parquet', 'landing/order_items.parquet',
                'landing/products.parquet'))) AS present,
             COUNT(DISTINCT name) FILTER (WHERE name NOT IN
               ('landing/customers.parquet', 'landing/orders.parquet', 'landing/order_items.parquet',
                'landing/products.parquet')) AS extra_files
      FROM j GROUP BY event_id)
SELECT bi.bucket, bi.event_id AS marker_event_id, bi.ts AS marker_ts,
       CAST(COALESCE(len(m.present), 0) AS INTEGER) AS files_present,
       list_sort(list_filter(['customers.parquet', 'order_items.parquet', 'orders.parquet', 'products.parquet'],
                             lambda x: NOT list_contains(COALESCE(m.present, CAST([] AS VARCHAR[])), x))) AS missing,
       COALESCE(m.extra_files, 0) AS extra_files
FROM bi LEFT JOIN m ON m.event_id = bi.event_id
"""

DATED_ARCHIVE_KEEP_BOTH_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM landing_events),
f AS (SELECT bucket, name, ts, event_id, size_bytes FROM e
      WHERE NOT is_directory AND event_type IN ('created', 'modified')
        AND regexp_matches(name, '^landing/[^/]+$') AND regexp_extract(name, '[^/]*$') <> 'complete.txt'),
v AS (SELECT bucket, name, ts FROM f GROUP BY bucket, name, ts),
vs AS (SELECT v.bucket, v.name, v.ts,
              COALESCE((SELECT f2.size_bytes FROM f f2
                        WHERE f2.bucket = v.bucket AND f2.name = v.name AND f2.ts <= v.ts AND f2.size_bytes IS NOT NULL
                        ORDER BY f2.ts DESC, f2.event_id DESC LIMIT 1), 0) AS size_bytes,
              lead(v.ts) OVER (PARTITION BY v.bucket, v.name ORDER BY v.ts) AS superseded_at
       FROM v),
t AS (SELECT event_id, bucket, ts FROM e
      WHERE NOT is_directory AND event_type IN ('created', 'modified', 'moved')
        AND (CASE WHEN event_type = 'moved' THEN dest_name ELSE name END) = 'landing/complete.txt'),
staged AS (
  SELECT vs.*, (SELECT struct_pack(ts := t.ts, id := t.event_id) FROM t
                WHERE t.bucket = vs.bucket AND t.ts >= vs.ts ORDER BY t.ts, t.event_id LIMIT 1) AS trig
  FROM vs),
kept AS (SELECT bucket, regexp_extract(name, '[^/]*$') AS base, size_bytes, trig.ts AS trig_ts, trig.id AS trig_id
         FROM staged WHERE trig IS NOT NULL AND (superseded_at IS NULL OR trig.ts < superseded_at)),
named AS (SELECT *, CAST(trig_ts AT TIME ZONE 'UTC' AS DATE) AS archive_date,
                 row_number() OVER (PARTITION BY bucket, CAST(trig_ts AT TIME ZONE 'UTC' AS DATE), base
                                    ORDER BY trig_ts, trig_id) AS n
          FROM kept)
SELECT bucket, archive_date, base AS name,
       CASE WHEN n = 1 THEN base
            WHEN contains(base, '.') THEN regexp_extract(base, '^(.*)\\.[^.]*$', 1) || '_'
                 || strftime(trig_ts AT TIME ZONE 'UTC', '%H%M%S') || regexp_extract(base, '(\\.[^.]*)$', 1)
            ELSE base || '_' || strftime(trig_ts AT TIME ZONE 'UTC', '%H%M%S') END AS archived_as,
       size_bytes
FROM named
"""

INCREMENTAL_FILE_STAGING_SQL = """
WITH f AS (
  SELECT * FROM landing_events
  WHERE NOT is_directory AND event_type IN ('created', 'modified') AND regexp_matches(name, '^landing/[^/]+$'))
SELECT bucket, regexp_extract(name, '[^/]*$') AS name,
       COALESCE(arg_max(size_bytes, (ts, event_id)) FILTER (WHERE size_bytes IS NOT NULL), 0) AS size_bytes
FROM f GROUP BY bucket, f.name
HAVING regexp_extract(f.name, '[^/]*$') <> 'complete.txt'
"""

TRUNCATE_TABLES_SQL = """
SELECT 'customers' AS table_name, CAST(0 AS BIGINT) AS Row_Count, 6 AS column_count
UNION ALL SELECT 'products', 0, 5
UNION ALL SELECT 'orders', 0, 6
UNION ALL SELECT 'order_items', 0, 6
"""
