"""Reference SQL for the jobs of ``facts``, over views named after the input tables."""

ORDER_ITEM_FACTS_SQL = """
WITH o AS (SELECT order_id, CASE WHEN COUNT(DISTINCT order_date) = 1 THEN MIN(order_date) END AS order_date,
                  CASE WHEN COUNT(DISTINCT status) = 1 THEN MIN(status) END AS status,
                  CASE WHEN COUNT(DISTINCT customer_id) = 1 THEN MIN(customer_id) END AS customer_id
           FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
     c AS (SELECT customer_id, CASE WHEN COUNT(DISTINCT region) = 1 THEN MIN(region) END AS region
           FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id),
     p AS (SELECT product_id, CASE WHEN COUNT(DISTINCT product_name) = 1 THEN MIN(product_name) END AS product_name,
                  CASE WHEN COUNT(DISTINCT category) = 1 THEN MIN(category) END AS category
           FROM shop_products WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT l.item_id, l.order_id, l.product_id, o.order_date, o.status, o.customer_id, c.region, p.product_name, p.category,
       l.quantity, l.line_total
FROM (SELECT DISTINCT * FROM order_lines) l JOIN o USING (order_id) JOIN p USING (product_id) LEFT JOIN c ON c.customer_id = o.customer_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
     e AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY product_id),
     t AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
     p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_both
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_both, ea.orders AS orders_a, eb.orders AS orders_b,
       CAST(orders_both AS DOUBLE) * n / (CAST(ea.orders AS DOUBLE) * eb.orders) AS lift
FROM p JOIN e ea ON ea.product_id = product_a JOIN e eb ON eb.product_id = product_b CROSS JOIN t
"""
