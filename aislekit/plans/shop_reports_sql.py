"""Independent DuckDB statements of what the shop queries return.

They run over the raw shop tables registered as views under their own names
and restate the cleaning rules in SQL, so a test can compare each Spark query
with them.  Money is kept in decimals and rounded once on output.
"""

# Cleaned orders and products and the exact line-revenue view, shared by the statements below.
SHOP_LINES_CTE = r"""
clean_orders AS (
  SELECT order_id,
         CASE WHEN customer_id IS NULL OR regexp_matches(customer_id, '^\s*$') THEN NULL ELSE customer_id END AS customer_id,
         CASE WHEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S')
              ELSE try_strptime(order_date, '%d-%m-%Y %H:%M:%S') END AS order_date,
         try_strptime(order_date, '%Y-%m-%d %H:%M:%S') IS NULL AND try_strptime(order_date, '%d-%m-%Y %H:%M:%S') IS NOT NULL AS date_corrected,
         try_strptime(order_date, '%Y-%m-%d %H:%M:%S') IS NULL AND try_strptime(order_date, '%d-%m-%Y %H:%M:%S') IS NULL AS date_unreadable,
         status, region_code
  FROM shop_orders
),
clean_products AS (
  SELECT product_id,
         array_to_string(list_transform(
           regexp_extract_all(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)'),
           lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(substr(x, 1, 1)) || lower(substr(x, 2)) ELSE x END), '') AS product_name,
         category, subcategory, cost_price
  FROM shop_products
),
lines AS (
  SELECT i.item_id, i.order_id, o.customer_id, o.order_date, o.status, o.region_code, i.product_id,
         p.product_name, p.category, i.quantity, i.unit_price, i.discount_percent,
         CAST(i.quantity AS DECIMAL(10,0)) * CAST(i.unit_price AS DECIMAL(16,6))
           * CAST(1 - CAST(i.discount_percent AS DECIMAL(9,4)) * 0.01 AS DECIMAL(10,6)) AS rev
  FROM shop_order_items i JOIN clean_orders o ON i.order_id = o.order_id JOIN clean_products p ON i.product_id = p.product_id
)
"""


def _with(body: str) -> str:
    return "WITH " + SHOP_LINES_CTE + body


ORDER_LINE_REVENUE_SQL = _with("""
SELECT item_id, order_id, customer_id, order_date, status, region_code, product_id, product_name, category,
       quantity, unit_price, discount_percent, CAST(rev AS DOUBLE) AS revenue FROM lines""")

CLEAN_SHOP_ORDERS_SQL = _with("SELECT order_id, customer_id, order_date, status, region_code FROM clean_orders")

CLEAN_SHOP_PRODUCTS_SQL = _with("SELECT * FROM clean_products")

ORDER_AMOUNT_BY_CATEGORY_SQL = _with("""
SELECT l.category, CAST(round(SUM(o.amount), 2) AS DOUBLE) AS order_amount
FROM lines l JOIN (SELECT order_id, coalesce(SUM(rev), 0) AS amount FROM lines GROUP BY order_id) o ON l.order_id = o.order_id
GROUP BY l.category""")

INVALID_CUSTOMER_EMAILS_SQL = r"""
SELECT customer_id, email FROM shop_customers
WHERE email IS NULL OR NOT regexp_matches(email, '^[^@\s]+@[^@\s]+\.[^@\s]+$')"""

ORPHAN_ORDER_ITEMS_SQL = """
SELECT item_id, order_id, product_id FROM shop_order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)"""

BUSINESS_RULE_ISSUES_SQL = _with("""
SELECT 'order_items' AS "table", item_id AS record_id, 'discount_out_of_range' AS issue, 'error' AS severity
FROM shop_order_items WHERE discount_percent < 0 OR discount_percent > 100
UNION ALL
SELECT 'order_items', item_id, 'zero_quantity', 'warning' FROM shop_order_items WHERE quantity = 0
UNION ALL
SELECT 'orders', order_id, 'future_order_date', 'error' FROM clean_orders WHERE order_date > TIMESTAMP '2025-01-01 00:00:00'""")

QUALITY_ISSUE_LOG_SQL = _with(r"""
SELECT DISTINCT * FROM (
SELECT 'orders' AS "table", order_id AS record_id, 'missing_customer_id' AS issue, 'warning' AS severity FROM clean_orders WHERE customer_id IS NULL
UNION ALL SELECT 'orders', order_id, 'nonstandard_date_format_corrected', 'warning' FROM clean_orders WHERE date_corrected
UNION ALL SELECT 'orders', order_id, 'unparseable_order_date', 'error' FROM clean_orders WHERE date_unreadable
UNION ALL SELECT 'customers', customer_id, 'invalid_email', 'warning' FROM shop_customers
  WHERE email IS NULL OR NOT regexp_matches(email, '^[^@\s]+@[^@\s]+\.[^@\s]+$')
UNION ALL SELECT 'order_items', item_id, 'orphan_order_id', 'error' FROM shop_order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'order_items', item_id, 'discount_out_of_range', 'error' FROM shop_order_items WHERE discount_percent < 0 OR discount_percent > 100
UNION ALL SELECT 'order_items', item_id, 'zero_quantity', 'warning' FROM shop_order_items WHERE quantity = 0
UNION ALL SELECT 'orders', order_id, 'future_order_date', 'error' FROM clean_orders WHERE order_date > TIMESTAMP '2025-01-01 00:00:00'
) t""")

QUALITY_SUMMARY_SQL = "SELECT count(*) AS issues, count(*) FILTER (WHERE issue = 'invalid_email') AS invalid_emails, " \
    "count(*) FILTER (WHERE issue = 'orphan_order_id') AS orphan_items FROM (" + QUALITY_ISSUE_LOG_SQL + ") log"

SHOP_CONSTRAINT_VIOLATIONS_SQL = _with("""
SELECT DISTINCT * FROM (
SELECT 'customers' AS "table", customer_id AS record_id, 'duplicate_key' AS rule_name FROM shop_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'products', product_id, 'duplicate_key' FROM shop_products GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'orders', order_id, 'duplicate_key' FROM shop_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'order_items', item_id, 'duplicate_key' FROM shop_order_items GROUP BY item_id HAVING count(*) > 1
UNION ALL SELECT 'products', product_id, 'negative_cost' FROM shop_products WHERE cost_price IS NULL OR cost_price < 0
UNION ALL SELECT 'orders', order_id, 'null_order_date' FROM clean_orders WHERE order_date IS NULL
UNION ALL SELECT 'orders', order_id, 'unknown_customer' FROM clean_orders o
  WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'order_items', item_id, 'orphan_order' FROM shop_order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'order_items', item_id, 'unknown_product' FROM shop_order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'order_items', item_id, 'discount_range' FROM shop_order_items WHERE discount_percent < 0 OR discount_percent > 100
UNION ALL SELECT 'order_items', item_id, 'null_quantity' FROM shop_order_items WHERE quantity IS NULL
) t""")

REVENUE_BY_CATEGORY_SQL = _with("""
SELECT category, CAST(round(sum(rev), 2) AS DOUBLE) AS total_revenue FROM lines GROUP BY category""")

TOP_CUSTOMERS_SQL = _with("""
SELECT customer_id, CAST(round(sum(rev), 2) AS DOUBLE) AS total_order_value FROM lines
WHERE customer_id IS NOT NULL GROUP BY customer_id
ORDER BY round(sum(rev), 2) DESC NULLS LAST, customer_id LIMIT 10""")

RECENT_MONTHLY_ORDERS_SQL = _with("""
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS order_count FROM clean_orders
WHERE order_date >= TIMESTAMP '2024-01-01 00:00:00' GROUP BY 1""")

CUSTOMERS_WITHOUT_DELIVERY_SQL = _with("""
SELECT c.customer_id, c.customer_name FROM shop_customers c
WHERE EXISTS (SELECT 1 FROM clean_orders o WHERE o.customer_id = c.customer_id)
  AND NOT EXISTS (SELECT 1 FROM lines l WHERE l.customer_id = c.customer_id AND l.status = 'DELIVERED')""")

NET_RETURNED_PRODUCTS_SQL = _with("""
SELECT product_id, product_name,
       CAST(sum(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS BIGINT) AS returned_units,
       CAST(sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS BIGINT) AS purchased_units
FROM lines GROUP BY product_id, product_name
HAVING sum(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) > sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END)""")

RETURN_RATE_BY_CATEGORY_SQL = _with("""
SELECT category, CAST(r AS BIGINT) AS returned_items, CAST(t AS BIGINT) AS total_items,
       CASE WHEN t = 0 THEN NULL ELSE CAST(round(CAST(r AS DECIMAL(38,0)) * 100 / t, 2) AS DOUBLE) END AS return_rate_percent
FROM (SELECT category, sum(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS r, sum(abs(quantity)) AS t
      FROM lines GROUP BY category) x""")

RUNNING_REVENUE_BY_REGION_SQL = _with("""
SELECT region_code, d AS order_date, CAST(round(daily, 2) AS DOUBLE) AS daily_revenue,
       CAST(round(sum(daily) OVER (PARTITION BY region_code ORDER BY d NULLS FIRST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS running_total
FROM (SELECT region_code, CAST(order_date AS DATE) AS d, sum(rev) AS daily FROM lines GROUP BY 1, 2) x""")

PRODUCT_RANK_IN_CATEGORY_SQL = _with("""
SELECT category, product_name, CAST(round(t, 2) AS DOUBLE) AS total_revenue,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY t DESC NULLS LAST) AS INTEGER) AS rank_in_category
FROM (SELECT category, product_name, sum(rev) AS t FROM lines GROUP BY 1, 2) x""")

ORDER_GAPS_SQL = _with("""
SELECT order_id, customer_id, order_date, prev AS previous_order_date,
       CAST(round(CAST(gap AS DECIMAL(20,0)) / 86400, 1) AS DOUBLE) AS days_gap,
       CASE WHEN count(gap) OVER (PARTITION BY customer_id) > 0
             AND sum(gap) OVER (PARTITION BY customer_id) > 30 * 86400 * count(gap) OVER (PARTITION BY customer_id)
            THEN 'At Risk' ELSE 'Active' END AS customer_status
FROM (SELECT *, date_diff('second', prev, order_date) AS gap FROM (
        SELECT order_id, customer_id, order_date,
               lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, order_id) AS prev
        FROM clean_orders WHERE customer_id IS NOT NULL) a) b""")

MONTHLY_VALUE_SEGMENTS_SQL = _with("""
SELECT month, segment, count(*) AS customer_count FROM (
  SELECT strftime(order_date, '%Y-%m') AS month,
         CASE WHEN sum(rev) > 10000 THEN 'High' WHEN sum(rev) >= 5000 THEN 'Medium' ELSE 'Low' END AS segment
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id, strftime(order_date, '%Y-%m')) x
GROUP BY 1, 2""")

LTV_QUARTILES_SQL = _with("""
SELECT customer_id, CAST(round(t, 2) AS DOUBLE) AS total_value, CAST(q AS INTEGER) AS quartile,
       CASE q WHEN 1 THEN 'Platinum' WHEN 2 THEN 'Gold' WHEN 3 THEN 'Silver' ELSE 'Bronze' END AS quartile_label
FROM (SELECT customer_id, t, ntile(4) OVER (ORDER BY t DESC NULLS LAST, customer_id) AS q
      FROM (SELECT customer_id, sum(rev) AS t FROM lines WHERE customer_id IS NOT NULL GROUP BY 1) a) b""")

YOY_REVENUE_SQL = _with("""
SELECT m.y AS year, m.m AS month, CAST(round(m.r, 2) AS DOUBLE) AS revenue, CAST(round(p.r, 2) AS DOUBLE) AS prev_year_revenue,
       CASE WHEN p.r IS NULL OR p.r = 0 THEN NULL
            ELSE CAST(round(CAST(m.r - p.r AS DECIMAL(38,8)) * 100 / CAST(p.r AS DECIMAL(38,8)), 2) AS DOUBLE) END AS yoy_growth_percent
FROM (SELECT CAST(year(order_date) AS INTEGER) AS y, CAST(month(order_date) AS INTEGER) AS m, sum(rev) AS r FROM lines GROUP BY 1, 2) m
LEFT JOIN (SELECT CAST(year(order_date) AS INTEGER) AS y, CAST(month(order_date) AS INTEGER) AS m, sum(rev) AS r FROM lines GROUP BY 1, 2) p
  ON p.y = m.y - 1 AND p.m = m.m""")

CATEGORY_SHIFT_SQL = _with("""
SELECT customer_id, first_purchased_category, recent_purchased_category,
       CASE WHEN first_purchased_category = recent_purchased_category THEN 'No' ELSE 'Yes' END AS category_shift
FROM (SELECT DISTINCT customer_id,
        first_value(category) OVER w AS first_purchased_category,
        last_value(category) OVER w AS recent_purchased_category
      FROM lines WHERE customer_id IS NOT NULL AND quantity > 0
      WINDOW w AS (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, item_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) x""")

REVENUE_CONCENTRATION_SQL = _with("""
SELECT customer_id, CAST(round(r, 2) AS DOUBLE) AS revenue, CAST(round(c, 2) AS DOUBLE) AS cumulative_revenue,
       CASE WHEN g = 0 THEN NULL ELSE CAST(round(CAST(c AS DECIMAL(38,8)) * 100 / CAST(g AS DECIMAL(38,8)), 2) AS DOUBLE) END AS cumulative_percent
FROM (SELECT customer_id, r, sum(r) OVER (ORDER BY r DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
             sum(r) OVER () AS g
      FROM (SELECT customer_id, sum(rev) AS r FROM lines WHERE customer_id IS NOT NULL GROUP BY 1) a) b""")

COHORT_RETENTION_SQL = _with("""
SELECT c.cohort_month, CAST(count(*) AS BIGINT) AS cohort_size,
       CAST(count(*) FILTER (WHERE m0) AS BIGINT) AS month_0_customers,
       CAST(count(*) FILTER (WHERE m1) AS BIGINT) AS month_1_customers,
       CAST(count(*) FILTER (WHERE m2) AS BIGINT) AS month_2_customers,
       CAST(count(*) FILTER (WHERE m3) AS BIGINT) AS month_3_customers,
       CAST(round(CAST(count(*) FILTER (WHERE m1) AS DECIMAL(38,0)) * 100 / count(*), 2) AS DOUBLE) AS month_1_retention_percent,
       CAST(round(CAST(count(*) FILTER (WHERE m2) AS DECIMAL(38,0)) * 100 / count(*), 2) AS DOUBLE) AS month_2_retention_percent,
       CAST(round(CAST(count(*) FILTER (WHERE m3) AS DECIMAL(38,0)) * 100 / count(*), 2) AS DOUBLE) AS month_3_retention_percent
FROM (SELECT cu.customer_id, strftime(CAST(cu.registration_date AS DATE), '%Y-%m') AS cohort_month,
             coalesce(bool_or(a.n = 0), false) AS m0, coalesce(bool_or(a.n = 1), false) AS m1,
             coalesce(bool_or(a.n = 2), false) AS m2, coalesce(bool_or(a.n = 3), false) AS m3
      FROM shop_customers cu LEFT JOIN (
        SELECT o.customer_id,
               (year(o.order_date) - year(CAST(c2.registration_date AS DATE))) * 12
                 + month(o.order_date) - month(CAST(c2.registration_date AS DATE)) AS n
        FROM clean_orders o JOIN shop_customers c2 ON o.customer_id = c2.customer_id
        WHERE o.order_date IS NOT NULL) a ON a.customer_id = cu.customer_id
      GROUP BY 1, 2) c
GROUP BY c.cohort_month""")

BOUGHT_TOGETHER_SQL = _with("""
SELECT a.product_id AS product_a_id, b.product_id AS product_b_id, pa.product_name AS product_a, pb.product_name AS product_b,
       count(*) AS times_bought_together
FROM (SELECT DISTINCT order_id, product_id FROM lines WHERE quantity > 0) a
JOIN (SELECT DISTINCT order_id, product_id FROM lines WHERE quantity > 0) b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN clean_products pa ON pa.product_id = a.product_id JOIN clean_products pb ON pb.product_id = b.product_id
GROUP BY 1, 2, 3, 4
ORDER BY times_bought_together DESC, product_a, product_b, product_a_id, product_b_id LIMIT 50""")

PERIOD_METRICS_SQL = _with("""
SELECT count(DISTINCT order_id) AS orders, CAST(coalesce(sum(rev), 0) AS DOUBLE) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM lines WHERE CAST(order_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'""")

PERIOD_REPORT_JOB_SQL = _with("""
SELECT p.period, p.s AS period_start, p.e AS period_end, count(DISTINCT l.order_id) AS orders,
       CAST(coalesce(sum(l.rev), 0) AS DOUBLE) AS revenue, count(DISTINCT l.customer_id) AS customers,
       (SELECT CASE WHEN coalesce(sum(rev) FILTER (WHERE CAST(order_date AS DATE) < DATE '2024-01-01'), 0) = 0 THEN NULL
               ELSE CAST(round(CAST(coalesce(sum(rev) FILTER (WHERE CAST(order_date AS DATE) >= DATE '2024-01-01'), 0)
                               - sum(rev) FILTER (WHERE CAST(order_date AS DATE) < DATE '2024-01-01') AS DECIMAL(38,8)) * 100
                          / CAST(sum(rev) FILTER (WHERE CAST(order_date AS DATE) < DATE '2024-01-01') AS DECIMAL(38,8)), 2) AS DOUBLE) END
        FROM lines WHERE CAST(order_date AS DATE) BETWEEN DATE '2023-10-02' AND DATE '2024-03-31') AS revenue_change_percent
FROM (VALUES ('current', DATE '2024-01-01', DATE '2024-03-31'), ('previous', DATE '2023-10-02', DATE '2023-12-31')) p(period, s, e)
LEFT JOIN lines l ON CAST(l.order_date AS DATE) BETWEEN p.s AND p.e
GROUP BY p.period, p.s, p.e""")

PERIOD_TOP_PRODUCTS_SQL = _with("""
SELECT product_id, product_name, CAST(round(sum(rev), 2) AS DOUBLE) AS revenue FROM lines
WHERE CAST(order_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY 1, 2 ORDER BY round(sum(rev), 2) DESC NULLS LAST, product_id LIMIT 3""")

ORDER_STATUS_SUMMARY_SQL = _with("""
SELECT status, count(*) AS orders, CAST(round(sum(a), 2) AS DOUBLE) AS total_amount,
       CAST(round(CAST(sum(a) AS DECIMAL(38,8)) / count(*), 2) AS DOUBLE) AS average_amount
FROM (SELECT status, order_id, sum(rev) AS a FROM lines GROUP BY 1, 2) x GROUP BY status""")

LINE_REVENUE_STATS_SQL = _with("""
SELECT count(*) AS lines, CAST(min(rev) AS DOUBLE) AS min_revenue, CAST(max(rev) AS DOUBLE) AS max_revenue,
       CAST(avg(rev) AS DOUBLE) AS mean_revenue FROM lines""")

AVERAGE_LINE_VALUE_BY_REGION_SQL = _with("""
SELECT region_code, category, CAST(avg(rev) AS DOUBLE) AS average_revenue, count(*) AS lines
FROM lines WHERE status = 'DELIVERED' GROUP BY 1, 2""")

CUSTOMER_ORDER_COUNTS_SQL = _with("""
SELECT c.customer_id, c.customer_name, count(o.order_id) AS orders, min(o.order_date) AS first_order_date,
       max(o.order_date) AS last_order_date
FROM shop_customers c FULL OUTER JOIN clean_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.customer_name""")

UNITS_BY_PRODUCT_SQL = """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines FROM shop_order_items GROUP BY product_id"""

CATEGORY_PRICE_RANGE_SQL = """
SELECT category, max(cost_price) AS highest_price, min(cost_price) AS lowest_price FROM shop_products GROUP BY category"""

CATEGORIES_ABOVE_MEAN_PRICE_SQL = """
SELECT category, avg(cost_price) AS average_price, count(*) AS products FROM shop_products
GROUP BY category HAVING avg(cost_price) > 2000"""

DELIVERY_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE status = 'DELIVERED') AS delivered,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'DELIVERED') AS not_delivered, count(*) AS total FROM shop_orders"""

PRICE_TIER_COUNTS_SQL = """
SELECT CASE WHEN cost_price < 1000 THEN 'Budget' WHEN cost_price BETWEEN 1000 AND 3000 THEN 'Mid-Range' ELSE 'Premium' END AS price_tier,
       count(*) AS products, avg(cost_price) AS average_price FROM shop_products GROUP BY 1"""

ORDER_BATCH_CORRECTIONS_SQL = """
WITH repeated AS (
    SELECT later.order_id, later.batch_label, max(earlier.batch_label) AS previous_batch
    FROM (SELECT DISTINCT order_id, batch_label FROM shop_new_orders) later
    JOIN (SELECT DISTINCT order_id, batch_label FROM shop_new_orders) earlier
      ON earlier.order_id = later.order_id AND earlier.batch_label < later.batch_label
    GROUP BY ALL
),
after_lines AS (
    SELECT r.batch_label, r.previous_batch, r.order_id, item_id, product_id, quantity, unit_price, discount_percent
    FROM repeated r JOIN shop_new_order_items i ON i.order_id = r.order_id AND i.batch_label = r.batch_label
),
before_lines AS (
    SELECT r.batch_label, r.previous_batch, r.order_id, item_id, product_id, quantity, unit_price, discount_percent
    FROM repeated r JOIN shop_new_order_items i ON i.order_id = r.order_id AND i.batch_label = r.previous_batch
)
SELECT *, 'added' AS change, count(*) AS copies FROM (SELECT * FROM after_lines EXCEPT ALL SELECT * FROM before_lines) GROUP BY ALL
UNION ALL
SELECT *, 'removed' AS change, count(*) AS copies FROM (SELECT * FROM before_lines EXCEPT ALL SELECT * FROM after_lines) GROUP BY ALL
"""

ORDER_DETAILS_WITH_DEFAULTS_SQL = """
SELECT i.item_id, i.order_id, CASE WHEN o.status = 'PLACED' THEN 'Pending' ELSE o.status END AS status,
       CASE WHEN c.customer_id IS NOT NULL THEN coalesce(c.customer_type IN ('PREMIUM', 'VIP'), false) END AS is_premium,
       p.product_name, i.quantity, i.unit_price, coalesce(i.discount_percent, 0) AS discount_percent
FROM shop_order_items i
JOIN shop_orders o ON o.order_id = i.order_id
JOIN shop_products p ON p.product_id = i.product_id
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
"""
