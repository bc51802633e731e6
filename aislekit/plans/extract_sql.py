"""Independent DuckDB statements of what the order-extract and preparation
queries return, over the raw tables registered as views under their names."""

# The extract with exact numbers and parsed dates, plus per-customer totals.
_TYPED = r"""
typed AS (
  SELECT row_id, order_ref, try_strptime(order_date, '%m/%d/%Y')::DATE AS order_date, customer_ref, customer_name,
         product_ref, TRY_CAST(trim(sales) AS DECIMAL(28,8)) AS sales
  FROM order_extract
),
totals AS (
  SELECT customer_ref, arg_min(customer_name, row_id) AS customer_name, sum(sales) AS t FROM typed GROUP BY customer_ref
)
"""


def _with(body: str) -> str:
    return "WITH " + _TYPED + body


CUSTOMER_RANK_BY_SPEND_SQL = _with("""
SELECT customer_ref, customer_name, CAST(t AS DOUBLE) AS total_sales,
       CAST(rank() OVER (ORDER BY t DESC NULLS LAST) AS INTEGER) AS sales_rank FROM totals""")

TOP_SPENDERS_WITH_TIES_SQL = _with("""
SELECT * FROM (SELECT customer_ref, customer_name, CAST(t AS DOUBLE) AS total_sales,
       CAST(rank() OVER (ORDER BY t DESC NULLS LAST) AS INTEGER) AS sales_rank FROM totals) r WHERE sales_rank <= 3""")

BOTTOM_SPENDERS_SQL = _with("""
SELECT customer_ref, customer_name, CAST(t AS DOUBLE) AS total_sales FROM totals ORDER BY t NULLS LAST, customer_ref LIMIT 5""")

ABOVE_AVERAGE_CUSTOMERS_SQL = _with("""
SELECT customer_ref, customer_name, CAST(t AS DOUBLE) AS total_sales, (SELECT CAST(avg(t) AS DOUBLE) FROM totals) AS average_total
FROM totals WHERE t > (SELECT avg(t) FROM totals)""")

SINGLE_ORDER_CUSTOMERS_SQL = _with("""
SELECT customer_ref, arg_min(customer_name, row_id) AS customer_name, min(order_ref) AS order_ref
FROM typed GROUP BY customer_ref HAVING count(DISTINCT order_ref) = 1""")

LARGEST_ORDER_BY_CUSTOMER_SQL = _with("""
SELECT o.customer_ref, t.customer_name, CAST(max(v) AS DOUBLE) AS largest_order_value, count(*) AS orders
FROM (SELECT customer_ref, order_ref, sum(sales) AS v FROM typed GROUP BY 1, 2) o JOIN totals t USING (customer_ref)
GROUP BY o.customer_ref, t.customer_name""")

CUSTOMER_MAX_LINES_SQL = _with("""
SELECT row_id, customer_ref, order_ref, product_ref, CAST(sales AS DOUBLE) AS sales FROM typed x
WHERE customer_ref IS NOT NULL AND sales = (SELECT max(sales) FROM typed y WHERE y.customer_ref = x.customer_ref)""")

ABOVE_AVERAGE_LINES_SQL = _with("""
SELECT row_id, order_ref, customer_ref, CAST(sales AS DOUBLE) AS sales FROM typed WHERE sales > (SELECT avg(sales) FROM typed)""")

CUSTOMER_LINE_SEQUENCE_SQL = _with("""
SELECT row_id, customer_ref, order_date,
       CAST(row_number() OVER (PARTITION BY customer_ref ORDER BY order_date NULLS FIRST, row_id) AS INTEGER) AS line_number
FROM typed""")

SALES_BY_MONTH_NUMBER_SQL = _with("""
SELECT CAST(month(order_date) AS INTEGER) AS month, CAST(sum(sales) AS DOUBLE) AS total_sales, count(*) AS lines
FROM typed WHERE order_date IS NOT NULL GROUP BY 1""")

NORMALIZE_ORDER_EXTRACT_SQL = """
SELECT row_id, order_ref, try_strptime(order_date, '%m/%d/%Y')::DATE AS order_date,
       try_strptime(ship_date, '%m/%d/%Y')::DATE AS ship_date, ship_mode, customer_ref, product_ref,
       TRY_CAST(trim(sales) AS DECIMAL(10,4)) AS sales, TRY_CAST(trim(quantity) AS INTEGER) AS quantity,
       TRY_CAST(trim(discount) AS DECIMAL(4,2)) AS discount, TRY_CAST(trim(profit) AS DECIMAL(10,4)) AS profit
FROM order_extract"""

SALES_PREP_JOB_SQL = """
WITH f AS (
  SELECT row_id, order_ref, order_date, ship_date, ship_mode, customer_ref, customer_name, segment, product_ref, category,
         sub_category, product_name,
         coalesce(TRY_CAST(trim(sales) AS DECIMAL(10,4)), 0) AS sales, coalesce(TRY_CAST(trim(quantity) AS INTEGER), 0) AS quantity,
         coalesce(TRY_CAST(trim(discount) AS DECIMAL(4,2)), 0) AS discount, coalesce(TRY_CAST(trim(profit) AS DECIMAL(10,4)), 0) AS profit
  FROM order_extract)
SELECT min(row_id) AS row_id, order_ref, order_date, customer_ref, product_ref, sales, quantity, discount, profit,
       CAST(sales * quantity AS DECIMAL(20,4)) AS total_amount
FROM f GROUP BY order_ref, order_date, ship_date, ship_mode, customer_ref, customer_name, segment, product_ref, category,
         sub_category, product_name, sales, quantity, discount, profit"""

CATALOG_PREP_JOB_SQL = """
SELECT DISTINCT listing_id, coalesce(title, 'Unknown') AS title, coalesce(final_price, 0) AS final_price,
       coalesce(rating, 0) AS rating, coalesce(seller_name, 'Unknown') AS seller_name, coalesce(discount, 'Unknown') AS discount,
       coalesce(videos, 0) AS videos,
       coalesce(title, 'Unknown') || ' (Sold by: ' || coalesce(seller_name, 'Unknown') || ')' AS product_summary
FROM marketplace_listings WHERE title IS NOT NULL AND final_price IS NOT NULL AND coalesce(rating, 0) > 4"""

PRODUCT_ETL_JOB_SQL = r"""
WITH o AS (
  SELECT order_id, CASE WHEN customer_id IS NULL OR regexp_matches(customer_id, '^\s*$') THEN NULL ELSE customer_id END AS customer_id
  FROM shop_orders)
SELECT i.item_id, o.customer_id, i.product_id, i.unit_price,
       CAST(round(CAST(i.unit_price AS DECIMAL(16,6)) * 1.18, 2) AS DOUBLE) AS price_with_tax
FROM shop_order_items i JOIN o ON i.order_id = o.order_id WHERE o.customer_id IS NOT NULL"""

STORE_REVENUE_JOB_SQL = """
SELECT store_location, CAST(sum(coalesce(TRY_CAST(trim(total_sales) AS DECIMAL(30,8)), 0)) AS DOUBLE) AS total_revenue
FROM (SELECT DISTINCT * FROM sales_feed) d GROUP BY store_location"""

DUPLICATE_TRANSACTION_IDS_SQL = """
SELECT transaction_id, count(*) AS rows,
       count(DISTINCT (transaction_date, customer_id, product_id, quantity, unit_price, discount_applied, payment_method,
                       store_location, transaction_hour, day_of_week, week_of_year, month_of_year, total_sales,
                       promotion_id, promotion_type, holiday_season, season, weekend)) AS distinct_rows,
       count(DISTINCT batch_label) AS batches
FROM sales_feed WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1"""
