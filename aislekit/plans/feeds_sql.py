"""Independent DuckDB statements of what the feed cleaning, silver tables,
simple dimensions and file audits return, over the delivered feed tables
registered as views under their names."""

from aislekit.plans import contracts as c

# White space as in the cleaning rules: space, tab, LF, VT, FF, CR.
_WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _b(x: str) -> str:
    """Blank rule: NULL or only white space becomes NULL."""
    return f"CASE WHEN length(trim({x}, {_WS})) > 0 THEN {x} END"


def _int(x: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST(trim({_b(x)}, {_WS}) AS DECIMAL(38,10))) AS INTEGER)"


def _dbl(x: str) -> str:
    return f"TRY_CAST(trim({_b(x)}, {_WS}) AS DOUBLE)"


def _bool(x: str) -> str:
    t = f"lower(trim({_b(x)}, {_WS}))"
    return f"CASE WHEN {t} IN ('true','yes','y','1') THEN true WHEN {t} IN ('false','no','n','0') THEN false END"


def _fp(cols: list[str]) -> str:
    return "sha256(concat_ws('||', " + ", ".join(f"coalesce({_b(x)}, '<NULL>')" for x in cols) + "))"


def _ts(x: str, layouts: list[str]) -> str:
    return "coalesce(" + ", ".join(f"try_strptime({_b(x)}, '{f}')" for f in layouts) + ")"


def _numeric_order(x: str) -> str:
    num = f"CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"
    return f"({num}) IS NULL, {num}, {x}"


_SALES_LAYOUTS = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"]
_PRODUCT_LAYOUTS = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%d"]


def _sales_value(x: str) -> str:
    if x == "transaction_date":
        return f"CAST({_ts(x, _SALES_LAYOUTS)} AS TIMESTAMP)"
    if x in c.SALES_INT_COLUMNS:
        return f"coalesce({_int(x)}, 0)"
    if x in c.SALES_DOUBLE_COLUMNS:
        return f"coalesce({_dbl(x)}, 0.0)"
    if x in c.SALES_BOOLEAN_COLUMNS:
        return _bool(x)
    if x in c.SALES_TEXT_COLUMNS:
        return f"coalesce({_b(x)}, 'Unknown')"
    return _b(x)


CLEAN_SALES_FEED_SQL = (
    "SELECT * EXCLUDE (fp) FROM (SELECT " + _b("transaction_id") + " AS transaction_id, "
    + ", ".join(f"{_sales_value(x)} AS {x}" for x in c.SALES_OTHER_COLUMNS)
    + ", load_type, batch_label, " + _fp(c.SALES_OTHER_COLUMNS) + " AS fp FROM sales_feed) s "
    + "WHERE transaction_id IS NOT NULL "
    + "QUALIFY row_number() OVER (PARTITION BY batch_label, transaction_id ORDER BY fp DESC) = 1"
)


def _customer_value(x: str) -> str:
    if x in c.CUSTOMER_INT_COLUMNS:
        return f"coalesce({_int(x)}, 0)"
    if x == "churned":
        return _bool(x)
    return f"coalesce({_b(x)}, 'Unknown')"


CLEAN_CUSTOMER_FEED_SQL = (
    "SELECT * EXCLUDE (fp) FROM (SELECT " + _b("customer_id") + " AS customer_id, "
    + ", ".join(f"{_customer_value(x)} AS {x}" for x in c.CUSTOMER_ATTRIBUTES)
    + f", {_int('version')} AS version, CAST(try_strptime({_b('effective_start_date')}, '%Y-%m-%d') AS DATE) AS effective_start_date"
    + ", load_type, batch_label, " + _fp(c.CUSTOMER_ATTRIBUTES) + " AS fp FROM customer_feed) s "
    + "WHERE customer_id IS NOT NULL "
    + "QUALIFY row_number() OVER (PARTITION BY batch_label, customer_id, version ORDER BY fp DESC) = 1"
)


def _product_value(x: str) -> str:
    if x in c.PRODUCT_DOUBLE_COLUMNS:
        return f"coalesce({_dbl(x)}, 0.0)"
    if x in c.PRODUCT_INT_COLUMNS:
        return f"coalesce({_int(x)}, 0)"
    if x in c.PRODUCT_TIMESTAMP_COLUMNS:
        return f"CAST({_ts(x, _PRODUCT_LAYOUTS)} AS TIMESTAMP)"
    return f"coalesce({_b(x)}, 'Unknown')"


_CLEAN_PRODUCTS = (
    "SELECT * EXCLUDE (fp) FROM (SELECT " + _b("product_id") + " AS product_id, "
    + ", ".join(f"{_product_value(x)} AS {x}" for x in c.PRODUCT_ATTRIBUTES)
    + f", {_product_value('last_updated')} AS last_updated, load_type, batch_label, "
    + _fp(c.PRODUCT_ATTRIBUTES) + " AS fp FROM product_feed) s WHERE product_id IS NOT NULL "
    + "QUALIFY row_number() OVER (PARTITION BY batch_label, product_id "
    + "ORDER BY CAST(last_updated AS DATE) DESC NULLS LAST, fp DESC) = 1"
)

CLEAN_PRODUCT_FEED_SQL = _CLEAN_PRODUCTS

_PRODUCT_COLUMNS = ", ".join([*c.PRODUCT_ATTRIBUTES, "last_updated"])

PRODUCT_SCD1_UPSERT_SQL = f"""
WITH clean AS ({_CLEAN_PRODUCTS}),
latest AS (
  SELECT *, min(batch_label) OVER (PARTITION BY product_id) AS first_batch FROM clean
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batch_label DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY first_batch, {_numeric_order('product_id')}) AS BIGINT) AS product_sk,
       product_id, {_PRODUCT_COLUMNS}
FROM latest"""

DIM_PRODUCT_BUILD_SQL = PRODUCT_SCD1_UPSERT_SQL + """
UNION ALL SELECT 0, 'Unknown', 'Unknown', 'Unknown', 'Unknown', 0, 0, 0, 0, 'Unknown', 0, 'Unknown', 'Unknown',
       NULL, NULL, 0, 0, NULL"""

_LEDGER_COLUMNS = ", ".join([*c.SALES_OTHER_COLUMNS, "batch_label"])

_LEDGER = f"""
WITH clean AS ({CLEAN_SALES_FEED_SQL}),
first AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_label) = 1)
SELECT CAST(row_number() OVER (ORDER BY batch_label, {_numeric_order('transaction_id')}) AS BIGINT) AS sales_sk,
       transaction_id, {_LEDGER_COLUMNS}
FROM first"""

SALES_LEDGER_APPEND_SQL = _LEDGER

DIM_PROMOTION_BUILD_SQL = f"""
WITH ledger AS ({_LEDGER}),
pairs AS (SELECT DISTINCT CAST(trunc(promotion_id) AS BIGINT) AS promotion_id, promotion_type FROM ledger
          WHERE CAST(trunc(promotion_id) AS BIGINT) <> 0)
SELECT promotion_id, promotion_type, CAST(row_number() OVER (ORDER BY promotion_id, promotion_type) AS BIGINT) AS promotion_sk
FROM pairs
UNION ALL SELECT 0, 'Unknown', 0"""

DIM_DATE_BUILD_SQL = f"""
WITH ledger AS ({_LEDGER}),
days AS (SELECT DISTINCT CAST(transaction_date AS DATE) AS d FROM ledger WHERE transaction_date IS NOT NULL)
SELECT d AS date, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_sk, CAST(day(d) AS INTEGER) AS day,
       strftime(d, '%A') AS day_name, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year, dayofweek(d) IN (0, 6) AS weekend
FROM days
UNION ALL SELECT NULL, 0, 0, 'Unknown', 0, 0, 0, 'Unknown', 0, 0, false"""

KPI_PRODUCT_QUALITY_SQL = f"""
WITH products AS ({PRODUCT_SCD1_UPSERT_SQL}),
s AS (SELECT product_category, count(*) AS n,
             sum(CAST(round(CAST(product_return_rate AS DECIMAL(24,6)) * 1000000) AS HUGEINT)) AS total,
             max(product_return_rate) AS highest
      FROM products GROUP BY product_category)
SELECT product_category, n AS number_of_products,
       CAST(floor((2 * total + 100 * n) / (200 * n)) AS DOUBLE) / 10000 AS average_return_rate,
       highest AS highest_return_rate
FROM s"""

_MANIFEST_COUNT = f"CASE WHEN regexp_full_match(trim(row_count, {_WS}), '[0-9]+') THEN TRY_CAST(trim(row_count, {_WS}) AS BIGINT) END"

FEED_MANIFEST_CHECK_SQL = f"""
WITH m AS (SELECT source_file, table_name, {_MANIFEST_COUNT} AS n, announced_at FROM feed_manifest),
g AS (SELECT source_file, arg_min({{'t': table_name, 'n': n}}, announced_at) AS first, count(*) AS announcements,
             count(DISTINCT coalesce(CAST(n AS VARCHAR), '<NULL>')) AS versions
      FROM m GROUP BY source_file)
SELECT source_file, first.t AS table_name, announcements,
       CASE WHEN versions = 1 THEN first.n END AS declared_count,
       CASE WHEN announcements > 1 THEN 'DUPLICATE' WHEN (CASE WHEN versions = 1 THEN first.n END) IS NULL THEN 'BAD_COUNT'
            ELSE 'OK' END AS status
FROM g"""

LANDING_AUDIT_JOB_SQL = f"""
WITH chk AS ({FEED_MANIFEST_CHECK_SQL}),
exp AS (SELECT source_file, CASE WHEN status = 'OK' THEN declared_count END AS expected FROM chk),
act AS (SELECT source_file, count(*) AS actual FROM (
          SELECT source_file FROM customer_feed UNION ALL SELECT source_file FROM product_feed
          UNION ALL SELECT source_file FROM sales_feed) f GROUP BY source_file)
SELECT coalesce(exp.source_file, act.source_file) AS dataset,
       split_part(coalesce(exp.source_file, act.source_file), '/', 2) AS entity,
       exp.expected, coalesce(act.actual, 0) AS actual, coalesce(act.actual, 0) - exp.expected AS difference,
       CASE WHEN coalesce(act.actual, 0) - exp.expected = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM exp FULL OUTER JOIN act ON exp.source_file = act.source_file"""

RAW_FEED_INGEST_SQL = (
    "SELECT " + ", ".join(c.SALES_SOURCE_COLUMNS)
    + ", batch_label, source_file FROM sales_feed WHERE starts_with(source_file, 'landing/sales/incremental/')"
)

IGNORED_SALES_CORRECTIONS_SQL = f"""
WITH clean AS ({CLEAN_SALES_FEED_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY load_type <> 'historical', batch_label) AS n,
         row_number() OVER (PARTITION BY transaction_id ORDER BY load_type = 'historical', batch_label DESC) AS from_last
  FROM clean
),
changed AS (
  SELECT transaction_id FROM (
    SELECT DISTINCT * EXCLUDE (load_type, batch_label, n, from_last) FROM ranked WHERE n = 1 OR from_last = 1
  ) GROUP BY transaction_id HAVING count(*) > 1
)
SELECT a.transaction_id, a.batch_label AS ledger_batch, b.batch_label AS latest_batch,
       a.quantity AS ledger_quantity, b.quantity AS latest_quantity, a.total_sales AS ledger_total,
       b.total_sales AS latest_total,
       CAST(round(CAST(b.total_sales AS DECIMAL(24,6)) - CAST(a.total_sales AS DECIMAL(24,6)), 2) AS DOUBLE) AS difference
FROM ranked a JOIN ranked b ON a.transaction_id = b.transaction_id AND a.n = 1 AND b.from_last = 1
WHERE a.transaction_id IN (SELECT transaction_id FROM changed)"""

STORE_DAILY_SALES_SQL = f"""
WITH ledger AS ({_LEDGER})
SELECT store_location, CAST(transaction_date AS DATE) AS sale_date, count(*) AS transactions,
       CAST(sum(CAST(total_sales AS DECIMAL(24,6))) AS DOUBLE) AS revenue, count(DISTINCT customer_id) AS customers
FROM ledger WHERE transaction_date IS NOT NULL GROUP BY 1, 2"""

SALES_FEED_QUALITY_SQL = f"""
WITH clean AS ({CLEAN_SALES_FEED_SQL}),
kept AS (SELECT batch_label, count(*) AS kept_rows FROM clean GROUP BY 1),
d AS (SELECT batch_label, count(*) AS n FROM (SELECT DISTINCT * FROM sales_feed) x GROUP BY 1)
SELECT f.batch_label, count(*) AS rows,
       count(*) FILTER (WHERE {_b('transaction_id')} IS NULL) AS blank_ids,
       count(*) - min(d.n) AS repeated_rows,
       count(*) FILTER (WHERE {_b('transaction_date')} IS NOT NULL AND {_ts('transaction_date', _SALES_LAYOUTS)} IS NULL) AS unreadable_dates,
       count(*) FILTER (WHERE {_b('total_sales')} IS NOT NULL AND {_dbl('total_sales')} IS NULL) AS unreadable_amounts,
       coalesce(min(kept.kept_rows), 0) AS kept_rows
FROM sales_feed f JOIN d ON d.batch_label = f.batch_label LEFT JOIN kept ON kept.batch_label = f.batch_label
GROUP BY f.batch_label"""

# The sales fact has exactly one row per ledger sale and these KPIs use no
# dimension key, so they are stated over the ledger.
KPI_NET_MARGIN_BY_STORE_SQL = f"""
WITH ledger AS ({_LEDGER})
SELECT store_location, CAST(sum(CAST(total_sales AS DECIMAL(24,6))) AS DOUBLE) AS gross_revenue,
       CAST(sum(CAST(discount_applied AS DECIMAL(24,6))) AS DOUBLE) AS discount_amount, count(*) AS transaction_count,
       CAST(sum(CAST(total_sales AS DECIMAL(24,6))) - sum(CAST(discount_applied AS DECIMAL(24,6))) AS DOUBLE) AS net_margin
FROM ledger GROUP BY store_location"""

KPI_AOV_BY_PROMOTION_SQL = f"""
WITH ledger AS ({_LEDGER})
SELECT promotion_type, CAST(sum(CAST(total_sales AS DECIMAL(24,6))) AS DOUBLE) / count(*) AS aov
FROM ledger GROUP BY promotion_type"""

KPI_STORE_TRAFFIC_SQL = f"""
WITH ledger AS ({_LEDGER}),
s AS (SELECT store_location, day_of_week, transaction_hour, count(*) AS n,
             sum(CAST(round(CAST(total_sales AS DECIMAL(24,6)) * 1000000) AS HUGEINT)) AS total
      FROM ledger GROUP BY 1, 2, 3)
SELECT store_location, day_of_week, transaction_hour, n AS transaction_count,
       CAST(CASE WHEN total >= 0 THEN floor((2 * total + 10000 * n) / (20000 * n))
                 ELSE -floor((-2 * total + 10000 * n) / (20000 * n)) END AS DOUBLE) / 100 AS average_transaction_value
FROM s"""
