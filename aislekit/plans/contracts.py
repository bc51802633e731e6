"""Column contracts of the delivered warehouse feeds, as data.

Feeds arrive as text; these lists give the source columns in contract
order, which types they take after cleaning and which batch columns travel
with them."""

from __future__ import annotations

# Customer feed: key, then the thirteen attributes in contract order.
CUSTOMER_KEY = "customer_id"
CUSTOMER_ATTRIBUTES = [
    "age", "gender", "income_bracket", "loyalty_program", "membership_years", "churned", "marital_status",
    "number_of_children", "education_level", "occupation", "customer_zip_code", "customer_city", "customer_state",
]
CUSTOMER_SCD_COLUMNS = ["version", "effective_start_date"]
CUSTOMER_INT_COLUMNS = ["age", "membership_years", "number_of_children"]
CUSTOMER_SOURCE_COLUMNS = [CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES]

# Product feed: key, then the fifteen attributes in contract order.
PRODUCT_KEY = "product_id"
PRODUCT_ATTRIBUTES = [
    "product_name", "product_brand", "product_category", "product_rating", "product_review_count", "product_stock",
    "product_return_rate", "product_size", "product_weight", "product_color", "product_material",
    "product_manufacture_date", "product_expiry_date", "product_shelf_life", "unit_price",
]
PRODUCT_DOUBLE_COLUMNS = [
    "product_rating", "product_review_count", "product_stock", "product_return_rate", "product_weight", "unit_price",
]
PRODUCT_INT_COLUMNS = ["product_shelf_life"]
PRODUCT_TIMESTAMP_COLUMNS = ["product_manufacture_date", "product_expiry_date", "last_updated"]
PRODUCT_SOURCE_COLUMNS = [PRODUCT_KEY, *PRODUCT_ATTRIBUTES]

# Sales feed: key, then the eighteen other source columns in contract order.
SALES_KEY = "transaction_id"
SALES_OTHER_COLUMNS = [
    "transaction_date", "customer_id", "product_id", "quantity", "unit_price", "discount_applied", "payment_method",
    "store_location", "transaction_hour", "day_of_week", "week_of_year", "month_of_year", "total_sales",
    "promotion_id", "promotion_type", "holiday_season", "season", "weekend",
]
SALES_INT_COLUMNS = ["quantity", "transaction_hour", "week_of_year", "month_of_year"]
SALES_DOUBLE_COLUMNS = ["unit_price", "discount_applied", "total_sales", "promotion_id"]
SALES_BOOLEAN_COLUMNS = ["holiday_season", "weekend"]
SALES_TEXT_COLUMNS = ["payment_method", "store_location", "day_of_week", "promotion_type", "season"]
SALES_SOURCE_COLUMNS = [SALES_KEY, *SALES_OTHER_COLUMNS]

# Layouts accepted for sales transaction times, in order of preference.
SALES_TIME_LAYOUTS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd"]
# Layouts accepted for product times.
PRODUCT_TIME_LAYOUTS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd"]

BATCH_COLUMNS = ["load_type", "batch_label", "source_file"]
ENTITIES = ("customer", "product", "sales")
LOAD_TYPES = ("historical", "incremental")

SOURCE_COLUMNS = {
    "customer": [*CUSTOMER_SOURCE_COLUMNS, *CUSTOMER_SCD_COLUMNS],
    "product": [*PRODUCT_SOURCE_COLUMNS, "last_updated"],
    "sales": SALES_SOURCE_COLUMNS,
}
FEED_TABLES = {"customer": "customer_feed", "product": "product_feed", "sales": "sales_feed"}

# Text and number written where a cleaned attribute is missing.
UNKNOWN_TEXT = "Unknown"
