"""Declared schemas of the nine raw marketplace tables.

Ids are strings, money is ``decimal(18,2)`` (summed exactly, converted to
double only on output) and timestamps carry no zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)
_D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP_ORDERS = _struct(
    ("order_id", _S),
    ("customer_id", _S),
    ("order_status", _S),
    ("order_purchase_timestamp", _TS),
    ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS),
    ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
)

ORDER_CUSTOMERS = _struct(
    ("customer_id", _S),
    ("customer_unique_id", _S),
    ("customer_zip_code_prefix", _I),
    ("customer_city", _S),
    ("customer_state", _S),
)

ORDER_ITEMS = _struct(
    ("order_id", _S),
    ("order_item_id", _I),
    ("product_id", _S),
    ("seller_id", _S),
    ("shipping_limit_date", _TS),
    ("price", _MONEY),
    ("freight_value", _MONEY),
)

ORDER_PAYMENTS = _struct(
    ("order_id", _S),
    ("payment_sequential", _I),
    ("payment_type", _S),
    ("payment_installments", _I),
    ("payment_value", _MONEY),
)

ORDER_REVIEWS = _struct(
    ("review_id", _S),
    ("order_id", _S),
    ("review_score", _I),
    ("review_comment_title", _S),
    ("review_comment_message", _S),
    ("review_creation_date", _TS),
    ("review_answer_timestamp", _TS),
)

# Column names keep the source's spelling ("lenght").
PRODUCTS = _struct(
    ("product_id", _S),
    ("product_category_name", _S),
    ("product_name_lenght", _I),
    ("product_description_lenght", _I),
    ("product_photos_qty", _I),
    ("product_weight_g", _I),
    ("product_length_cm", _I),
    ("product_height_cm", _I),
    ("product_width_cm", _I),
)

CATEGORY_TRANSLATION = _struct(
    ("product_category_name", _S),
    ("product_category_name_english", _S),
)

SELLERS = _struct(
    ("seller_id", _S),
    ("seller_zip_code_prefix", _I),
    ("seller_city", _S),
    ("seller_state", _S),
)

GEOLOCATION = _struct(
    ("geolocation_zip_code_prefix", _I),
    ("geolocation_lat", _D),
    ("geolocation_lng", _D),
    ("geolocation_city", _S),
    ("geolocation_state", _S),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_customers": ORDER_CUSTOMERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "category_translation": CATEGORY_TRANSLATION,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
}
