"""Small hand-written feeds with known results (all rows are made up for the tests)."""

from __future__ import annotations

import datetime

from basketworks import schemas

DEFAULTS = dict(
    manufacturer="Acme", customer="An", customer_email="an@example.com", date=datetime.date(2021, 1, 3),
    traffic_source="Direct", branch="North – Hub", product_category="Makeup", province="P1", order_id=None,
    product_name=None, district="D1", version="v1", order_status="Không hủy", payment_method="COD",
    revenue=None, discount_amount=0.0, total_invoice=None, amount_received=None, quantity=1, shipping_fee=0,
)


def line(order_id, product_name, revenue, **overrides):
    row = dict(DEFAULTS, order_id=order_id, product_name=product_name, revenue=revenue, **overrides)
    return tuple(row[c] for c in schemas.TRANSACTION_FEED.fieldNames())


GOLDEN_LINES = [
    line(1, "Red Lip Tint 5ml", 100, discount_amount=-10.0),
    line(1, " Red Lip Tint 5ml ", 80, version="v2"),
    line(1, "Red Lip Tint 9ml", 150),
    line(1, "Soft Face Wash 50ml", 50),
    line(2, "Red Lip Tint 5ml", 100),
    line(2, "Soft Face Wash 50ml", 50),
    line(2, "Hair Oil", 70, product_category="Hair Care"),
    line(3, "Hair Oil", 70, product_category="Hair Care", customer_email="--", branch="South - Hub",
         date=datetime.date(2021, 1, 6)),
    line(4, "Red Lip Tint 5ml", 100, order_status="Hủy", quantity=0),
    line(4, "Hair Oil", 70, order_status="Hủy"),
    line(None, "Hair Oil", 70),
    line(5, "Tote Bag", 20, manufacturer="--"),
    line(5, "Soft Face Wash 50ml", 50),
    line(6, "Free Sample", None),
]
GOLDEN_GIFTS = [(1, "Mini Mask"), (1, "Mini Mask"), (2, "Hair Oil"), (2, "  "), (99, "Mini Mask")]
GOLDEN_SHIPPING = [(1, 30), (2, -5), (99, 0)]


def golden_bronze(spark):
    return {
        "transactions": spark.createDataFrame(GOLDEN_LINES, schemas.TRANSACTION_FEED),
        "gifts": spark.createDataFrame(GOLDEN_GIFTS, schemas.GIFT_FEED),
        "shipping": spark.createDataFrame(GOLDEN_SHIPPING, schemas.SHIPPING_FEED),
    }
