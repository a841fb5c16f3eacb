"""Business constants shared by every job."""

import datetime as _dt

# Order statuses that count as a sale.
VALID_STATUSES = ("Completed", "Shipped")

# All order statuses an order may carry after cleaning.
ORDER_STATUSES = ("Completed", "Shipped", "Returned", "Cancelled")

# Date at which recency and churn are measured.
AS_OF = _dt.date(2026, 1, 1)

# Raw text values that mean "no value" in the extracts.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "nan", "NaN", "None")

# Primary key of each table (first column of each extract).
PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "order_item_id",
    "returns": "return_id",
}

# Tables in parent-first order.
TABLE_ORDER = ("customers", "products", "orders", "order_items", "returns")
