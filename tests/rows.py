"""Source table row builders with defaults, so each test specifies only the relevant fields.

All names and addresses are synthetic. The run date is the default, Monday 2024-07-01.
"""

PRIOR_DAY = "2024-06-18"
CURRENT_DAY = "2024-06-25"


def dim_product_row(product_key, brand, category="Flower"):
    return {"insights_product_key": product_key, "brand": brand, "category": category}


def daily_sales_row(product_key, sold_on, sales, **overrides):
    defaults = {"state": "WA", "quantity": 1, "loaded_at": "2024-07-01"}
    return {
        **defaults,
        "insights_product_key": product_key,
        "sold_on": sold_on,
        "sales": sales,
        **overrides,
    }


def receipt_line_row(store_id, sold_at, price=10, **overrides):
    defaults = {
        "state": "WA",
        "company_id": 1,
        "insights_product_key": 1,
        "customer_key": 1,
        "receipt_id": 1,
        "discount": 0,
        "is_delivery": 0,
        "exclude_from_insights": 0,
        "loaded_at": "2024-07-01",
    }
    return {
        **defaults,
        "store_id": store_id,
        "transaction_date_local": sold_at,
        "base_price": price,
        **overrides,
    }


def store_row(store_id, date_created="2020-01-01", **overrides):
    return {
        "state": "WA",
        "company_id": 1,
        "active": 1,
        "store_id": store_id,
        "date_created": date_created,
        **overrides,
    }


def menu_item_row(item_id, **overrides):
    return {"store_id": 1, "product_id": 1, "imported_product_id": item_id, **overrides}


def link_event_row(action, event_time, **overrides):
    return {
        "userid": 1,
        "importedproductid": 1,
        "productid": 1,
        "action": action,
        "eventdatepst": event_time,
        **overrides,
    }


TWO_BRANDS = [dim_product_row(1, "Acme"), dim_product_row(2, "Birch")]
# Acme's share rises from 50% to 75%.
ACME_SHARE_GAIN_ROWS = [
    daily_sales_row(1, PRIOR_DAY, 50),
    daily_sales_row(2, PRIOR_DAY, 50),
    daily_sales_row(1, CURRENT_DAY, 75),
    daily_sales_row(2, CURRENT_DAY, 25),
]
# Only the second customer has demographics.
CUSTOMERS = [
    {"customer_key": 1},
    {"customer_key": 2, "gender": "F", "dob": "1990-01-01"},
]
