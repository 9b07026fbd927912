"""Declared schemas of the marketplace tables.

Money is decimal(18,2), rates decimal(5,4) (0.05 = 5%), times are timestamps without
zone.  Child rows are nested in their parent: addresses in members, menu entries in
restaurant, categories and feature groups in product, adjustments and the delivery in
food_order, add-ons in order_item, the invoice in payment, grants in voucher and images
in feedback.
"""

from __future__ import annotations

MONEY = "decimal(18,2)"
RATE = "decimal(5,4)"

ADDRESS_FIELDS = (
    "name string, contact_no string, address_1 string, address_2 string, "
    "address_3 string, city string, state string, postcode string, country string"
)

DDL = {
    "members": (
        "id bigint, username string, email string, created_at timestamp_ntz, "
        "addresses array<struct<address_id: bigint, is_primary: boolean, name: string, "
        "contact_no: string, address_1: string, address_2: string, address_3: string, "
        "city: string, state: string, postcode: string, country: string>>"
    ),
    "restaurant": (
        "id bigint, code string, name string, description string, "
        "introduction_date timestamp_ntz, image_url string, opening_minute int, "
        "closing_minute int, is_temporarily_closed boolean, created_by_id bigint, "
        "address struct<address_id: bigint, name: string, contact_no: string, "
        "address_1: string, address_2: string, address_3: string, city: string, "
        "state: string, postcode: string, country: string>, "
        "menu array<struct<product_id: bigint, group_id: bigint, group_name: string, "
        "is_unavailable: boolean, from_date: timestamp_ntz, thru_date: timestamp_ntz>>"
    ),
    "product": (
        "id bigint, code string, name string, description string, "
        "introduction_date timestamp_ntz, image_url string, created_by_id bigint, "
        "categories array<struct<category_id: bigint, name: string, parent_id: bigint, "
        "parent_name: string, from_date: timestamp_ntz, thru_date: timestamp_ntz, "
        "is_primary: boolean>>, "
        "feature_groups array<struct<group_id: bigint, name: string, min: int, max: int, "
        "features: array<struct<feature_id: bigint, name: string, code: string>>>>"
    ),
    "food_order": (
        "id bigint, member_id bigint, ordered_at timestamp_ntz, order_type int, "
        "restaurant_id bigint, "
        f"adjustments array<struct<id: bigint, order_item_id: bigint, adjustment_type: int, "
        f"amount: {MONEY}, percentage: {RATE}>>, "
        "delivery struct<id: bigint, address_id: bigint, vendor_id: bigint, "
        "ordered_at: timestamp_ntz, estimated_arrive_at: timestamp_ntz>"
    ),
    "order_item": (
        f"id bigint, order_id bigint, product_id bigint, quantity int, unit_price {MONEY}, "
        "remarks string, "
        f"features array<struct<product_feature_id: bigint, quantity: int, "
        f"unit_price: {MONEY}, remarks: string>>"
    ),
    "payment": (
        f"id bigint, payment_method_id bigint, paid_at timestamp_ntz, ref_no string, "
        f"amount {MONEY}, payment_method_data string, "
        f"invoice struct<id: bigint, order_id: bigint, invoiced_at: timestamp_ntz, "
        f"amount: {MONEY}>"
    ),
    "monthly_subscription": (
        "id bigint, membership_id bigint, member_id bigint, from_date timestamp_ntz, "
        "thru_date timestamp_ntz, payment_ids array<bigint>"
    ),
    "price_component": (
        "id bigint, code string, price_type int, from_date timestamp_ntz, "
        f"thru_date timestamp_ntz, description string, amount {MONEY}, percentage {RATE}, "
        "product_id bigint, product_feature_id bigint, product_category_id bigint, "
        "quantity_break struct<id: bigint, from_quantity: int, thru_quantity: int>, "
        f"order_value struct<id: bigint, from_amount: {MONEY}, thru_amount: {MONEY}>, "
        "restaurant_id bigint, membership_id bigint, voucher_id bigint, vendor_id bigint, "
        "created_by_id bigint"
    ),
    "voucher": (
        "id bigint, name string, description string, usage_limit int, "
        "from_date timestamp_ntz, thru_date timestamp_ntz, created_by_id bigint, "
        "grants array<struct<distribution_id: bigint, member_id: bigint, "
        "redeemed_invoice_id: bigint>>"
    ),
    "feedback": (
        "id bigint, code string, order_id bigint, order_item_id bigint, rating int, "
        "content string, created_at timestamp_ntz, updated_at timestamp_ntz, status string, "
        "images array<struct<id: bigint, image_url: string, uploaded_at: timestamp_ntz>>"
    ),
    "membership": f"id bigint, name string, description string, price {MONEY}",
    "delivery_vendor": "id bigint, name string, description string",
}

#: Tables that jobs keep beside the given ones; empty until a job has written to them.
KEPT = {
    # Which voucher each line, add-on or order has got, and the grant that it used up.
    "voucher_settlement": (
        "target string, order_id bigint, order_item_id bigint, product_feature_id bigint, "
        "rule_id bigint, voucher_id bigint, distribution_id bigint"
    ),
}

#: Tables that owners supply for their catalogues; they are read as given, not ingested.
SUPPLIED = {"category_mapping": "id bigint, owner_id bigint, product_code string, category_name string"}

TABLE_NAMES = tuple(DDL)


def schema_of(name: str) -> str:
    """The declared schema of a marketplace table as a DDL string."""
    return DDL[name]
