"""A hand-checked eight-order fixture that pins the report's edge cases.

``as_of`` is 2024-03-31 12:00:00, so the trailing window starts at
2024-03-01 12:00:00. Every order has one line; the lines exercise the exact
window bounds, a second variant of one template, a refund, a missing
seller, a null discount and a product listed below cost. The stores,
sellers and products are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal as D

AS_OF = "2024-03-31 12:00:00"


def _ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


# (order, date_order, session, user, variant, qty, price, discount)
ORDERS = [
    (1, "2024-03-01 12:00:00", 2, 7, 1001, "3", "10", "10"),
    (2, "2024-03-01 11:59:59", 10, 7, 1002, "2", "12", "0"),
    (3, "2024-03-31 12:00:00", 10, 8, 1001, "4", "9", "50"),
    (4, "2024-03-31 12:00:01", 2, 8, 1001, "100", "10", "0"),
    (5, "2024-01-15 09:00:00", 11, 7, 2001, "5", "4", "100"),
    (6, "2024-03-20 10:00:00", 2, None, 1001, "50", "10", "0"),
    (7, "2024-03-25 10:00:00", 2, 7, 1001, "-1", "10", "10"),
    (8, "2024-03-10 10:00:00", 11, 8, 1002, "1.5", "10", None),
]


def _dec(v):
    return None if v is None else D(v)


def fixture_rows(with_history: bool = True) -> dict[str, list[dict]]:
    """The fixture's rows; ``with_history`` adds an older version of line 1 and an
    exact repeat of line 2, which must not change any result."""
    orders, lines = [], []
    for oid, when, session, user, variant, qty, price, disc in ORDERS:
        stamp = _ts(when)
        orders.append(
            {"id": oid, "name": f"T{oid}", "date_order": stamp, "session_id": session, "user_id": user, "create_date": stamp}
        )
        lines.append(
            {
                "id": oid,
                "order_id": oid,
                "product_id": variant,
                "qty": _dec(qty),
                "price_unit": _dec(price),
                "discount": _dec(disc),
                "create_date": stamp,
                "write_date": stamp + timedelta(minutes=5),
            }
        )
    if with_history:
        older = dict(lines[0], qty=D("99"), write_date=lines[0]["write_date"] - timedelta(minutes=1))
        lines = [older] + lines + [dict(lines[1])]
    return {
        "stores": [{"id": 1, "name": "North"}, {"id": 2, "name": "South"}, {"id": 3, "name": "Unopened"}],
        "sessions": [
            {"id": 2, "config_id": 1, "name": "S2", "user_id": 7},
            {"id": 10, "config_id": 1, "name": "S10", "user_id": 7},
            {"id": 11, "config_id": 2, "name": "S11", "user_id": 8},
        ],
        "users": [{"id": 7, "partner_id": 70, "login": "a"}, {"id": 8, "partner_id": 80, "login": "b"}],
        "partners": [{"id": 70, "name": "Seller A"}, {"id": 80, "name": "Seller B"}],
        "categories": [{"id": 1, "name": "Drinks"}, {"id": 2, "name": "Snacks"}],
        "templates": [
            {"id": 100, "name": "Coffee", "categ_id": 1, "barcode": None, "list_price": D("10"), "standard_price": D("6")},
            {"id": 200, "name": "Chips", "categ_id": 2, "barcode": "7702001", "list_price": D("4"), "standard_price": D("5")},
            {"id": 300, "name": "Tea", "categ_id": 1, "barcode": None, "list_price": D("3"), "standard_price": D("1")},
        ],
        "variants": [
            {"id": 1001, "product_tmpl_id": 100, "barcode": "7701001"},
            {"id": 1002, "product_tmpl_id": 100, "barcode": "7701002"},
            {"id": 2001, "product_tmpl_id": 200, "barcode": "7702001"},
            {"id": 3001, "product_tmpl_id": 300, "barcode": None},
        ],
        "product_stock": [
            {
                "template_id": 100,
                "on_hand": D("40"),
                "forecast_qty": D("45"),
                "incoming_qty": D("10"),
                "outgoing_qty": D("5"),
                "reorder_rules": 1,
                "reorder_min": D("10"),
                "reorder_max": D("60"),
            }
        ],
        "sales_orders": orders,
        "order_lines": lines,
    }
