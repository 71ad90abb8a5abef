{validated}
SELECT id, order_id, product_id, qty, price_unit, discount, create_date, write_date, reason FROM checked
WHERE reason IS NOT NULL
