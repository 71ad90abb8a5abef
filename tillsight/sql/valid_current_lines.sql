{validated}
SELECT id, order_id, product_id, qty, price_unit, discount, create_date, write_date FROM checked WHERE reason IS NULL
