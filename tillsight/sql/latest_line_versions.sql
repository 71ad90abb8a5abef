SELECT DISTINCT l.id, l.order_id, l.product_id, l.qty, l.price_unit, l.discount, l.create_date, l.write_date
FROM order_lines l
WHERE l.write_date = (SELECT max(v.write_date) FROM order_lines v WHERE v.id = l.id)
