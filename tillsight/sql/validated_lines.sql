WITH current_lines AS (
    SELECT DISTINCT l.*
    FROM order_lines l
    WHERE l.write_date = (SELECT max(v.write_date) FROM order_lines v WHERE v.id = l.id)
),
checked AS (
    SELECT c.*,
           CASE
             WHEN c.qty IS NULL THEN 'null_qty'
             WHEN c.price_unit IS NULL THEN 'null_price'
             WHEN c.discount < 0 OR c.discount > 100 THEN 'discount_out_of_range'
             WHEN c.order_id NOT IN (SELECT id FROM sales_orders) THEN 'missing_order'
             WHEN c.product_id NOT IN (SELECT id FROM variants) THEN 'missing_product'
           END AS reason
    FROM current_lines c
)
