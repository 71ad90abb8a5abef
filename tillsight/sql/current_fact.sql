current_lines AS (
    SELECT DISTINCT l.*
    FROM order_lines l
    WHERE l.write_date = (SELECT max(v.write_date) FROM order_lines v WHERE v.id = l.id)
),
fact AS (
    SELECT l.id AS line_id, l.order_id, o.date_order, s.config_id AS store_id, o.user_id AS seller_id,
           l.product_id AS variant_id, v.product_tmpl_id AS template_id, tp.categ_id AS category_id,
           l.qty, l.price_unit, l.discount,
           l.qty * l.price_unit AS line_gross,
           l.qty * l.price_unit * l.discount * 0.01 AS line_discount
    FROM current_lines l
    JOIN sales_orders o ON o.id = l.order_id
    JOIN sessions s ON s.id = o.session_id
    JOIN stores st ON st.id = s.config_id
    JOIN users u ON u.id = o.user_id
    JOIN partners pa ON pa.id = u.partner_id
    JOIN variants v ON v.id = l.product_id
    JOIN templates tp ON tp.id = v.product_tmpl_id
    JOIN categories c ON c.id = tp.categ_id
)
