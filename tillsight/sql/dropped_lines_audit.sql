WITH {fact}
SELECT l.id AS line_id, l.order_id, l.product_id,
       CASE
         WHEN o.id IS NULL THEN 'missing_order'
         WHEN s.id IS NULL THEN 'missing_session'
         WHEN st.id IS NULL THEN 'missing_store'
         WHEN o.user_id IS NULL THEN 'null_seller'
         WHEN u.id IS NULL THEN 'missing_seller'
         WHEN pa.id IS NULL THEN 'missing_partner'
         WHEN v.id IS NULL THEN 'missing_variant'
         WHEN tp.id IS NULL THEN 'missing_template'
         ELSE 'missing_category'
       END AS reason
FROM current_lines l
LEFT JOIN sales_orders o ON o.id = l.order_id
LEFT JOIN sessions s ON s.id = o.session_id
LEFT JOIN stores st ON st.id = s.config_id
LEFT JOIN users u ON u.id = o.user_id
LEFT JOIN partners pa ON pa.id = u.partner_id
LEFT JOIN variants v ON v.id = l.product_id
LEFT JOIN templates tp ON tp.id = v.product_tmpl_id
LEFT JOIN categories c ON c.id = tp.categ_id
WHERE l.id NOT IN (SELECT line_id FROM fact)
