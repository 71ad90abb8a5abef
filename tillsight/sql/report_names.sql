WITH {fact}, {report}
SELECT r.seller_id, r.store_id, r.template_id,
       st.name AS store_name,
       (SELECT p.name FROM users u JOIN partners p ON p.id = u.partner_id WHERE u.id = r.seller_id) AS seller_name,
       tp.name AS product_name, c.name AS category_name
FROM report r
LEFT JOIN stores st ON st.id = r.store_id
LEFT JOIN templates tp ON tp.id = r.template_id
LEFT JOIN categories c ON c.id = r.category_id
