WITH {fact}, {report}
SELECT r.seller_id, r.store_id, r.template_id, st.name AS store_name, tp.name AS product_name,
       c.name AS category_name, CAST(r.gross_sales AS DOUBLE) AS gross_sales, CAST(r.units AS DOUBLE) AS units,
       CAST(r.net_sales AS DOUBLE) AS net_sales
FROM report r
LEFT JOIN stores st ON st.id = r.store_id
LEFT JOIN users us ON us.id = r.seller_id
LEFT JOIN partners pa ON pa.id = us.partner_id
LEFT JOIN templates tp ON tp.id = r.template_id
LEFT JOIN categories c ON c.id = r.category_id
WHERE (lower(st.name) LIKE '%central%' OR r.store_id = 5)
  AND (lower(tp.name) LIKE '%café%' OR lower(tp.name) LIKE '%té%')
