WITH {fact}, {report}
SELECT r.store_id, row_number() OVER (PARTITION BY r.store_id ORDER BY r.template_id, r.seller_id) AS line_no,
       coalesce(r.barcode, '') AS barcode, coalesce(st.name, '') AS store, coalesce(tp.name, '') AS product,
       coalesce(pa.name, '') AS seller,
       coalesce(CAST(r.gross_sales AS DOUBLE), 0) AS gross_sales,
       coalesce(CAST(r.discounts AS DOUBLE), 0) AS discounts,
       coalesce(CAST(r.net_sales AS DOUBLE), 0) AS net_sales,
       coalesce(CAST(r.trail_gross AS DOUBLE) / 30, 0) AS avg_daily_sales,
       coalesce(CAST(r.units AS DOUBLE), 0) AS units,
       coalesce(CAST(r.trail_units AS DOUBLE) / 30, 0) AS avg_daily_units,
       coalesce(CAST(r.total_cost AS DOUBLE), 0) AS total_cost,
       coalesce(CAST(r.unit_cost AS DOUBLE), 0) AS unit_cost,
       coalesce(CAST(r.list_margin AS DOUBLE), 0) AS list_margin,
       coalesce(CAST(r.on_hand AS DOUBLE), 0) AS on_hand,
       coalesce(CAST(r.forecast_qty AS DOUBLE), 0) AS forecast_qty,
       coalesce(CAST(r.incoming_qty AS DOUBLE), 0) AS incoming_qty,
       coalesce(CAST(r.outgoing_qty AS DOUBLE), 0) AS outgoing_qty,
       coalesce(r.reorder_rules, 0) AS reorder_rules,
       coalesce(CAST(r.reorder_min AS DOUBLE), 0) AS reorder_min,
       coalesce(CAST(r.reorder_max AS DOUBLE), 0) AS reorder_max
FROM report r
LEFT JOIN stores st ON st.id = r.store_id
LEFT JOIN users us ON us.id = r.seller_id
LEFT JOIN partners pa ON pa.id = us.partner_id
LEFT JOIN templates tp ON tp.id = r.template_id
LEFT JOIN categories c ON c.id = r.category_id
