WITH {fact}, {report}
SELECT r.seller_id, r.store_id, r.template_id, r.category_id,
       CAST(r.gross_sales AS DOUBLE) AS gross_sales, CAST(r.units AS DOUBLE) AS units,
       CAST(r.discounts AS DOUBLE) AS discounts, CAST(r.net_sales AS DOUBLE) AS net_sales,
       CAST(r.trail_gross AS DOUBLE) / 30 AS avg_daily_sales, CAST(r.trail_units AS DOUBLE) / 30 AS avg_daily_units,
       CAST(r.total_cost AS DOUBLE) AS total_cost, CAST(r.list_margin AS DOUBLE) AS list_margin,
       CAST(r.unit_cost AS DOUBLE) AS unit_cost, r.barcode,
       CAST(r.on_hand AS DOUBLE) AS on_hand, CAST(r.forecast_qty AS DOUBLE) AS forecast_qty,
       CAST(r.incoming_qty AS DOUBLE) AS incoming_qty, CAST(r.outgoing_qty AS DOUBLE) AS outgoing_qty,
       r.reorder_rules, CAST(r.reorder_min AS DOUBLE) AS reorder_min, CAST(r.reorder_max AS DOUBLE) AS reorder_max
FROM report r
