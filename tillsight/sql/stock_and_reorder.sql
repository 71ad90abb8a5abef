WITH {fact}, {report}
SELECT seller_id, store_id, template_id,
       CAST(on_hand AS DOUBLE) AS on_hand, CAST(forecast_qty AS DOUBLE) AS forecast_qty,
       CAST(incoming_qty AS DOUBLE) AS incoming_qty, CAST(outgoing_qty AS DOUBLE) AS outgoing_qty,
       reorder_rules, CAST(reorder_min AS DOUBLE) AS reorder_min, CAST(reorder_max AS DOUBLE) AS reorder_max
FROM report
