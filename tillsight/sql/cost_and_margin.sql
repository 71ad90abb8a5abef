WITH {fact}, {report}
SELECT seller_id, store_id, template_id, CAST(units AS DOUBLE) AS units, CAST(unit_cost AS DOUBLE) AS unit_cost,
       CAST(list_price AS DOUBLE) AS list_price, CAST(total_cost AS DOUBLE) AS total_cost,
       CAST(list_margin AS DOUBLE) AS list_margin
FROM report
