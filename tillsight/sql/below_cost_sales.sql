WITH {fact}, {report}
SELECT seller_id, store_id, template_id, CAST(units AS DOUBLE) AS units, CAST(list_price AS DOUBLE) AS list_price,
       CAST(unit_cost AS DOUBLE) AS unit_cost, CAST(list_margin AS DOUBLE) AS list_margin,
       CAST(gross_sales AS DOUBLE) AS gross_sales
FROM report
WHERE unit_cost IS NOT NULL AND list_price IS NOT NULL AND list_price < unit_cost AND units > 0
