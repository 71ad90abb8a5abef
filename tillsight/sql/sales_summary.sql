WITH {fact}
SELECT seller_id, store_id, template_id, category_id,
       CAST(sum(line_gross) AS DOUBLE) AS gross_sales,
       CAST(sum(qty) AS DOUBLE) AS units,
       CAST(sum(line_discount) AS DOUBLE) AS discounts,
       CAST(CAST(sum(line_gross) AS DECIMAL(38, 11)) - CAST(sum(line_discount) AS DECIMAL(38, 11)) AS DOUBLE) AS net_sales
FROM fact
WHERE date_order <= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY seller_id, store_id, template_id, category_id
