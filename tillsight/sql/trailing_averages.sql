WITH {fact}
SELECT store_id, template_id,
       CAST(sum(line_gross) AS DOUBLE) / 30 AS avg_daily_sales,
       CAST(sum(qty) AS DOUBLE) / 30 AS avg_daily_units
FROM fact
WHERE date_order BETWEEN TIMESTAMP '2024-12-02 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00'
GROUP BY store_id, template_id
