WITH {fact},
summary AS (
    SELECT seller_id, store_id, template_id, category_id,
           sum(line_gross) AS g, sum(qty) AS u, sum(line_discount) AS d
    FROM fact
    WHERE date_order <= TIMESTAMP '2024-12-31 23:59:59'
    GROUP BY seller_id, store_id, template_id, category_id
)
SELECT s.seller_id, s.store_id, s.template_id, s.category_id,
       CAST(s.g AS DOUBLE) AS gross_sales, CAST(s.u AS DOUBLE) AS units, CAST(s.d AS DOUBLE) AS discounts,
       CAST(CAST(s.g AS DECIMAL(38, 11)) - CAST(s.d AS DECIMAL(38, 11)) AS DOUBLE) AS net_sales,
       CAST((SELECT sum(f.line_gross) FROM fact f
              WHERE f.store_id = s.store_id AND f.template_id = s.template_id 
                AND f.date_order BETWEEN TIMESTAMP '2024-10-16 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59') AS DOUBLE) / 30 AS avg_daily_sales,
       CAST((SELECT sum(f.qty) FROM fact f
              WHERE f.store_id = s.store_id AND f.template_id = s.template_id 
                AND f.date_order BETWEEN TIMESTAMP '2024-10-16 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59') AS DOUBLE) / 30 AS avg_daily_units
FROM summary s
