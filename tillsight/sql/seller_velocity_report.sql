WITH {fact},
summary AS (
    SELECT seller_id, store_id, template_id, category_id, sum(line_gross) AS g, sum(qty) AS u
    FROM fact
    WHERE date_order <= TIMESTAMP '2025-01-01 00:00:00'
    GROUP BY seller_id, store_id, template_id, category_id
)
SELECT s.seller_id, s.store_id, s.template_id, s.category_id,
       CAST(s.g AS DOUBLE) AS gross_sales,
       CAST((SELECT sum(f.line_gross) FROM fact f
              WHERE f.seller_id = s.seller_id AND f.store_id = s.store_id AND f.template_id = s.template_id
                AND f.date_order BETWEEN TIMESTAMP '2024-12-02 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00') AS DOUBLE) / 30 AS avg_daily_sales,
       CAST(s.u AS DOUBLE) AS units,
       CAST((SELECT sum(f.qty) FROM fact f
              WHERE f.seller_id = s.seller_id AND f.store_id = s.store_id AND f.template_id = s.template_id
                AND f.date_order BETWEEN TIMESTAMP '2024-12-02 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00') AS DOUBLE) / 30 AS avg_daily_units
FROM summary s
