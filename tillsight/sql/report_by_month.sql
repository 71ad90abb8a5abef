WITH {fact},
months AS (
    SELECT CAST(m AS DATE) AS month,
           CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) - INTERVAL 1 SECOND AS month_end
    FROM range(TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2025-01-01 00:00:00', INTERVAL 1 MONTH) t(m)
),
summary AS (
    SELECT m.month, m.month_end, f.seller_id, f.store_id, f.template_id, f.category_id,
           sum(f.line_gross) AS g, sum(f.qty) AS u, sum(f.line_discount) AS d
    FROM fact f JOIN months m ON f.date_order BETWEEN CAST(m.month AS TIMESTAMP) AND m.month_end
    GROUP BY ALL
)
SELECT s.month, s.seller_id, s.store_id, s.template_id, s.category_id,
       CAST(s.g AS DOUBLE) AS gross_sales, CAST(s.u AS DOUBLE) AS units, CAST(s.d AS DOUBLE) AS discounts,
       CAST(CAST(s.g AS DECIMAL(38, 11)) - CAST(s.d AS DECIMAL(38, 11)) AS DOUBLE) AS net_sales,
       CAST((SELECT sum(f.line_gross) FROM fact f
              WHERE f.store_id = s.store_id AND f.template_id = s.template_id
                AND f.date_order BETWEEN s.month_end - INTERVAL 30 DAY AND s.month_end) AS DOUBLE) / 30 AS avg_daily_sales,
       CAST((SELECT sum(f.qty) FROM fact f
              WHERE f.store_id = s.store_id AND f.template_id = s.template_id
                AND f.date_order BETWEEN s.month_end - INTERVAL 30 DAY AND s.month_end) AS DOUBLE) / 30 AS avg_daily_units
FROM summary s
