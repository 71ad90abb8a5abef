WITH {fact},
days AS (
    SELECT CAST(d AS DATE) AS as_of_date, d + INTERVAL 1 DAY - INTERVAL 1 SECOND AS as_of
    FROM range(TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2025-01-01 00:00:00', INTERVAL 1 DAY) t(d)
)
SELECT d.as_of_date, f.store_id, f.template_id,
       CAST(sum(f.line_gross) AS DOUBLE) / 30 AS avg_daily_sales,
       CAST(sum(f.qty) AS DOUBLE) / 30 AS avg_daily_units
FROM days d
JOIN fact f ON f.date_order BETWEEN d.as_of - INTERVAL 30 DAY AND d.as_of
GROUP BY d.as_of_date, f.store_id, f.template_id
