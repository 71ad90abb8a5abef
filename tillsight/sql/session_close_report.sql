WITH {fact},
per_session AS (
    SELECT o.session_id, count(DISTINCT f.order_id) AS tickets, count(*) AS lines,
           sum(f.qty) AS u, sum(f.line_gross) AS g, sum(f.line_discount) AS d
    FROM fact f JOIN sales_orders o ON o.id = f.order_id
    GROUP BY o.session_id
)
SELECT p.session_id, s.config_id AS store_id, s.user_id AS cashier_id, s.start_at, s.stop_at, p.tickets, p.lines,
       CAST(p.u AS DOUBLE) AS units, CAST(p.g AS DOUBLE) AS gross_sales, CAST(p.d AS DOUBLE) AS discounts,
       CAST(CAST(p.g AS DECIMAL(38, 11)) - CAST(p.d AS DECIMAL(38, 11)) AS DOUBLE) AS net_sales
FROM per_session p JOIN sessions s ON s.id = p.session_id
