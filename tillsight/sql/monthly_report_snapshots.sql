WITH {fact},
snapshots AS (
    SELECT CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS snapshot_date,
           CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS as_of
    FROM range(TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2025-01-01 00:00:00', INTERVAL 1 MONTH) t(m)
),
summary AS (
    SELECT sn.snapshot_date, sn.as_of, f.seller_id, f.store_id, f.template_id, f.category_id,
           sum(f.line_gross) AS g, sum(f.qty) AS u, sum(f.line_discount) AS d
    FROM snapshots sn JOIN fact f ON f.date_order <= sn.as_of
    GROUP BY ALL
),
report AS (
    SELECT s.snapshot_date, s.seller_id, s.store_id, s.template_id, s.category_id,
           s.g AS gross_sales, s.u AS units, s.d AS discounts,
           CAST(s.g AS DECIMAL(38, 11)) - CAST(s.d AS DECIMAL(38, 11)) AS net_sales,
           (SELECT sum(f.line_gross) FROM fact f
             WHERE f.store_id = s.store_id AND f.template_id = s.template_id
               AND f.date_order BETWEEN s.as_of - INTERVAL 30 DAY AND s.as_of) AS trail_gross,
           (SELECT sum(f.qty) FROM fact f
             WHERE f.store_id = s.store_id AND f.template_id = s.template_id
               AND f.date_order BETWEEN s.as_of - INTERVAL 30 DAY AND s.as_of) AS trail_units,
           s.u * tp.standard_price AS total_cost,
           s.u * tp.list_price - s.u * tp.standard_price AS list_margin,
           tp.standard_price AS unit_cost, tp.barcode,
           ps.on_hand, ps.forecast_qty, ps.incoming_qty, ps.outgoing_qty,
           ps.reorder_rules, ps.reorder_min, ps.reorder_max
    FROM summary s
    JOIN templates tp ON tp.id = s.template_id
    LEFT JOIN product_stock ps ON ps.template_id = s.template_id
)
SELECT r.snapshot_date, r.seller_id, r.store_id, r.template_id, r.category_id,
       CAST(r.gross_sales AS DOUBLE) AS gross_sales, CAST(r.units AS DOUBLE) AS units,
       CAST(r.discounts AS DOUBLE) AS discounts, CAST(r.net_sales AS DOUBLE) AS net_sales,
       CAST(r.trail_gross AS DOUBLE) / 30 AS avg_daily_sales, CAST(r.trail_units AS DOUBLE) / 30 AS avg_daily_units,
       CAST(r.total_cost AS DOUBLE) AS total_cost, CAST(r.list_margin AS DOUBLE) AS list_margin,
       CAST(r.unit_cost AS DOUBLE) AS unit_cost, r.barcode,
       CAST(r.on_hand AS DOUBLE) AS on_hand, CAST(r.forecast_qty AS DOUBLE) AS forecast_qty,
       CAST(r.incoming_qty AS DOUBLE) AS incoming_qty, CAST(r.outgoing_qty AS DOUBLE) AS outgoing_qty,
       r.reorder_rules, CAST(r.reorder_min AS DOUBLE) AS reorder_min, CAST(r.reorder_max AS DOUBLE) AS reorder_max
FROM report r
