summary AS (
    SELECT seller_id, store_id, template_id, category_id,
           sum(line_gross) AS g, sum(qty) AS u, sum(line_discount) AS d
    FROM fact
    WHERE date_order <= TIMESTAMP '2025-01-01 00:00:00'
    GROUP BY seller_id, store_id, template_id, category_id
),
report AS (
    SELECT s.seller_id, s.store_id, s.template_id, s.category_id,
           s.g AS gross_sales, s.u AS units, s.d AS discounts,
           CAST(s.g AS DECIMAL(38, 11)) - CAST(s.d AS DECIMAL(38, 11)) AS net_sales,
           (SELECT sum(f.line_gross) FROM fact f
             WHERE f.store_id = s.store_id AND f.template_id = s.template_id
               AND f.date_order BETWEEN TIMESTAMP '2024-12-02 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00') AS trail_gross,
           (SELECT sum(f.qty) FROM fact f
             WHERE f.store_id = s.store_id AND f.template_id = s.template_id
               AND f.date_order BETWEEN TIMESTAMP '2024-12-02 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00') AS trail_units,
           s.u * tp.standard_price AS total_cost,
           s.u * tp.list_price - s.u * tp.standard_price AS list_margin,
           tp.standard_price AS unit_cost, tp.list_price, tp.barcode,
           ps.on_hand, ps.forecast_qty, ps.incoming_qty, ps.outgoing_qty,
           ps.reorder_rules, ps.reorder_min, ps.reorder_max
    FROM summary s
    JOIN templates tp ON tp.id = s.template_id
    LEFT JOIN product_stock ps ON ps.template_id = s.template_id
)
