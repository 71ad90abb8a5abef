WITH {fact}
SELECT ps.template_id, CAST(ps.on_hand AS DOUBLE) AS on_hand, CAST(ps.reorder_min AS DOUBLE) AS reorder_min,
       CAST(ps.reorder_max AS DOUBLE) AS reorder_max,
       CAST(sum(f.qty) AS DOUBLE) AS trailing_units, CAST(sum(f.qty) AS DOUBLE) / 30 AS avg_daily_units
FROM product_stock ps
JOIN fact f ON f.template_id = ps.template_id AND f.date_order BETWEEN TIMESTAMP '2024-12-02 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00'
WHERE ps.reorder_rules >= 1 AND ps.on_hand IS NOT NULL AND ps.reorder_min IS NOT NULL AND ps.on_hand <= ps.reorder_min
GROUP BY ps.template_id, ps.on_hand, ps.reorder_min, ps.reorder_max
