WITH {fact},
rate AS (
    SELECT template_id, CAST(sum(qty) AS DOUBLE) / 30 AS daily
    FROM fact
    WHERE date_order BETWEEN TIMESTAMP '2024-12-02 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00'
    GROUP BY template_id
)
SELECT ps.template_id, CAST(ps.on_hand AS DOUBLE) AS on_hand, CAST(ps.reorder_min AS DOUBLE) AS reorder_min,
       r.daily AS avg_daily_units,
       CASE WHEN r.daily > 0 THEN CAST(ps.on_hand AS DOUBLE) / r.daily END AS cover_days,
       coalesce(ps.reorder_rules >= 1 AND ps.on_hand <= ps.reorder_min, false) AS below_minimum
FROM product_stock ps LEFT JOIN rate r ON r.template_id = ps.template_id
