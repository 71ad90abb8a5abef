WITH {fact},
due AS (
    SELECT template_id, CAST(ceil(reorder_max - forecast_qty) AS BIGINT) AS order_total FROM product_stock
    WHERE reorder_rules >= 1 AND forecast_qty <= reorder_min AND forecast_qty < reorder_max
),
sold AS (
    SELECT template_id, store_id, CAST(sum(qty) * 1000 AS HUGEINT) AS part FROM fact
    WHERE date_order BETWEEN TIMESTAMP '2024-12-02' AND TIMESTAMP '2025-01-01'
    GROUP BY ALL HAVING sum(qty) > 0
),
shares AS (
    SELECT *, order_total * part // whole AS share, order_total * part % whole AS remainder
    FROM (SELECT *, CAST(sum(part) OVER (PARTITION BY template_id) AS HUGEINT) AS whole FROM sold JOIN due USING (template_id))
)
SELECT template_id, store_id, order_total, CAST(part AS DOUBLE) / 1000 AS trailing_units,
       CAST(share AS BIGINT) + CASE WHEN row_number() OVER (PARTITION BY template_id ORDER BY remainder DESC, store_id)
           <= order_total - sum(share) OVER (PARTITION BY template_id) THEN 1 ELSE 0 END AS order_units
FROM shares
