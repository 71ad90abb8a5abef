WITH {fact},
priced AS (
    SELECT f.*, p.id AS price_id, p.list_price, p.standard_price
    FROM fact f
    LEFT JOIN price_history p ON p.template_id = f.template_id AND p.valid_from <= f.date_order
                             AND (p.valid_to IS NULL OR p.valid_to > f.date_order)
    WHERE f.date_order <= TIMESTAMP '2025-01-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY f.line_id ORDER BY p.valid_from DESC, p.id DESC) = 1
)
SELECT seller_id, store_id, template_id, CAST(sum(qty) AS DOUBLE) AS units,
       CAST(sum(qty * standard_price) AS DOUBLE) AS total_cost,
       CAST(sum(qty * list_price - qty * standard_price) AS DOUBLE) AS list_margin,
       count(*) FILTER (price_id IS NULL) AS unpriced_lines
FROM priced
GROUP BY ALL
