WITH months AS (
    SELECT CAST(m AS DATE) AS month, m + INTERVAL 1 MONTH AS close
    FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) r(m)
),
versions AS (SELECT DISTINCT * FROM order_lines),
states AS (
    SELECT month, 'closed' AS state, v.* FROM months JOIN versions v ON v.write_date < close
    QUALIFY row_number() OVER (PARTITION BY month, v.id ORDER BY v.write_date DESC) = 1
    UNION ALL
    SELECT month, 'current', v.* FROM months CROSS JOIN versions v
    QUALIFY row_number() OVER (PARTITION BY month, v.id ORDER BY v.write_date DESC) = 1
),
kept AS (
    SELECT l.month, l.state, l.id, l.write_date, s.config_id AS store_id, o.user_id AS seller_id, tp.id AS template_id,
           l.qty, l.qty * l.price_unit AS gross, l.qty * l.price_unit * l.discount * 0.01 AS discounts
    FROM states l
    JOIN sales_orders o ON o.id = l.order_id AND date_trunc('month', o.date_order) = l.month
    JOIN sessions s ON s.id = o.session_id
    JOIN stores st ON st.id = s.config_id
    JOIN users u ON u.id = o.user_id
    JOIN partners pa ON pa.id = u.partner_id
    JOIN variants v ON v.id = l.product_id
    JOIN templates tp ON tp.id = v.product_tmpl_id
    JOIN categories c ON c.id = tp.categ_id
),
compared AS (
    SELECT month, store_id, seller_id, template_id, id, c.write_date AS closed_at, n.write_date AS current_at,
           c.gross AS closed_gross, n.gross AS current_gross, c.qty AS closed_units, n.qty AS current_units,
           c.discounts AS closed_discounts, n.discounts AS current_discounts
    FROM (SELECT * FROM kept WHERE state = 'closed') c
    FULL JOIN (SELECT * FROM kept WHERE state = 'current') n USING (month, store_id, seller_id, template_id, id)
)
SELECT month, store_id, seller_id, template_id,
       count(*) FILTER (closed_at IS NULL) AS added_lines,
       count(*) FILTER (current_at IS NULL) AS removed_lines,
       count(*) FILTER (closed_at <> current_at) AS edited_lines,
       CAST(coalesce(sum(closed_gross), 0) AS DOUBLE) AS closed_gross,
       CAST(coalesce(sum(current_gross), 0) AS DOUBLE) AS current_gross,
       CAST(coalesce(sum(closed_units), 0) AS DOUBLE) AS closed_units,
       CAST(coalesce(sum(current_units), 0) AS DOUBLE) AS current_units,
       CAST(coalesce(sum(closed_discounts), 0) AS DOUBLE) AS closed_discounts,
       CAST(coalesce(sum(current_discounts), 0) AS DOUBLE) AS current_discounts
FROM compared
GROUP BY ALL
HAVING added_lines + removed_lines + edited_lines > 0
