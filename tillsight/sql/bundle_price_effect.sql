WITH {fact},
{changes},
sold AS (SELECT DISTINCT order_id, template_id FROM fact WHERE qty > 0),
tickets AS (SELECT template_id, count(*) AS n FROM sold GROUP BY template_id),
partners AS (
    SELECT a.template_id, b.template_id AS partner_id, count(*) AS n
    FROM sold a JOIN sold b ON a.order_id = b.order_id AND a.template_id <> b.template_id
    GROUP BY ALL
    HAVING count(*) * 1000 >= (SELECT count(DISTINCT order_id) FROM sold)
)
SELECT c.template_id, changed_at, old_price, new_price, partner_id,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM sold) / (a.n * b.n) AS lift,
       CASE WHEN changed_at - INTERVAL 30 DAY >= TIMESTAMP '2023-01-01' AND changed_at <= TIMESTAMP '2025-01-01' THEN (
           SELECT CAST(coalesce(sum(qty), 0) AS DOUBLE) / 30 FROM fact f
           WHERE f.template_id = partner_id AND f.date_order >= changed_at - INTERVAL 30 DAY AND f.date_order < changed_at
       ) END AS partner_before,
       CASE WHEN changed_at >= TIMESTAMP '2023-01-01' AND changed_at + INTERVAL 30 DAY <= TIMESTAMP '2025-01-01' THEN (
           SELECT CAST(coalesce(sum(qty), 0) AS DOUBLE) / 30 FROM fact f
           WHERE f.template_id = partner_id AND f.date_order >= changed_at AND f.date_order < changed_at + INTERVAL 30 DAY
       ) END AS partner_after,
       (SELECT count(*) FROM changes o WHERE o.template_id = partner_id
        AND o.changed_at >= c.changed_at - INTERVAL 30 DAY AND o.changed_at < c.changed_at + INTERVAL 30 DAY) AS partner_changes
FROM changes c
JOIN partners p ON p.template_id = c.template_id
JOIN tickets a ON a.template_id = c.template_id
JOIN tickets b ON b.template_id = partner_id
