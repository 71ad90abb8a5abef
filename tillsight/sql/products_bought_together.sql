WITH {fact},
sold AS (SELECT DISTINCT order_id, template_id FROM fact WHERE qty > 0),
tickets AS (SELECT template_id, count(*) AS n FROM sold GROUP BY template_id),
pairs AS (
    SELECT a.template_id AS template_a, b.template_id AS template_b, count(*) AS tickets_both
    FROM sold a JOIN sold b ON a.order_id = b.order_id AND a.template_id < b.template_id
    GROUP BY ALL
)
SELECT template_a, template_b, tickets_both, a.n AS tickets_a, b.n AS tickets_b,
       CAST(tickets_both AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM sold) / (a.n * b.n) AS lift
FROM pairs
JOIN tickets a ON a.template_id = template_a
JOIN tickets b ON b.template_id = template_b
WHERE tickets_both * 1000 >= (SELECT count(DISTINCT order_id) FROM sold)
