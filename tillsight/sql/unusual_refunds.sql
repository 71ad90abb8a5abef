WITH {fact},
sellers AS (
    SELECT seller_id, count(DISTINCT order_id) AS tickets, count(DISTINCT CASE WHEN qty < 0 THEN order_id END) AS refund_tickets
    FROM fact GROUP BY seller_id
),
expected AS (
    SELECT a.seller_id, a.tickets, a.refund_tickets,
           (SELECT a.tickets * sum(b.refund_tickets) / sum(b.tickets) FROM sellers b WHERE b.seller_id <> a.seller_id) AS expected_refunds
    FROM sellers a
),
chances AS (
    SELECT *, CASE WHEN expected_refunds IS NULL THEN NULL WHEN refund_tickets = 0 THEN 1.0 WHEN expected_refunds = 0 THEN 0.0
        ELSE list_sum(list_transform(range(refund_tickets, refund_tickets + 2000),
             lambda i: exp(i * ln(expected_refunds) - expected_refunds - lgamma(i + 1)))) END AS chance
    FROM expected
)
SELECT *, coalesce(chance * (SELECT count(*) FROM sellers) < 0.01, FALSE) AS unusual FROM chances
