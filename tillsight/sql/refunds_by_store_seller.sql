WITH {fact}
SELECT store_id, seller_id, count(*) AS refund_lines,
       CAST(-sum(qty) AS DOUBLE) AS refund_units, CAST(-sum(line_gross) AS DOUBLE) AS refund_gross
FROM fact
WHERE qty < 0
GROUP BY store_id, seller_id
