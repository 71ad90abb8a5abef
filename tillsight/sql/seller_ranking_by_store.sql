WITH {fact},
per_seller AS (
    SELECT store_id, CAST(date_trunc('month', date_order) AS DATE) AS month, seller_id,
           CAST(sum(line_gross) AS DECIMAL(38, 11)) - CAST(sum(line_discount) AS DECIMAL(38, 11)) AS net
    FROM fact
    WHERE date_order <= TIMESTAMP '2025-01-01 00:00:00'
    GROUP BY store_id, CAST(date_trunc('month', date_order) AS DATE), seller_id
)
SELECT store_id, month, seller_id, CAST(net AS DOUBLE) AS net_sales,
       CAST(rank() OVER (PARTITION BY store_id, month ORDER BY net DESC NULLS LAST) AS INTEGER) AS rank,
       CASE WHEN sum(net) OVER (PARTITION BY store_id, month) <> 0
            THEN CAST(net AS DOUBLE) / CAST(sum(net) OVER (PARTITION BY store_id, month) AS DOUBLE) END AS share
FROM per_seller
