WITH {fact},
net AS (
    SELECT store_id, template_id, CAST(coalesce(sum(line_gross), 0) AS DECIMAL(38, 11)) - CAST(coalesce(sum(line_discount), 0) AS DECIMAL(38, 11)) AS net
    FROM fact GROUP BY ALL
),
ranked AS (
    SELECT a.store_id, a.template_id, a.net,
           (SELECT coalesce(sum(greatest(b.net, 0)), 0) FROM net b WHERE b.store_id = a.store_id) AS total,
           coalesce(sum(net) OVER (PARTITION BY store_id ORDER BY net DESC, template_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
           row_number() OVER (PARTITION BY store_id ORDER BY net DESC, template_id) AS sales_rank
    FROM net a
)
SELECT store_id, template_id, CAST(net AS DOUBLE) AS net_sales,
       CASE WHEN total > 0 THEN CAST(net AS DOUBLE) / CAST(total AS DOUBLE) END AS share, sales_rank,
       CASE WHEN net <= 0 THEN 'C' WHEN before < total * 0.80 THEN 'A' WHEN before < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
