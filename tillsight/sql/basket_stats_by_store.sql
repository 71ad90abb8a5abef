WITH {fact}
SELECT store_id, CAST(date_order AS DATE) AS sale_date, count(DISTINCT order_id) AS tickets, count(*) AS lines,
       CAST(sum(qty) AS DOUBLE) AS units, CAST(sum(line_gross) AS DOUBLE) AS gross_sales,
       count(*) / count(DISTINCT order_id) AS lines_per_ticket,
       CAST(sum(line_gross) AS DOUBLE) / count(DISTINCT order_id) AS avg_ticket
FROM fact
GROUP BY store_id, CAST(date_order AS DATE)
