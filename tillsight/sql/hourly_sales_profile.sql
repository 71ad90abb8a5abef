WITH {fact}
SELECT store_id, CAST(isodow(date_order) AS INTEGER) AS weekday, CAST(hour(date_order) AS INTEGER) AS hour,
       count(DISTINCT order_id) AS tickets, count(*) AS lines,
       CAST(sum(qty) AS DOUBLE) AS units, CAST(sum(line_gross) AS DOUBLE) AS gross_sales
FROM fact
GROUP BY store_id, isodow(date_order), hour(date_order)
