WITH {fact}
SELECT store_id, CAST(date_order AS DATE) AS sale_date, count(*) AS lines,
       CAST(sum(line_gross) AS DOUBLE) AS gross_sales, CAST(sum(qty) AS DOUBLE) AS units,
       CAST(sum(line_discount) AS DOUBLE) AS discounts,
       CAST(CAST(sum(line_gross) AS DECIMAL(38, 11)) - CAST(sum(line_discount) AS DECIMAL(38, 11)) AS DOUBLE) AS net_sales
FROM fact
GROUP BY store_id, CAST(date_order AS DATE)
