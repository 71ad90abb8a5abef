WITH {fact}
SELECT seller_id, CAST(sum(line_gross) AS DOUBLE) AS gross_sales, CAST(sum(line_discount) AS DOUBLE) AS discounts,
       CASE WHEN sum(line_gross) <> 0 THEN CAST(sum(line_discount) AS DOUBLE) / CAST(sum(line_gross) AS DOUBLE) END
           AS discount_rate,
       count(*) FILTER (WHERE discount > 0) AS discounted_lines
FROM fact
WHERE date_order <= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY seller_id
