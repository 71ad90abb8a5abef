WITH {fact}, {report}
SELECT store_id, seller_id, 0 AS level, count(*) AS report_rows,
       CAST(sum(coalesce(gross_sales, 0)) AS DOUBLE) AS gross_sales,
       CAST(sum(coalesce(units, 0)) AS DOUBLE) AS units,
       CAST(sum(coalesce(discounts, 0)) AS DOUBLE) AS discounts,
       CAST(sum(coalesce(net_sales, 0)) AS DOUBLE) AS net_sales,
       avg(coalesce(CAST(trail_gross AS DOUBLE) / 30, 0)) AS mean_daily_sales,
       avg(coalesce(CAST(trail_units AS DOUBLE) / 30, 0)) AS mean_daily_units FROM report GROUP BY store_id, seller_id
UNION ALL
SELECT store_id, CAST(NULL AS BIGINT) AS seller_id, 1 AS level, count(*) AS report_rows,
       CAST(sum(coalesce(gross_sales, 0)) AS DOUBLE) AS gross_sales,
       CAST(sum(coalesce(units, 0)) AS DOUBLE) AS units,
       CAST(sum(coalesce(discounts, 0)) AS DOUBLE) AS discounts,
       CAST(sum(coalesce(net_sales, 0)) AS DOUBLE) AS net_sales,
       avg(coalesce(CAST(trail_gross AS DOUBLE) / 30, 0)) AS mean_daily_sales,
       avg(coalesce(CAST(trail_units AS DOUBLE) / 30, 0)) AS mean_daily_units FROM report GROUP BY store_id
UNION ALL
SELECT CAST(NULL AS BIGINT) AS store_id, CAST(NULL AS BIGINT) AS seller_id, 3 AS level, count(*) AS report_rows,
       CAST(sum(coalesce(gross_sales, 0)) AS DOUBLE) AS gross_sales,
       CAST(sum(coalesce(units, 0)) AS DOUBLE) AS units,
       CAST(sum(coalesce(discounts, 0)) AS DOUBLE) AS discounts,
       CAST(sum(coalesce(net_sales, 0)) AS DOUBLE) AS net_sales,
       avg(coalesce(CAST(trail_gross AS DOUBLE) / 30, 0)) AS mean_daily_sales,
       avg(coalesce(CAST(trail_units AS DOUBLE) / 30, 0)) AS mean_daily_units FROM report
