WITH {fact}, {report}
SELECT category_id, count(*) AS report_rows,
       CAST(sum(coalesce(gross_sales, 0)) AS DOUBLE) AS gross_sales,
       CAST(sum(coalesce(units, 0)) AS DOUBLE) AS units,
       CAST(sum(coalesce(discounts, 0)) AS DOUBLE) AS discounts,
       CAST(sum(coalesce(net_sales, 0)) AS DOUBLE) AS net_sales,
       CAST(sum(coalesce(list_margin, 0)) AS DOUBLE) AS list_margin,
       CAST(sum(coalesce(total_cost, 0)) AS DOUBLE) AS total_cost,
       CAST(sum(coalesce(unit_cost, 0)) AS DOUBLE) AS unit_cost,
       CAST(sum(coalesce(on_hand, 0)) AS DOUBLE) AS on_hand,
       CAST(sum(coalesce(forecast_qty, 0)) AS DOUBLE) AS forecast_qty,
       CAST(sum(coalesce(incoming_qty, 0)) AS DOUBLE) AS incoming_qty,
       CAST(sum(coalesce(outgoing_qty, 0)) AS DOUBLE) AS outgoing_qty,
       CAST(sum(coalesce(reorder_min, 0)) AS DOUBLE) AS reorder_min,
       CAST(sum(coalesce(reorder_max, 0)) AS DOUBLE) AS reorder_max,
       avg(coalesce(CAST(trail_gross AS DOUBLE) / 30, 0)) AS mean_daily_sales,
       avg(coalesce(CAST(trail_units AS DOUBLE) / 30, 0)) AS mean_daily_units
FROM report
GROUP BY category_id
