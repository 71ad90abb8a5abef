WITH {fact}
SELECT f.store_id, CAST(f.date_order AS DATE) AS sale_date, count(*) AS lines,
       count(*) FILTER (WHERE date_diff('second', f.date_order, l.create_date) > 86400) AS late_lines,
       max(date_diff('second', f.date_order, l.create_date)) AS max_delay_seconds
FROM fact f JOIN current_lines l ON l.id = f.line_id
GROUP BY f.store_id, CAST(f.date_order AS DATE)
