WITH per_line AS (
    SELECT id, count(DISTINCT write_date) AS versions, count(*) AS raw_rows,
           min(write_date) AS first_write_date, max(write_date) AS last_write_date
    FROM order_lines
    GROUP BY id
    HAVING count(DISTINCT write_date) > 1
)
SELECT p.id, p.versions, p.raw_rows, p.first_write_date, p.last_write_date,
       (SELECT any_value(qty) FROM order_lines o WHERE o.id = p.id AND o.write_date = p.first_write_date)
         IS DISTINCT FROM
       (SELECT any_value(qty) FROM order_lines o WHERE o.id = p.id AND o.write_date = p.last_write_date) AS qty_changed,
       (SELECT any_value(discount) FROM order_lines o WHERE o.id = p.id AND o.write_date = p.first_write_date)
         IS DISTINCT FROM
       (SELECT any_value(discount) FROM order_lines o WHERE o.id = p.id AND o.write_date = p.last_write_date)
           AS discount_changed
FROM per_line p
