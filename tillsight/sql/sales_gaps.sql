WITH {fact},
open_days AS (SELECT DISTINCT store_id, CAST(date_order AS DATE) AS d FROM fact),
sold AS (SELECT store_id, template_id, CAST(date_order AS DATE) AS d, sum(qty) AS units FROM fact WHERE qty > 0 GROUP BY ALL),
pairs AS (SELECT store_id, template_id, min(d) AS first_sale, count(*) AS sale_days, CAST(sum(units) AS DOUBLE) AS units FROM sold GROUP BY ALL),
spans AS (SELECT p.*, (SELECT count(*) FROM open_days o WHERE o.store_id = p.store_id AND o.d >= p.first_sale) AS span FROM pairs p),
empty_days AS (
    SELECT s.*, o.d, (SELECT count(*) FROM sold x WHERE x.store_id = s.store_id AND x.template_id = s.template_id AND x.d < o.d) AS run
    FROM spans s JOIN open_days o ON o.store_id = s.store_id AND o.d > s.first_sale
    WHERE NOT EXISTS (SELECT 1 FROM sold x WHERE x.store_id = s.store_id AND x.template_id = s.template_id AND x.d = o.d)
)
SELECT store_id, template_id, min(d) AS gap_start, max(d) AS gap_end, count(*) AS gap_days,
       any_value(sale_days) / any_value(span) AS sell_rate, count(*) * any_value(units) / any_value(span) AS missed_units,
       max(d) = (SELECT max(o.d) FROM open_days o WHERE o.store_id = e.store_id) AS still_open
FROM empty_days e
GROUP BY store_id, template_id, run
HAVING pow(1 - any_value(sale_days) / any_value(span), count(*)) < 0.001
