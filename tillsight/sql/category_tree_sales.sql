WITH RECURSIVE {fact},
tree(category_id, ancestor_id) AS (
    SELECT id, id FROM categories
    UNION
    SELECT t.category_id, c.parent_id
    FROM tree t JOIN categories c ON c.id = t.ancestor_id
    WHERE c.parent_id IN (SELECT id FROM categories)
),
summary AS (
    SELECT seller_id, store_id, template_id, category_id,
           sum(line_gross) AS g, sum(qty) AS u, sum(line_discount) AS d
    FROM fact
    WHERE date_order <= TIMESTAMP '2025-01-01 00:00:00'
    GROUP BY seller_id, store_id, template_id, category_id
),
rolled AS (
    SELECT tr.ancestor_id, count(*) AS report_rows, sum(s.u) AS u, sum(s.g) AS g, sum(s.d) AS d
    FROM summary s JOIN tree tr ON tr.category_id = s.category_id
    GROUP BY tr.ancestor_id
)
SELECT r.ancestor_id AS category_id, c.name AS category_name, c.parent_id, r.report_rows,
       CAST(r.u AS DOUBLE) AS units, CAST(r.g AS DOUBLE) AS gross_sales, CAST(r.d AS DOUBLE) AS discounts,
       CAST(CAST(r.g AS DECIMAL(38, 11)) - CAST(r.d AS DECIMAL(38, 11)) AS DOUBLE) AS net_sales
FROM rolled r LEFT JOIN categories c ON c.id = r.ancestor_id
