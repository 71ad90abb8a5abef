WITH single AS (
    SELECT product_tmpl_id AS template_id, max(id) AS variant_id, max(barcode) AS variant_barcode
    FROM variants GROUP BY product_tmpl_id HAVING count(*) = 1
)
SELECT t.id AS template_id, s.variant_id, t.barcode AS template_barcode, s.variant_barcode,
       coalesce(trim(t.barcode) = trim(s.variant_barcode), false) AS same_when_trimmed
FROM templates t JOIN single s ON s.template_id = t.id
WHERE t.barcode IS NOT NULL AND t.barcode IS DISTINCT FROM s.variant_barcode
