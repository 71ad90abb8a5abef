SELECT t.id AS template_id,
       CASE WHEN v.n = 1 THEN coalesce(v.barcode, '') ELSE '' END AS variant_barcode
FROM templates t
LEFT JOIN (SELECT product_tmpl_id, count(*) AS n, max(barcode) AS barcode FROM variants GROUP BY product_tmpl_id) v
  ON v.product_tmpl_id = t.id
