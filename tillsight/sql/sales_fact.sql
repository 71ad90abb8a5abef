WITH {fact}
SELECT line_id, order_id, date_order, store_id, seller_id, variant_id, template_id, category_id,
       qty, price_unit, discount,
       CAST(line_gross AS DOUBLE) AS line_gross, CAST(line_discount AS DOUBLE) AS line_discount
FROM fact
