WITH {fact}, {report}
SELECT row_number() OVER (ORDER BY store_id, template_id, seller_id) AS line_no,
       CASE WHEN round(coalesce(gross_sales, 0), 2) < 0 THEN '-' ELSE '' END || '$' || format('{:,.2f}', abs(round(coalesce(gross_sales, 0), 2))) AS gross_sales_text,
       CASE WHEN round(coalesce(discounts, 0), 2) < 0 THEN '-' ELSE '' END || '$' || format('{:,.2f}', abs(round(coalesce(discounts, 0), 2))) AS discounts_text,
       CASE WHEN round(coalesce(net_sales, 0), 2) < 0 THEN '-' ELSE '' END || '$' || format('{:,.2f}', abs(round(coalesce(net_sales, 0), 2))) AS net_sales_text,
       CASE WHEN round(coalesce(total_cost, 0), 2) < 0 THEN '-' ELSE '' END || '$' || format('{:,.2f}', abs(round(coalesce(total_cost, 0), 2))) AS total_cost_text,
       CASE WHEN round(coalesce(list_margin, 0), 2) < 0 THEN '-' ELSE '' END || '$' || format('{:,.2f}', abs(round(coalesce(list_margin, 0), 2))) AS list_margin_text
FROM report
