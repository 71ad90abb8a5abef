WITH checks AS (
    SELECT 'duplicate_key' AS check_name, 'order_lines' AS table_name, 'id' AS column_name,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM order_lines WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failing_rows
    UNION ALL
    SELECT 'duplicate_key' AS check_name, 'sales_orders' AS table_name, 'id' AS column_name,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM sales_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failing_rows
    UNION ALL
    SELECT 'duplicate_key' AS check_name, 'sessions' AS table_name, 'id' AS column_name,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM sessions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failing_rows
    UNION ALL
    SELECT 'duplicate_key' AS check_name, 'stores' AS table_name, 'id' AS column_name,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM stores WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failing_rows
    UNION ALL
    SELECT 'duplicate_key' AS check_name, 'users' AS table_name, 'id' AS column_name,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failing_rows
    UNION ALL
    SELECT 'duplicate_key' AS check_name, 'partners' AS table_name, 'id' AS column_name,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM partners WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failing_rows
    UNION ALL
    SELECT 'duplicate_key' AS check_name, 'variants' AS table_name, 'id' AS column_name,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM variants WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failing_rows
    UNION ALL
    SELECT 'duplicate_key' AS check_name, 'templates' AS table_name, 'id' AS column_name,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM templates WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failing_rows
    UNION ALL
    SELECT 'duplicate_key' AS check_name, 'categories' AS table_name, 'id' AS column_name,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM categories WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failing_rows
    UNION ALL
    SELECT 'duplicate_key' AS check_name, 'product_stock' AS table_name, 'template_id' AS column_name,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM product_stock WHERE template_id IS NOT NULL GROUP BY template_id HAVING count(*) > 1)) AS failing_rows
    UNION ALL
    SELECT 'missing_parent', 'order_lines', 'order_id', (SELECT count(*) FROM order_lines x WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT id FROM sales_orders WHERE id IS NOT NULL))
    UNION ALL
    SELECT 'null_reference', 'order_lines', 'order_id', (SELECT count(*) FROM order_lines WHERE order_id IS NULL)
    UNION ALL
    SELECT 'missing_parent', 'order_lines', 'product_id', (SELECT count(*) FROM order_lines x WHERE x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT id FROM variants WHERE id IS NOT NULL))
    UNION ALL
    SELECT 'null_reference', 'order_lines', 'product_id', (SELECT count(*) FROM order_lines WHERE product_id IS NULL)
    UNION ALL
    SELECT 'missing_parent', 'sales_orders', 'session_id', (SELECT count(*) FROM sales_orders x WHERE x.session_id IS NOT NULL AND x.session_id NOT IN (SELECT id FROM sessions WHERE id IS NOT NULL))
    UNION ALL
    SELECT 'null_reference', 'sales_orders', 'session_id', (SELECT count(*) FROM sales_orders WHERE session_id IS NULL)
    UNION ALL
    SELECT 'missing_parent', 'sales_orders', 'user_id', (SELECT count(*) FROM sales_orders x WHERE x.user_id IS NOT NULL AND x.user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))
    UNION ALL
    SELECT 'null_reference', 'sales_orders', 'user_id', (SELECT count(*) FROM sales_orders WHERE user_id IS NULL)
    UNION ALL
    SELECT 'missing_parent', 'sessions', 'config_id', (SELECT count(*) FROM sessions x WHERE x.config_id IS NOT NULL AND x.config_id NOT IN (SELECT id FROM stores WHERE id IS NOT NULL))
    UNION ALL
    SELECT 'null_reference', 'sessions', 'config_id', (SELECT count(*) FROM sessions WHERE config_id IS NULL)
    UNION ALL
    SELECT 'missing_parent', 'sessions', 'user_id', (SELECT count(*) FROM sessions x WHERE x.user_id IS NOT NULL AND x.user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))
    UNION ALL
    SELECT 'null_reference', 'sessions', 'user_id', (SELECT count(*) FROM sessions WHERE user_id IS NULL)
    UNION ALL
    SELECT 'missing_parent', 'users', 'partner_id', (SELECT count(*) FROM users x WHERE x.partner_id IS NOT NULL AND x.partner_id NOT IN (SELECT id FROM partners WHERE id IS NOT NULL))
    UNION ALL
    SELECT 'null_reference', 'users', 'partner_id', (SELECT count(*) FROM users WHERE partner_id IS NULL)
    UNION ALL
    SELECT 'missing_parent', 'variants', 'product_tmpl_id', (SELECT count(*) FROM variants x WHERE x.product_tmpl_id IS NOT NULL AND x.product_tmpl_id NOT IN (SELECT id FROM templates WHERE id IS NOT NULL))
    UNION ALL
    SELECT 'null_reference', 'variants', 'product_tmpl_id', (SELECT count(*) FROM variants WHERE product_tmpl_id IS NULL)
    UNION ALL
    SELECT 'missing_parent', 'templates', 'categ_id', (SELECT count(*) FROM templates x WHERE x.categ_id IS NOT NULL AND x.categ_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL))
    UNION ALL
    SELECT 'null_reference', 'templates', 'categ_id', (SELECT count(*) FROM templates WHERE categ_id IS NULL)
    UNION ALL
    SELECT 'missing_parent', 'categories', 'parent_id', (SELECT count(*) FROM categories x WHERE x.parent_id IS NOT NULL AND x.parent_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL))
    UNION ALL
    SELECT 'null_reference', 'categories', 'parent_id', (SELECT count(*) FROM categories WHERE parent_id IS NULL)
    UNION ALL
    SELECT 'missing_parent', 'product_stock', 'template_id', (SELECT count(*) FROM product_stock x WHERE x.template_id IS NOT NULL AND x.template_id NOT IN (SELECT id FROM templates WHERE id IS NOT NULL))
    UNION ALL
    SELECT 'null_reference', 'product_stock', 'template_id', (SELECT count(*) FROM product_stock WHERE template_id IS NULL)
)
SELECT check_name, table_name, column_name, CAST(failing_rows AS BIGINT) AS failing_rows FROM checks
