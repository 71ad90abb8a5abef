WITH open_periods AS (
    SELECT * FROM price_history
    WHERE valid_from <= TIMESTAMP '2025-01-01' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-01-01')
),
recorded AS (
    SELECT * FROM open_periods
    QUALIFY row_number() OVER (PARTITION BY template_id ORDER BY valid_from DESC, id DESC) = 1
),
changed AS (
    SELECT t.id, t.list_price, t.standard_price
    FROM templates t LEFT JOIN recorded r ON r.template_id = t.id
    WHERE r.id IS NULL OR r.list_price IS DISTINCT FROM t.list_price
       OR r.standard_price IS DISTINCT FROM t.standard_price
)
SELECT template_id, list_price, standard_price, valid_from,
       CASE WHEN id IN (SELECT id FROM open_periods) AND template_id IN (SELECT id FROM changed)
            THEN TIMESTAMP '2025-01-01' ELSE valid_to END AS valid_to
FROM price_history
UNION ALL
SELECT id, list_price, standard_price, TIMESTAMP '2025-01-01', NULL FROM changed
