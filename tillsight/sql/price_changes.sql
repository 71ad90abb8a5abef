times AS (
    SELECT template_id, valid_from AS t FROM price_history
    UNION
    SELECT template_id, valid_to FROM price_history WHERE valid_to IS NOT NULL
),
listed AS (
    SELECT template_id, t, (
        SELECT h.list_price FROM price_history h
        WHERE h.template_id = times.template_id AND h.valid_from <= times.t AND (h.valid_to IS NULL OR h.valid_to > times.t)
        ORDER BY h.valid_from DESC, h.id DESC LIMIT 1
    ) AS price
    FROM times
),
known AS (SELECT * FROM listed WHERE price IS NOT NULL),
changes AS (
    SELECT template_id, t AS changed_at, old_price, price AS new_price
    FROM (SELECT *, lag(price) OVER (PARTITION BY template_id ORDER BY t) AS old_price FROM known)
    WHERE old_price <> price
)
