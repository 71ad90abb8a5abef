WITH {fact},
{changes},
windows AS (
    SELECT *, changed_at - INTERVAL 30 DAY AS lo, changed_at + INTERVAL 30 DAY AS hi,
           changed_at - INTERVAL 30 DAY >= TIMESTAMP '2023-01-01' AND changed_at <= TIMESTAMP '2025-01-01' AS has_before,
           changed_at >= TIMESTAMP '2023-01-01' AND changed_at + INTERVAL 30 DAY <= TIMESTAMP '2025-01-01' AS has_after
    FROM changes
),
sold AS (
    SELECT w.template_id, w.changed_at,
           coalesce(sum(qty) FILTER (f.template_id = w.template_id AND f.date_order < w.changed_at), 0) AS own_before,
           coalesce(sum(qty) FILTER (f.template_id = w.template_id AND f.date_order >= w.changed_at), 0) AS own_after,
           coalesce(sum(qty) FILTER (f.template_id <> w.template_id AND f.date_order < w.changed_at), 0) AS all_before,
           coalesce(sum(qty) FILTER (f.template_id <> w.template_id AND f.date_order >= w.changed_at), 0) AS all_after
    FROM windows w LEFT JOIN fact f ON f.date_order >= w.lo AND f.date_order < w.hi
    GROUP BY ALL
)
SELECT w.template_id, w.changed_at, old_price, new_price,
       CASE WHEN has_before THEN CAST(own_before AS DOUBLE) / 30 END AS units_before,
       CASE WHEN has_after THEN CAST(own_after AS DOUBLE) / 30 END AS units_after,
       CASE WHEN has_before THEN CAST(all_before AS DOUBLE) / 30 END AS others_before,
       CASE WHEN has_after THEN CAST(all_after AS DOUBLE) / 30 END AS others_after,
       (SELECT count(*) FROM changes c WHERE c.template_id = w.template_id AND c.changed_at <> w.changed_at
        AND c.changed_at > w.lo AND c.changed_at < w.hi) AS other_changes
FROM windows w JOIN sold s ON s.template_id = w.template_id AND s.changed_at = w.changed_at
