-- Indicators of the 'Flota Norte' selection beside the whole table.
WITH scopes AS (
    SELECT 'selection' AS scope, * FROM prepared_recorded WHERE carrier = 'Flota Norte'
    UNION ALL
    SELECT 'global' AS scope, * FROM prepared_recorded
),
k AS (
    SELECT s.scope,
           count(p.load_id)::BIGINT AS total,
           count_if(p.status = 'Cumple')::BIGINT AS met,
           count_if(p.status = 'No cumple')::BIGINT AS missed,
           count_if(p.status = 'PTE')::BIGINT AS pending,
           CASE WHEN count(p.load_id) = 0 THEN 0.0
                ELSE printf('%.1f', count_if(p.status = 'Cumple')::DOUBLE / count(p.load_id) * 100)::DOUBLE END AS rate,
           count_if(p.dispatch_dev > 0)::BIGINT AS dispatch_late,
           coalesce(round_even(avg(p.dispatch_dev) FILTER (WHERE p.dispatch_dev > 0) * 10, 0) / 10, 0.0) AS dispatch_mean,
           count_if(p.delivery_dev > 0)::BIGINT AS delivery_late,
           coalesce(round_even(avg(p.delivery_dev) FILTER (WHERE p.delivery_dev > 0) * 10, 0) / 10, 0.0) AS delivery_mean
    FROM (VALUES ('selection'), ('global')) s(scope)
    LEFT JOIN scopes p ON p.scope = s.scope
    GROUP BY s.scope
)
SELECT k.*,
       round_even(((SELECT rate FROM k WHERE scope = 'selection') - (SELECT rate FROM k WHERE scope = 'global')) * 10, 0) / 10 AS rate_delta
FROM k
