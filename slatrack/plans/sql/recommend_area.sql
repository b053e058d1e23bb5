-- The area blamed most often for misses and its share of all misses.
WITH a AS (SELECT area, count(*) AS n FROM prepared_recorded WHERE status = 'No cumple' GROUP BY area),
top AS (SELECT * FROM a ORDER BY n DESC, area NULLS LAST LIMIT 1)
SELECT 'top_area' AS rule, 'info' AS severity, area AS subject,
       round_even(n::DOUBLE / (SELECT sum(n) FROM a) * 100 * 10, 0) / 10 AS value, NULL::DOUBLE AS threshold,
       printf('%s carries %.1f%% of the misses', coalesce(area, 'An unassigned area'),
              round_even(n::DOUBLE / (SELECT sum(n) FROM a) * 100 * 10, 0) / 10) AS message
FROM top
