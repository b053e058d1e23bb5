-- Misses per blamed area and cause, nulls as groups, with share of all misses.
WITH m AS (SELECT area, cause FROM prepared_recorded WHERE status = 'No cumple')
SELECT area, cause, count(*)::BIGINT AS n,
       round_even(count(*)::DOUBLE / (SELECT count(*) FROM m) * 100 * 10, 0) / 10 AS share
FROM m GROUP BY area, cause ORDER BY n DESC, area NULLS LAST, cause NULLS LAST
