-- Misses per exact blamed area, null area as one group.
SELECT area, count(*)::BIGINT AS n
FROM prepared_recorded WHERE status = 'No cumple'
GROUP BY area ORDER BY n DESC, area NULLS LAST
