-- Misses per exact non-null cause.
SELECT cause, count(*)::BIGINT AS n
FROM prepared_recorded WHERE status = 'No cumple' AND cause IS NOT NULL
GROUP BY cause ORDER BY n DESC, cause
