-- Rows per exact cleaned status.
SELECT status, count(*)::BIGINT AS n
FROM prepared_recorded WHERE status IS NOT NULL
GROUP BY status ORDER BY n DESC, status
