-- The most frequent miss cause and its share.
WITH c AS (
    SELECT cause, count(*)::BIGINT AS n
    FROM prepared_recorded WHERE status = 'No cumple' AND cause IS NOT NULL
    GROUP BY cause
)
SELECT cause, n, round_even(n::DOUBLE / (SELECT sum(n) FROM c) * 100 * 10, 0) / 10 AS share
FROM c ORDER BY n DESC, cause LIMIT 1
