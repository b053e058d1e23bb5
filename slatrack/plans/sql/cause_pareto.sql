-- Pareto table of miss causes with rounded shares and their running sum.
WITH c AS (
    SELECT cause, count(*)::BIGINT AS n
    FROM prepared_recorded WHERE status = 'No cumple' AND cause IS NOT NULL
    GROUP BY cause
),
t AS (
    SELECT cause, n, round_even(n::DOUBLE / sum(n) OVER () * 100 * 10, 0)::BIGINT AS tenths FROM c
)
SELECT row_number() OVER (ORDER BY n DESC, cause)::INTEGER AS rank, cause, n,
       tenths / 10.0 AS share,
       sum(tenths) OVER (ORDER BY n DESC, cause ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 10.0 AS cumulative
FROM t ORDER BY rank
