-- Service and volume effects per month and carrier, from the two months' own counts.
WITH m AS (
    SELECT date_trunc('month', sold_at)::DATE AS month, coalesce(carrier, chr(1)) AS carrier, count(*)::DOUBLE AS n,
           count_if(status = 'Cumple')::DOUBLE AS met
    FROM prepared_recorded WHERE sold_at IS NOT NULL GROUP BY 1, 2
),
t AS (SELECT month, sum(n) AS n, sum(met) AS met FROM m GROUP BY month),
k AS (
    SELECT t1.month, t1.n AS all1, t0.n AS all0, t0.met / t0.n * 100 AS r_all, t0.month AS before
    FROM t t1 JOIN t t0 ON t0.month = t1.month - INTERVAL 1 MONTH
),
c AS (SELECT DISTINCT k.month, m.carrier FROM k JOIN m ON m.month IN (k.month, k.before)),
b AS (
    SELECT k.*, c.carrier, coalesce(m1.n, 0) AS n1, coalesce(m0.n, 0) AS n0,
           coalesce(m1.met / m1.n, m0.met / m0.n) * 100 AS r1, coalesce(m0.met / m0.n, m1.met / m1.n) * 100 AS r0
    FROM c JOIN k USING (month) LEFT JOIN m m1 ON m1.month = k.month AND m1.carrier = c.carrier
    LEFT JOIN m m0 ON m0.month = k.before AND m0.carrier = c.carrier
)
SELECT month, nullif(carrier, chr(1)) AS carrier, n1::BIGINT AS rows, n0::BIGINT AS prev_rows,
       round(n1 / all1 * (r1 - r0), 9) AS service_effect, round((n1 / all1 - n0 / all0) * (r0 - r_all), 9) AS mix_effect
FROM b
