-- Money indicators per carrier; high value is above 1.5 x the whole table's mean amount.
WITH m AS (SELECT coalesce(sum(amount)::DOUBLE / nullif(count(*), 0), 0.0) AS mean_amount FROM prepared_recorded)
SELECT carrier, count(*)::BIGINT AS rows,
       coalesce(sum(amount), 0)::DECIMAL(38,2) AS total_amount,
       coalesce(sum(amount), 0)::DOUBLE / count(*) AS mean_amount,
       coalesce(sum(abs(cost_gap)), 0)::DECIMAL(38,2) AS cost_gap_abs,
       count_if(amount::DOUBLE > 1.5 * (SELECT mean_amount FROM m))::BIGINT AS high_value
FROM prepared_recorded WHERE carrier IS NOT NULL
GROUP BY carrier ORDER BY total_amount DESC, carrier
