-- Money indicators: totals, mean, absolute cost gaps, rows above 1.5 x mean.
WITH m AS (
    SELECT coalesce(sum(amount)::DOUBLE / nullif(count(*), 0), 0.0) AS mean_amount FROM prepared_recorded
)
SELECT coalesce(sum(amount), 0)::DECIMAL(38,2) AS total_amount,
       (SELECT mean_amount FROM m) AS mean_amount,
       coalesce(sum(abs(cost_gap)), 0)::DECIMAL(38,2) AS cost_gap_abs,
       count_if(amount::DOUBLE > 1.5 * (SELECT mean_amount FROM m))::BIGINT AS high_value
FROM prepared_recorded
