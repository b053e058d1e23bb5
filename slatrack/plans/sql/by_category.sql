-- Orders, rate, mean delivery deviation and value per category, most valuable first.
SELECT category, count(*)::BIGINT AS orders,
       round_even(count_if(status = 'Cumple')::DOUBLE / count(*) * 100 * 100, 0) / 100 AS rate,
       round_even(avg(delivery_dev) * 100, 0) / 100 AS mean_dev,
       coalesce(sum(amount), 0)::DECIMAL(38,2) AS total_amount
FROM prepared_recorded WHERE category IS NOT NULL
GROUP BY category ORDER BY total_amount DESC, category
