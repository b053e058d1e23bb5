-- Compliance and mean delivery deviation per carrier and sale month.
SELECT carrier, date_trunc('month', sold_at)::DATE AS month, count(*)::BIGINT AS total,
       count_if(status = 'Cumple')::BIGINT AS met,
       round_even(count_if(status = 'Cumple')::DOUBLE / count(*) * 100 * 10, 0) / 10 AS rate,
       round_even(avg(delivery_dev) * 10, 0) / 10 AS mean_dev
FROM prepared_recorded WHERE carrier IS NOT NULL AND sold_at IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
