-- Information when more than 10 rows are pending.
WITH k AS (SELECT count(*) AS total, count_if(status = 'PTE') AS pending, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count_if(status = 'Cumple')::DOUBLE / count(*) * 100 * 10, 0) / 10 END AS rate, coalesce(round_even(avg(delivery_dev) FILTER (WHERE delivery_dev > 0) * 10, 0) / 10, 0.0) AS delivery_mean FROM prepared_recorded)
SELECT 'pending' AS rule, 'info' AS severity, NULL::VARCHAR AS subject, pending::DOUBLE AS value, 10.0::DOUBLE AS threshold,
       printf('%d shipments are still pending', pending) AS message
FROM k WHERE total > 0 AND pending > 10
