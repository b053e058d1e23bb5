-- Warning when late deliveries average more than 5 days over SLA.
WITH k AS (SELECT count(*) AS total, count_if(status = 'PTE') AS pending, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count_if(status = 'Cumple')::DOUBLE / count(*) * 100 * 10, 0) / 10 END AS rate, coalesce(round_even(avg(delivery_dev) FILTER (WHERE delivery_dev > 0) * 10, 0) / 10, 0.0) AS delivery_mean FROM prepared_recorded)
SELECT 'delivery_deviation' AS rule, 'warning' AS severity, NULL::VARCHAR AS subject, delivery_mean AS value,
       5.0::DOUBLE AS threshold,
       printf('Late deliveries run %.1f days over their SLA on average (allowed %.1f)', delivery_mean, 5.0) AS message
FROM k WHERE total > 0 AND delivery_mean > 5
