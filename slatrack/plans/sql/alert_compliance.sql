-- Error finding when the rounded compliance rate is under 95.
WITH k AS (SELECT count(*) AS total, count_if(status = 'PTE') AS pending, CASE WHEN count(*) = 0 THEN 0.0 ELSE printf('%.1f', count_if(status = 'Cumple')::DOUBLE / count(*) * 100)::DOUBLE END AS rate, coalesce(round_even(avg(delivery_dev) FILTER (WHERE delivery_dev > 0) * 10, 0) / 10, 0.0) AS delivery_mean FROM prepared_recorded)
SELECT 'compliance' AS rule, 'error' AS severity, NULL::VARCHAR AS subject, rate AS value, 95.0::DOUBLE AS threshold,
       printf('Compliance is %.1f%%, below the %.1f%% target', rate, 95.0) AS message
FROM k WHERE total > 0 AND rate < 95
