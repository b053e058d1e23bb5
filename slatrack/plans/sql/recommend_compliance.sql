-- One recommendation by compliance band.
WITH k AS (SELECT count(*) AS total, count_if(status = 'PTE') AS pending, CASE WHEN count(*) = 0 THEN 0.0 ELSE printf('%.1f', count_if(status = 'Cumple')::DOUBLE / count(*) * 100)::DOUBLE END AS rate, coalesce(round_even(avg(delivery_dev) FILTER (WHERE delivery_dev > 0) * 10, 0) / 10, 0.0) AS delivery_mean FROM prepared_recorded)
SELECT 'compliance_band' AS rule,
       CASE WHEN rate < 70 THEN 'error' WHEN rate < 95 THEN 'warning' ELSE 'success' END AS severity,
       NULL::VARCHAR AS subject, rate AS value,
       CASE WHEN rate < 70 THEN 70.0 ELSE 95.0 END::DOUBLE AS threshold,
       CASE WHEN rate < 70 THEN printf('Compliance %.1f%% is critical: review the whole delivery chain', rate)
            WHEN rate < 95 THEN printf('Compliance %.1f%% is under target: focus on the worst carriers and cities', rate)
            ELSE printf('Compliance %.1f%% meets the target', rate) END AS message
FROM k WHERE total > 0
