-- Every alert and recommendation in one table.
WITH k AS (SELECT count(*) AS total, count_if(status = 'PTE') AS pending, CASE WHEN count(*) = 0 THEN 0.0 ELSE printf('%.1f', count_if(status = 'Cumple')::DOUBLE / count(*) * 100)::DOUBLE END AS rate, coalesce(round_even(avg(delivery_dev) FILTER (WHERE delivery_dev > 0) * 10, 0) / 10, 0.0) AS delivery_mean FROM prepared_recorded),
c AS (
    SELECT carrier, count_if(status = 'Cumple')::DOUBLE / count(*) * 100 AS rate
    FROM prepared_recorded WHERE carrier IS NOT NULL GROUP BY carrier
),
low AS (SELECT count(*) AS n, string_agg(carrier, ', ' ORDER BY carrier) AS names FROM c WHERE rate < 60),
a AS (SELECT area, count(*) AS n FROM prepared_recorded WHERE status = 'No cumple' GROUP BY area),
top AS (SELECT * FROM a ORDER BY n DESC, area NULLS LAST LIMIT 1)
SELECT 'compliance' AS rule, 'error' AS severity, NULL::VARCHAR AS subject, rate AS value, 95.0::DOUBLE AS threshold,
       printf('Compliance is %.1f%%, below the %.1f%% target', rate, 95.0) AS message
FROM k WHERE total > 0 AND rate < 95
UNION ALL
SELECT 'delivery_deviation', 'warning', NULL, delivery_mean, 5.0,
       printf('Late deliveries run %.1f days over their SLA on average (allowed %.1f)', delivery_mean, 5.0)
FROM k WHERE total > 0 AND delivery_mean > 5
UNION ALL
SELECT 'carriers', 'warning', names, n::DOUBLE, 60.0, printf('%d carrier(s) below %.0f%% compliance: %s', n, 60.0, names)
FROM low WHERE n > 0
UNION ALL
SELECT 'pending', 'info', NULL, pending::DOUBLE, 10.0, printf('%d shipments are still pending', pending)
FROM k WHERE total > 0 AND pending > 10
UNION ALL
SELECT 'compliance_band', CASE WHEN rate < 70 THEN 'error' WHEN rate < 95 THEN 'warning' ELSE 'success' END, NULL, rate,
       CASE WHEN rate < 70 THEN 70.0 ELSE 95.0 END,
       CASE WHEN rate < 70 THEN printf('Compliance %.1f%% is critical: review the whole delivery chain', rate)
            WHEN rate < 95 THEN printf('Compliance %.1f%% is under target: focus on the worst carriers and cities', rate)
            ELSE printf('Compliance %.1f%% meets the target', rate) END
FROM k WHERE total > 0
UNION ALL
SELECT 'recommend_deviation', 'warning', NULL, delivery_mean, 5.0,
       printf('Late deliveries average %.1f days over SLA: review transit times with carriers', delivery_mean)
FROM k WHERE total > 0 AND delivery_mean > 5
UNION ALL
SELECT 'top_area', 'info', area, round_even(n::DOUBLE / (SELECT sum(n) FROM a) * 100 * 10, 0) / 10, NULL,
       printf('%s carries %.1f%% of the misses', coalesce(area, 'An unassigned area'),
              round_even(n::DOUBLE / (SELECT sum(n) FROM a) * 100 * 10, 0) / 10)
FROM top
