-- Compliance per city and carrier pair, with the city's SLA days.
SELECT city, carrier, count(*)::BIGINT AS total,
       count_if(status = 'Cumple')::BIGINT AS met,
       count_if(status = 'No cumple')::BIGINT AS missed,
       round_even(count_if(status = 'Cumple')::DOUBLE / count(*) * 100 * 10, 0) / 10 AS rate,
       max(sla_days)::INTEGER AS sla_days
FROM prepared_recorded WHERE city IS NOT NULL AND carrier IS NOT NULL
GROUP BY city, carrier ORDER BY total DESC, city, carrier
