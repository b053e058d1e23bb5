-- Compliance per exact city text, largest first.
SELECT city, count(*)::BIGINT AS total,
       count_if(status = 'Cumple')::BIGINT AS met,
       count_if(status = 'No cumple')::BIGINT AS missed,
       round_even(count_if(status = 'Cumple')::DOUBLE / count(*) * 100 * 10, 0) / 10 AS rate
FROM prepared_recorded WHERE city IS NOT NULL
GROUP BY city ORDER BY total DESC, city
