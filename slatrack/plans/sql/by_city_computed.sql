-- Per-city compliance under the computed profile.
SELECT city, count(*)::BIGINT AS total,
       count_if(status = 'Cumple')::BIGINT AS met,
       count_if(status = 'No cumple')::BIGINT AS missed,
       count_if(status = 'PTE')::BIGINT AS pending,
       round_even(count_if(status = 'Cumple')::DOUBLE / count(*) * 100 * 10, 0) / 10 AS rate
FROM prepared_computed WHERE city IS NOT NULL
GROUP BY city ORDER BY total DESC, city
