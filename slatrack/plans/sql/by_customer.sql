-- Compliance and value per exact customer text, largest first.
SELECT customer, count(*)::BIGINT AS total,
       count_if(status = 'Cumple')::BIGINT AS met,
       count_if(status = 'No cumple')::BIGINT AS missed,
       round_even(count_if(status = 'Cumple')::DOUBLE / count(*) * 100 * 10, 0) / 10 AS rate,
       coalesce(sum(amount), 0)::DECIMAL(38,2) AS total_amount
FROM prepared_recorded WHERE customer IS NOT NULL
GROUP BY customer ORDER BY total DESC, customer
