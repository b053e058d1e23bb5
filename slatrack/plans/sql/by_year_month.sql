-- Compliance per calendar year and month of sale.
SELECT year(sold_at)::INTEGER AS year, month(sold_at)::INTEGER AS month, count(*)::BIGINT AS total,
       count_if(status = 'Cumple')::BIGINT AS met,
       count_if(status = 'No cumple')::BIGINT AS missed,
       count_if(status = 'PTE')::BIGINT AS pending,
       round_even(count_if(status = 'Cumple')::DOUBLE / count(*) * 100 * 10, 0) / 10 AS rate
FROM prepared_recorded WHERE sold_at IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
