-- Headline indicators over all prepared rows.
SELECT count(*)::BIGINT AS total,
       count_if(status = 'Cumple')::BIGINT AS met,
       count_if(status = 'No cumple')::BIGINT AS missed,
       count_if(status = 'PTE')::BIGINT AS pending,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE printf('%.1f', count_if(status = 'Cumple')::DOUBLE / count(*) * 100)::DOUBLE END AS rate,
       count_if(dispatch_dev > 0)::BIGINT AS dispatch_late,
       coalesce(round_even(avg(dispatch_dev) FILTER (WHERE dispatch_dev > 0) * 10, 0) / 10, 0.0) AS dispatch_mean,
       count_if(delivery_dev > 0)::BIGINT AS delivery_late,
       coalesce(round_even(avg(delivery_dev) FILTER (WHERE delivery_dev > 0) * 10, 0) / 10, 0.0) AS delivery_mean
FROM prepared_recorded
