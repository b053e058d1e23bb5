-- Compliance per month number and typed label, years merged.
SELECT month_no, month_label, count(*)::BIGINT AS total,
       count_if(status = 'Cumple')::BIGINT AS met,
       round_even(count_if(status = 'Cumple')::DOUBLE / count(*) * 100 * 10, 0) / 10 AS rate
FROM prepared_recorded WHERE month_no IS NOT NULL AND month_label IS NOT NULL
GROUP BY month_no, month_label ORDER BY month_no, month_label
