-- Prepared statuses and typed month labels that cleaning cannot map.
SELECT 'status' AS field, status AS value, count(*)::BIGINT AS n
FROM prepared_recorded WHERE status NOT IN ('Cumple', 'No cumple', 'PTE')
GROUP BY status
UNION ALL
SELECT 'month_label', l.month_label, count(*)::BIGINT
FROM landed_parsed l
WHERE l.is_kept AND l.month_label IS NOT NULL
  AND NOT (lower(l.month_label) IN ('enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto',
                                    'septiembre', 'octubre', 'noviembre', 'diciembre')
           AND (l.month_label = lower(l.month_label) OR l.month_label = upper(l.month_label)
                OR l.month_label = upper(l.month_label[1]) || lower(l.month_label[2:])))
GROUP BY l.month_label
