-- Distinct values of each dashboard filter.
SELECT 'carrier' AS facet, carrier AS value, NULL::VARCHAR AS label FROM prepared_recorded WHERE carrier IS NOT NULL GROUP BY 2
UNION ALL SELECT 'city', city, NULL FROM prepared_recorded WHERE city IS NOT NULL GROUP BY 2
UNION ALL SELECT 'category', category, NULL FROM prepared_recorded WHERE category IS NOT NULL GROUP BY 2
UNION ALL SELECT 'concept', concept, NULL FROM prepared_recorded WHERE concept IS NOT NULL GROUP BY 2
UNION ALL SELECT 'missed_city', city, NULL FROM prepared_recorded WHERE status = 'No cumple' AND city IS NOT NULL GROUP BY 2
UNION ALL SELECT 'missed_area', area, NULL FROM prepared_recorded WHERE status = 'No cumple' AND area IS NOT NULL GROUP BY 2
UNION ALL SELECT 'month', month_no::VARCHAR, max(month_label) FROM prepared_recorded WHERE month_no IS NOT NULL GROUP BY month_no
